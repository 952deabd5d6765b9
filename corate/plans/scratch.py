"""Materialize intermediate tables in the cluster's shared folder.

Writing an intermediate result as Parquet truncates its lineage in a way that survives executor
loss. It also gives Spark the table's actual size, so a join against it is broadcast only when it
is small, and is otherwise a plain shuffle join whose skew is handled by adaptive query execution.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from corate.session import SQL_DEFAULTS, default_settings
from corate.sources.filesystem import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A materialized table is never recomputed, so its shuffle files can be deleted immediately.
WRITE_SETTINGS = {
    **SQL_DEFAULTS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="corate-")
        SharedPath(spark, folder).delete_on_exit()
        spark.conf.set(SHARED_FOLDER_SETTING, folder)
        return folder


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the given output folder, defaulting to a new path in the shared folder."""
    return chosen or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path that is deleted when the enclosing ``scratch_scope`` or application ends."""
    return f"{_current_scope.get() or get_application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    return _store(rows, new_scratch_path(rows.sparkSession))


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        SharedPath(table.sparkSession, _table_folders.pop(table)).delete()


def replace_materialized(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a loop's next state, then drop the previous state, ``table``."""
    materialized_df = materialize(rows)
    drop_materialized(table)
    return materialized_df


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope(rows.sparkSession) as materialize_result:
            return materialize_result(operator(rows, *args, **kwargs))

    return wrapper


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables created inside the block on exit.

    Yields a variant of ``materialize`` for tables that should outlive the block.
    """
    folder = new_scratch_path(spark)
    token = _current_scope.set(folder)
    try:
        yield lambda rows: _store(rows, f"{folder}-{uuid.uuid4().hex}")
    finally:
        _current_scope.reset(token)
        SharedPath(spark, folder).delete()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is deleted when the application ends."""
    with _lock:
        root = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            folder = f"{root}/scratch-{uuid.uuid4().hex}"
            SharedPath(spark, folder).delete_on_exit()
            _application_folders[key] = folder
        return _application_folders[key]


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, WRITE_SETTINGS):
        rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    return table
