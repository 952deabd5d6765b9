"""Run NumPy functions inside Spark tasks on size-bounded slices of rows."""

from __future__ import annotations

import ctypes
import io
import platform
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from importlib import resources
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corate.llm.arrays import lengths_to_offsets, run_start_mask
from corate.plans.scratch import get_application_folder
from corate.sources.filesystem import SharedPath

# Intermediate arrays are a few dozen times the input size, so keep slices near the CPU cache size.
SLICE_SIZE = 2**20
_MIN_ROW_SIZE = 2**11

# Use less than Spark's 64 MB default, since the JVM and Python hold several copies of each batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def with_arrow_columns(
    rows: DataFrame, schema: str, step: Callable[..., Sequence], *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns of the same name.

    ``step`` maps Arrow arrays of the ``inputs`` to one sequence per result column. The first input
    must be binary or a list; its value lengths determine how many rows each call receives.
    """
    prepare_session(rows.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in slice_bounds(
                get_value_lengths(batch.field(0)) + _MIN_ROW_SIZE
            ):
                yield _to_record_batch(
                    step(*batch[start:end].flatten()), arrow_schema
                ).to_struct_array()
        _release_memory()

    result_col = arrow_udf(compute, result_schema)(struct(*inputs))
    # Unlike a projection, a generator is not inlined into later filters, so the UDF runs only once.
    result_df = rows.select(struct("*").alias("row"), inline(array(result_col)))
    replaced_columns = [
        name for name in result_schema.names if name in map(str.lower, rows.columns)
    ]
    if len(replaced_columns) == len(rows.columns):
        return result_df.drop("row")
    if replaced_columns:
        result_df = result_df.withColumn(
            "row", col("row").dropFields(*replaced_columns)
        )
    return result_df.select("row.*", *result_schema.names)


def map_batches(
    rows: DataFrame,
    schema: str,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Run ``mapInArrow`` with a ``step`` that yields plain columns in ``schema`` order."""
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in step(batches)
        )
        _release_memory()

    return rows.mapInArrow(compute, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    schema: str,
    step: Callable[[pa.RecordBatch], Iterable[Sequence]],
    n_tasks: int | None = None,
) -> DataFrame:
    """Group by the integer ``key`` and apply ``step`` to batches of one or more complete groups.

    The caller must bound the group size. For sequential keys starting at 0, set ``n_tasks`` to
    assign groups round-robin; hash partitioning a few large groups would put several in one task.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
                yield from step(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from step(pa.concat_batches(pending))

    if n_tasks is None:
        partitioned_df = rows.repartition(key)
    else:
        partitioned_df = rows.repartitionById(n_tasks, (col(key) % n_tasks).cast("int"))
    return map_batches(partitioned_df.sortWithinPartitions(key), schema, process_groups)


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each binary or list value, or 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_SIZE
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row slices that exceed ``limit`` by less than their last row's size."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors through the shared folder, once per application."""
    context = spark.sparkContext
    package = __name__.partition(".")[0]
    with _lock:
        if context.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            entries = [(package, resources.files(package))]
            while entries:
                name, entry = entries.pop()
                if entry.is_dir():
                    entries += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        path = f"{get_application_folder(spark)}/{package}-{uuid.uuid4().hex}.zip"
        SharedPath(spark, path).publish(zip_buffer.getvalue())
        context.addPyFile(path)
        _shipped_app_ids.add(context.applicationId)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_memory() -> None:
    """Return freed memory to the OS after a task, as the worker stays alive alongside the JVM."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
