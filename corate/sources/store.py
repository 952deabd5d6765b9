"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a small versioned JSON commit file then lists the folders that
make up each table. If a job fails before that file exists, none of its writes are visible. An
upsert writes only the changed rows, so its cost scales with the batch rather than the table.

A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import math
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from corate.plans.ranking import top_k
from corate.plans.scratch import WRITE_SETTINGS, scratch_scope
from corate.session import default_settings
from corate.sources.filesystem import SharedPath

# Number of small folders that are compacted into one, to keep reads fast.
FOLD_FOLDERS = 8

# Change files are merged into the base table once they reach this fraction of its size in bytes.
REWRITE_SHARE = 0.25

# Initial number of hash buckets in a bucketed table. Once the average bucket exceeds BUCKET_BYTES,
# the table is rebucketed with enough buckets to grow BUCKET_HEADROOM times before the next rewrite.
BUCKETS = 8192
BUCKET_BYTES = 2**25
BUCKET_HEADROOM = 8

# Maximum number of buckets in a read's IN filter. A batch that touches more triggers a full scan.
MOST_NAMED_BUCKETS = 2**17

_CHANGE_COLUMNS = "is_deleted boolean, write_no int"


class Table(NamedTuple):
    """A table definition. Tables with a key support upserts; tables without one support appends.

    ``layout`` lists the id columns to bucket by, which small batches use for lookups. If the table
    has a key, they must be part of it.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    layout: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


class Store:
    """The tables under one root folder, at their latest committed version.

    Superseded folders are retained for active readers. A long-lived writer, such as a stream,
    deletes the folders it wrote itself once they have been unreferenced for ``retention``.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = timedelta(days=1)
    ):
        self.spark = spark
        self.path = path
        self._retention = retention
        # Expiry time of each folder written by this instance.
        self._expiry: dict[str, float] = {}
        names = SharedPath(spark, f"{path}/commits").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        self._is_writing = False
        self._state = {"tables": {}, "notes": {}}
        if versions:
            self._state = json.loads(self._commit_file(self.version).read_text())

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata, such as job progress, committed atomically with the tables."""
        return self._state["notes"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and metadata atomically as one version.

        Reads inside the block see its uncommitted writes. Intermediate tables created inside the
        block are deleted on exit.
        """
        previous_state, self._is_writing = copy.deepcopy(self._state), True
        try:
            with scratch_scope(self.spark):
                yield
            if self._state != previous_state:
                self._commit_file(self.version + 1).publish_text(
                    json.dumps(self._state)
                )
                self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._is_writing = False
        if self._state != previous_state:
            self._remove_expired()

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._state["tables"]

    def buckets(self, table: Table) -> int:
        """Return the current number of hash buckets in a bucketed table."""
        return self._state["tables"].get(table.name, {}).get("buckets", BUCKETS)

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        If ``near`` is given, prune the read to the buckets that its ``layout`` column values hash
        to. Parquet statistics are then used to skip the rest of the table.
        """
        predicate = (
            "true" if near is None else _bucket_filter(table, near, self.buckets(table))
        )
        entry = self._state["tables"].get(table.name, {})
        base_df = self._scan(entry.get("main", []), table.schema, predicate)
        if not entry.get("changes"):
            return base_df
        changes = self._latest_changes(table, entry["changes"], predicate)
        unchanged = base_df.join(changes, list(table.key), "left_anti").select(
            base_df.columns
        )
        return unchanged.union(
            changes.filter(~col("is_deleted")).select(base_df.columns)
        )

    def superseded_folders(self) -> list[str]:
        """List table folders not referenced by this version, including those from earlier runs."""
        return [
            f"{self.path}/{table}/{name}"
            for table, entry in self._state["tables"].items()
            for name in sorted(SharedPath(self.spark, f"{self.path}/{table}").names())
            if f"{table}/{name}" not in entry["main"] + entry["changes"]
        ]

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._edit(table).update(main=[], changes=[], writes=0)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.clear(table)
        self._edit(table)["main"].append(self._write(table, df.select(table.columns)))
        self._add_buckets(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table that has no key."""
        entry = self._edit(table)
        entry["main"].append(self._write(table, df.select(table.columns)))
        entry["writes"] += 1
        # Compaction is tiered, so each row is rewritten only a logarithmic number of times.
        count = entry["writes"]
        latest_slice = slice(-FOLD_FOLDERS, None)
        while count % FOLD_FOLDERS == 0:
            compacted = self._write(
                table, self._scan(entry["main"][latest_slice], table.schema)
            )
            entry["main"][latest_slice] = [compacted]
            count //= FOLD_FOLDERS
        self._add_buckets(table)

    def upsert(
        self, table: Table, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both."""
        changes = df.select(*table.columns, lit(False).alias("is_deleted"))
        if deleted is not None:
            tombstones = deleted.select(*table.key, lit(True).alias("is_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        entry = self._edit(table)
        entry["writes"] += 1
        versioned_changes = changes.withColumn("write_no", lit(entry["writes"]))
        entry["changes"].append(self._write(table, versioned_changes))
        if len(entry["changes"]) < FOLD_FOLDERS:
            return
        if self._bytes(entry["changes"]) >= REWRITE_SHARE * self._bytes(entry["main"]):
            self.replace(table, self.read(table))
        else:
            entry["changes"] = [
                self._write(table, self._latest_changes(table, entry["changes"]))
            ]

    def _edit(self, table: Table) -> dict[str, Any]:
        if not self._is_writing:
            raise RuntimeError(f"Write to {table.name} inside Store.transaction().")
        empty_entry = {"main": [], "changes": [], "writes": 0}
        return self._state["tables"].setdefault(table.name, empty_entry)

    def _add_buckets(self, table: Table) -> None:
        """Rebucket the table if its average bucket size exceeds ``BUCKET_BYTES``."""
        entry = self._edit(table)
        min_buckets = (
            math.ceil(self._bytes(entry["main"]) / BUCKET_BYTES) if table.layout else 0
        )
        if min_buckets > self.buckets(table):
            df = self.read(table)
            entry["buckets"] = BUCKET_HEADROOM * min_buckets
            self.clear(table)
            entry["main"].append(self._write(table, df))

    def _latest_changes(
        self, table: Table, folders: list[str], predicate: str = "true"
    ) -> DataFrame:
        changes = self._scan(folders, f"{table.schema}, {_CHANGE_COLUMNS}", predicate)
        if len(folders) == 1:
            return changes
        return top_k(changes, table.key, [desc("write_no")], 1).drop("place")

    def _bytes(self, folders: list[str]) -> int:
        return sum(
            SharedPath(self.spark, f"{self.path}/{name}").size() for name in folders
        )

    def _scan(
        self, folders: list[str], schema: str, predicate: str = "true"
    ) -> DataFrame:
        if not folders:
            # limit(0) tells the optimizer the relation is empty, so it can prune scans and joins.
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (f"{self.path}/{name}" for name in folders)
        df = self.spark.read.schema(f"{schema}, bucket int").parquet(*paths)
        return df.filter(predicate).drop("bucket")

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        if table.layout:
            bucketed = df.withColumn(
                "bucket", _bucket_column(table, self.buckets(table))
            )
            df = bucketed.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        with default_settings(self.spark, WRITE_SETTINGS):
            df.write.parquet(f"{self.path}/{folder}")
        self._expiry[folder] = math.inf
        return folder

    def _remove_expired(self) -> None:
        tables = self._state["tables"].values()
        now = time.monotonic()
        in_use = {
            folder for entry in tables for folder in entry["main"] + entry["changes"]
        }
        for folder in self._expiry.keys() - in_use:
            self._expiry[folder] = min(
                self._expiry[folder], now + self._retention.total_seconds()
            )
            if self._expiry[folder] <= now:
                SharedPath(self.spark, f"{self.path}/{folder}").delete()
                del self._expiry[folder]

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/commits/{version:08d}.json")


def _bucket_column(table: Table, n_buckets: int) -> Column:
    id_cols = (col(name).cast("bigint") for name in table.layout)
    return pmod(xxhash64(*id_cols), lit(n_buckets)).cast("int")


def _bucket_filter(table: Table, near: DataFrame, n_buckets: int) -> str:
    """Build a SQL predicate matching the batch's buckets and any rows written before bucketing."""
    max_buckets = min(n_buckets // 4, MOST_NAMED_BUCKETS)
    buckets_df = near.select(_bucket_column(table, n_buckets).alias("bucket"))
    if n_buckets > MOST_NAMED_BUCKETS:
        buckets_df = buckets_df.distinct().orderBy("bucket").limit(max_buckets + 1)
    (buckets,) = buckets_df.agg(collect_set("bucket")).first()
    if len(buckets) > max_buckets:
        return "true"
    return f"bucket IS NULL OR bucket IN ({', '.join(map(str, [-1, *buckets]))})"
