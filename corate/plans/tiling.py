"""Many-to-many joins that handle skew by splitting hot keys into tiles.

Adaptive query execution sizes tasks by join input bytes, so it cannot detect that a key with a few
thousand rows on each side produces millions. Here the output size is computed first. A hot key's
rows are hashed into slices on both sides, and each pair of slices, a tile, becomes a separate join
key. Every left row is still joined with every right row of its key exactly once.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc

from corate.plans.lookup import lookup_join
from corate.plans.parallel import run_in_parallel
from corate.plans.scratch import materialize

TILE_ROWS_SETTING = "spark.corate.tileRows"
DEFAULT_TILE_ROWS = 512
TILES_PER_TASK = 4
MAX_HOT_KEYS = 64

_SLICE_COLUMNS = ["left_slice", "right_slice"]


class JoinStats(NamedTuple):
    """Size and skew statistics for a join.

    ``work`` counts the rows the join reads and writes. ``crowded`` is a materialized table of
    ``key, work, left_slices, right_slices`` for all hot keys, i.e. those exceeding one ``size`` by
    ``size`` tile, and ``heaviest`` holds its top rows by descending work. ``is_flagged`` is true if
    any left row matched the flag predicate.
    """

    size: int
    work: float
    crowded: DataFrame
    n_crowded: int
    heaviest: list[Row]
    is_flagged: bool


class Tiles(NamedTuple):
    """Two join inputs that produce a bounded number of rows per value of ``keys``."""

    left: DataFrame
    right: DataFrame
    keys: list[str]


def get_tile_rows(spark: SparkSession) -> int:
    """Return the number of rows per tile side, which also sets the hot key threshold."""
    return int(spark.conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread: tuple[str, str],
    load: JoinStats | None = None,
) -> DataFrame:
    """Inner join on ``on``, distributing the output evenly across tasks. See ``cut_tiles``."""
    tiles = cut_tiles(left, right, on, spread, load or measure_join(left, right, on))
    return tiles.left.join(tiles.right.hint("merge"), tiles.keys).drop(*_SLICE_COLUMNS)


def measure_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    size: int | None = None,
    flag: str = "false",
    right_rows: str = "1",
) -> JoinStats:
    """Count both sides by join key and check if any left row matches the SQL predicate ``flag``.

    If the right side is pre-aggregated, pass the name of its count column as ``right_rows``.
    """
    tagged_df = left.selectExpr(
        f"{on} AS key", "1 AS on_left", "0 AS on_right", f"{flag} AS flag"
    )
    if left is right and right_rows == "1":
        tagged_df = tagged_df.withColumn("on_right", col("on_left"))
    else:
        tagged_df = tagged_df.union(right.selectExpr(on, "0", right_rows, "false"))
    size = size or get_tile_rows(left.sparkSession)
    # Keys that fit in one tile are aggregated into a single row with a null key. If a key has few
    # rows on one side, the other side's slices grow so that a tile still holds size * size pairs.
    key_stats_df = left.sparkSession.sql(
        f"""
        SELECT if(n_left * n_right > {size**2}, key, NULL) AS key, sum(n_left * n_right) AS work,
               ceil(max(n_left * least(n_right, {size})) / {size**2}) AS left_slices,
               ceil(max(n_right * least(n_left, {size})) / {size**2}) AS right_slices,
               bool_or(flag) AS flag
        FROM (
            SELECT key, sum(on_left) + 1D AS n_left, sum(on_right) + 1D AS n_right,
                   bool_or(flag) AS flag
            FROM {{keys}} GROUP BY key
        )
        GROUP BY 1
        """,
        keys=tagged_df,
    )
    key_stats_df = materialize(key_stats_df)
    hot_keys_df = key_stats_df.dropna(subset="key").drop("flag")
    (total_work, n_hot_keys, is_flagged), top_hot_keys = run_in_parallel(
        left.sparkSession,
        key_stats_df.agg(F.sum("work"), count("key"), bool_or("flag")).first,
        hot_keys_df.orderBy(desc("work"), "key").limit(MAX_HOT_KEYS).collect,
    )
    return JoinStats(
        size, total_work or 0.0, hot_keys_df, n_hot_keys, top_hot_keys, bool(is_flagged)
    )


def cut_tiles(
    left: DataFrame, right: DataFrame, on: str, spread: tuple[str, str], load: JoinStats
) -> Tiles:
    """Tile and repartition both sides of a join or cogroup on ``on``, based on ``load``.

    ``spread`` names a column of each side that varies within a key. Slices are assigned by its hash
    rather than at random, so a retried task sends its rows to the same tiles.
    """
    spark, join_keys = left.sparkSession, [on]
    if load.work <= load.size**2:
        return Tiles(left, right, join_keys)
    if load.n_crowded:
        hot_keys_df = load.crowded.withColumnRenamed("key", on).drop("work")
        left = _slice(left, hot_keys_df, on, spread[0], own="left", other="right")
        right = _slice(right, hot_keys_df, on, spread[1], own="right", other="left")
        join_keys += _SLICE_COLUMNS
    n_tasks = estimate_num_tasks(spark, load)
    return Tiles(
        left.repartition(n_tasks, *join_keys),
        right.repartition(n_tasks, *join_keys),
        join_keys,
    )


def estimate_num_tasks(spark: SparkSession, load: JoinStats) -> int:
    """Return a task count that gives each task a few tiles and keeps all cores busy."""
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_task = TILES_PER_TASK * max(load.size, DEFAULT_TILE_ROWS) ** 2
    return n_cores * math.ceil(load.work / rows_per_task / n_cores)


def _slice(
    df: DataFrame, hot_keys_df: DataFrame, on: str, spread: str, own: str, other: str
) -> DataFrame:
    """Assign each row to a slice of its own side and replicate it for each slice of the other.

    A hot key's rows may all be in one file, so they are repartitioned before being replicated.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    hot_df = lookup_join(df, hot_keys_df, on, spread).repartition(n_cores, spread)
    replicated_df = hot_df.selectExpr(
        *df.columns,
        f"pmod(xxhash64({spread}), {own}_slices) AS {own}_slice",
        f"explode(sequence(0, {other}_slices - 1)) AS {other}_slice",
    )
    regular_df = lookup_join(df, hot_keys_df, on, spread, "left_anti")
    return replicated_df.union(regular_df.selectExpr(*df.columns, "0", "0"))
