"""Ranking utilities that avoid sending an entire table or large group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
)

from corate.plans.scratch import materialize
from corate.plans.tiling import get_tile_rows

# monotonically_increasing_id reserves this many ids for each partition.
_PARTITION_ID_STRIDE = 2**33

# Group size that one task can sort quickly, in tile sides (65,536 rows by default).
_WINDOW_TILES = 128


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per
    group of any size (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 0-based ``position`` column, ordered by ``order_by``.

    The rows are range-sorted and materialized; only one count per partition is collected.
    """
    sorted_df = _sort_with_row_ids(df, order_by)
    counts = dict(sorted_df.groupBy("piece").count().collect())
    offsets = accumulate(
        (counts.get(p, 0) for p in range(max(counts, default=0))), initial=0
    )
    position = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[piece] + stamp"
    )
    return sorted_df.select(*df.columns, position.alias("position"))


def with_group_position(
    df: DataFrame,
    group_by: list[str],
    order_by: Sequence[Column | str],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group and the group size, ``group_rows``.

    A group may span many partitions. A plain window is used only if ``max_group_size`` is known to
    be small.
    """
    if max_group_size <= _WINDOW_TILES * get_tile_rows(df.sparkSession):
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "position": row_number().over(window) - 1,
                "group_rows": count("*").over(full_window),
            }
        )
    return assign_group_positions(
        _sort_with_row_ids(df, [*group_by, *order_by]), group_by, "piece"
    ).drop("piece")


def assign_group_positions(
    indexed_df: DataFrame, group_by: list[str], chunk_col: str
) -> DataFrame:
    """Convert ``stamp`` to ``position`` and ``group_rows`` for groups stored in ordered chunks.

    ``stamp`` must be consecutive within each chunk of a group. The window sees one row per chunk
    and the join key includes the chunk, so neither has a hot key.
    """
    window = Window.partitionBy(*group_by)
    offsets_df = (
        indexed_df.groupBy(*group_by, chunk_col)
        .agg(count("*").alias("n"), F.max("stamp").alias("last_stamp"))
        .select(
            *group_by,
            chunk_col,
            (F.sum("n").over(window.orderBy(chunk_col)) - 1 - col("last_stamp")).alias(
                "shift"
            ),
            F.sum("n").over(window).alias("group_rows"),
        )
    )
    position = (col("stamp") + col("shift")).alias("position")
    output_cols = indexed_df.drop("stamp").columns
    return indexed_df.join(offsets_df, [*group_by, chunk_col]).select(
        *output_cols, position, "group_rows"
    )


def _sort_with_row_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize, adding a partition id (``piece``) and index within it (``stamp``)."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("stamp", monotonically_increasing_id())
    )
    return sorted_df.selectExpr(
        *df.columns,
        f"int(stamp div {_PARTITION_ID_STRIDE}) AS piece",
        f"stamp % {_PARTITION_ID_STRIDE} AS stamp",
    )
