"""Posting list joins for cases where only a small part of the join output is kept.

Input rows are ``id, member, is_listed``; a member's listed rows form its posting list. As in
``grouping``, each id has an owner partition (``home``), and a list is sent once to every partition
that has a row for its member. Here the lists are compressed for the shuffle, and the joined rows
are reduced before they leave the partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from corate.functions.list_parcels import (
    NO_PARTITION,
    Columns,
    Home,
    map_posting_lists,
    pack_lists,
)
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize
from corate.plans.tiling import DEFAULT_TILE_ROWS, TILES_PER_TASK, get_tile_rows

# Target rows per sender task and joined rows per owner partition, in tiles.
_SENDER_TILES = 2
_OWNER_TILES = 16
# Maximum joined rows, in tiles, that one sender serves from a single posting list.
_SERVED_TILES = 256
# A member is hot if its row count exceeds this fraction of a tile side.
_SHORT_LIST_FRACTION = 1 / 16
# An id is aggregated with a window if its rows fill at most roughly this fraction of a tile.
_WINDOW_FRACTION = 1 / 8

PartitionStep = Callable[[Home], Iterator[Columns]]


def max_rows_per_id(spark: SparkSession) -> int:
    """Return the maximum number of joined rows one id may have in its owner partition."""
    return TILES_PER_TASK * get_tile_rows(spark) ** 2


def max_short_list_length(spark: SparkSession) -> int:
    """Return the maximum row count of a member that ``find_hot_members`` does not report."""
    return math.ceil(_SHORT_LIST_FRACTION * get_tile_rows(spark))


def find_hot_members(df: DataFrame) -> DataFrame:
    """Return a materialized table of ``member, n_rows, length`` for the few hot members."""
    counts = count("*").alias("n_rows"), count_if("is_listed").alias("length")
    is_hot = col("n_rows") > max_short_list_length(df.sparkSession)
    return materialize(df.groupBy("member").agg(*counts).filter(is_hot))


def with_id_totals(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Add aggregates computed over all rows with the same ``id``.

    A window does this in one shuffle. Ids that a sample suggests are too large for the window are
    aggregated separately and joined back, which does not affect the result.
    """
    spark = df.sparkSession
    tile_rows = get_tile_rows(df.sparkSession)
    interval = math.ceil(_WINDOW_FRACTION * tile_rows)
    sample_counts_df = materialize(
        df.filter(xxhash64("id", "member") % interval == 0).groupBy("id").count()
    )
    n_sampled, max_count = sample_counts_df.agg(F.sum("count"), F.max("count")).first()
    n_tasks = _count_tasks(spark, (n_sampled or 0) * interval, TILES_PER_TASK)
    window_exprs = {
        name: agg.over(Window.partitionBy("id")) for name, agg in aggregates.items()
    }
    if (max_count or 0) <= tile_rows:
        return df.repartition(n_tasks, "id").withColumns(window_exprs)

    hot_ids_df = materialize(
        sample_counts_df.filter(col("count") > tile_rows).select("id")
    )
    hot_df, regular_df = (
        lookup_join(df, hot_ids_df, "id", "member", how) for how in ("semi", "anti")
    )
    hot_totals_df = hot_df.groupBy("id").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    hot_result_df = lookup_join(df, materialize(hot_totals_df), "id", "member")
    return (
        regular_df.repartition(n_tasks, "id")
        .withColumns(window_exprs)
        .unionByName(hot_result_df)
    )


def at_home(
    df: DataFrame,
    hot_members_df: DataFrame,
    n_rows: int,
    n_joined_rows: float,
    step: PartitionStep,
    schema: str,
) -> DataFrame:
    """Send posting lists to their owner partitions and apply ``step`` to each partition.

    Rows with the same ``place`` share a partition; rows with a null ``place`` only contribute to
    posting lists. Extra columns are passed through and must be doubles or contain no nulls.
    ``n_joined_rows`` may be an upper bound. ``hot_members_df`` comes from ``find_hot_members``.
    """
    spark = df.sparkSession
    tile_cells = get_tile_rows(df.sparkSession) ** 2
    n_senders = _count_tasks(spark, n_rows, _SENDER_TILES)
    n_owners = _count_tasks(spark, n_joined_rows, _OWNER_TILES)
    key_exprs = {name: col(name).cast("long") for name in ("id", "member")}
    owner = coalesce(pmod("place", lit(n_owners)), lit(NO_PARTITION))
    df = df.filter("is_listed OR place IS NOT NULL").withColumns(
        {**key_exprs, "home": owner}
    )
    payload_cols = df.drop("place", "home", "member").columns

    senders_needed = ceil(
        greatest(col("length") / _SERVED_TILES, lit(1)) * col("n_rows") / tile_cells
    )
    sender_counts_df = hot_members_df.select(
        "member", least(senders_needed, lit(n_senders)).alias("n_senders")
    )
    sender_id = (pmod(xxhash64("member"), lit(n_senders)) + col("turn")) % n_senders
    packed_schema = ", ".join(
        f"{name} binary" for name in ("member", "run_rows", "is_own", *payload_cols)
    )
    return (
        _replicate_to_senders(df, materialize(sender_counts_df.filter("n_senders > 1")))
        .repartitionById(n_senders, sender_id.cast("int"))
        .select("home", "member", *payload_cols)
        .mapInArrow(pack_lists, f"home bigint, {packed_schema}")
        .repartitionById(n_owners, col("home").cast("int"))
        .mapInArrow(
            lambda batches: map_posting_lists(batches, step, tile_cells), schema
        )
    )


def _replicate_to_senders(df: DataFrame, sender_counts_df: DataFrame) -> DataFrame:
    """Copy a member's list to each of its senders (``turn``) and split the owners among them."""
    if sender_counts_df.isEmpty():
        return df.withColumn("turn", lit(0))
    sender_offsets_sql = (
        "if(is_listed, sequence(0, n_senders - 1), array(pmod(home, n_senders)))"
    )
    return (
        lookup_join(df, sender_counts_df, "member", "id", "left")
        .fillna({"n_senders": 1})
        .withColumn("turn", explode(expr(sender_offsets_sql)))
        .withColumn(
            "home", expr(f"if(turn = pmod(home, n_senders), home, {NO_PARTITION})")
        )
    )


def _count_tasks(spark: SparkSession, n_rows: float, tiles_per_task: int) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_task = tiles_per_task * max(get_tile_rows(spark), DEFAULT_TILE_ROWS) ** 2
    return n_cores * max(1, math.ceil(n_rows / rows_per_task / n_cores))
