"""Many-to-many joins that are aggregated without shuffling the join output.

These joins produce far more rows than they read, and a plain group-by would shuffle all of them.
Instead, each left id is assigned an owner partition. The right side is collected into one posting
list per join key, and each list is sent once to every partition that needs it. All joined rows for
an id are then produced by a single task.

Ids with the same longest list are co-located where they fit, which minimizes copies of that list.
An id with too many joined rows for one task has no owner and falls back to a tiled shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize, stores_result
from corate.plans.tiling import (
    TILES_PER_TASK,
    JoinStats,
    estimate_num_tasks,
    measure_join,
    tiled_join,
)

OWNER_COLUMN = "home"

# Up to this many tiles, shuffling the join output is cheaper than assigning owner partitions.
_SHUFFLED_TILES = 32
# Number of owner partitions per sender task.
_OWNERS_PER_SENDER = 8
_NO_OWNER = -1

# Join predicate over a left id and a right row, which is passed as a struct.
JoinCondition = Callable[[Column, Column], Column]


def grouped_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    ids: tuple[str, str],
    aggregate: Callable[[DataFrame], DataFrame],
    load: JoinStats | None = None,
    meets: JoinCondition = lambda left_id, row: lit(True),
) -> DataFrame:
    """Inner join on ``on``, filter by the predicate ``meets`` and apply ``aggregate``.

    ``ids`` names the id column of each side. ``aggregate`` receives all rows for a subset of left
    ids, and needs no shuffle if it also groups by ``OWNER_COLUMN``. ``meets`` must be monotonic: a
    right row that matches a left id must also match all smaller ids.
    """
    load = load or measure_join(left, right, on)
    condition = meets(col(ids[0]), struct(*right.drop(on).columns))

    def aggregate_tiled(df: DataFrame, stats: JoinStats | None) -> DataFrame:
        joined_df = tiled_join(df, right, on, ids, stats).withColumn(
            OWNER_COLUMN, lit(_NO_OWNER)
        )
        return aggregate(joined_df.filter(condition)).drop(OWNER_COLUMN)

    if load.work <= _SHUFFLED_TILES * load.size**2:
        return aggregate_tiled(left, load)
    assigned_df = _assign_owners(left, right, on, ids[0], load)
    owned_df = assigned_df.filter(col(OWNER_COLUMN) != _NO_OWNER)
    unowned_df = assigned_df.filter(col(OWNER_COLUMN) == _NO_OWNER)
    result_df = aggregate(
        join_at_home(owned_df, right, on, ids, load, meets).filter(condition)
    ).drop(OWNER_COLUMN)
    return (
        result_df
        if unowned_df.isEmpty()
        else result_df.unionByName(aggregate_tiled(unowned_df.drop(OWNER_COLUMN), None))
    )


def join_at_home(
    left: DataFrame,
    right: DataFrame,
    on: str,
    ids: tuple[str, str],
    load: JoinStats,
    meets: JoinCondition,
) -> DataFrame:
    """Join within each ``OWNER_COLUMN`` partition, pruning right rows that match no id in it."""
    spark = left.sparkSession
    payload_cols = right.drop(on).columns
    n_owners = estimate_num_tasks(spark, load)
    n_senders = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_owners / _OWNERS_PER_SENDER)
    )

    sliced_df = right.withColumn("slice", lit(0))
    if load.n_crowded:
        hot_keys_df = load.crowded.select(col("key").alias(on), "right_slices")
        slice_id = pmod(xxhash64(ids[1]), "right_slices")
        sliced_df = lookup_join(right, hot_keys_df, on, ids[1], "left").withColumn(
            "slice", slice_id
        )
    lists_df = sliced_df.repartition(n_senders, on, "slice").groupBy(on, "slice")
    lists_df = lists_df.agg(collect_list(struct(*payload_cols)).alias("entries"))
    requests_df = (
        left.groupBy(on, OWNER_COLUMN)
        .agg(F.min(ids[0]).alias(ids[0]))
        .repartition(n_senders, on)
    )
    routed_df = lists_df.repartition(n_senders, on).join(requests_df.hint("merge"), on)
    min_id = col(ids[0])
    pruned_df = routed_df.withColumn(
        "entries", F.filter("entries", lambda row: meets(min_id, row))
    )

    # One array per column takes far fewer bytes than an array of structs.
    packed_df = pruned_df.select(
        OWNER_COLUMN, on, *(col("entries")[name].alias(name) for name in payload_cols)
    )
    shuffled_df = packed_df.repartitionById(n_owners, OWNER_COLUMN)
    unpacked_df = shuffled_df.select(
        OWNER_COLUMN, on, inline(arrays_zip(*payload_cols))
    )
    return (
        left.repartitionById(n_owners, OWNER_COLUMN)
        .hint("shuffle_hash")
        .join(unpacked_df, [OWNER_COLUMN, on])
    )


@stores_result
def _assign_owners(
    left: DataFrame, right: DataFrame, on: str, by: str, load: JoinStats
) -> DataFrame:
    """Add ``OWNER_COLUMN`` to the left rows. Rows with the same ``by`` value share an owner."""
    keys_df = left.selectExpr(on, "true AS is_left").union(
        right.selectExpr(on, "false")
    )
    key_counts_df = keys_df.groupBy(on).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )
    totals_df = (
        lookup_join(left.select(by, on), materialize(key_counts_df), on, by)
        .groupBy(by)
        .agg(
            expr("sum(n_right + 1D) AS work"),
            F.max(struct("n_right", "n_left", on)).alias("longest"),
        )
    )
    n_joined_rows = col("work")
    max_rows = TILES_PER_TASK * load.size**2
    # Use enough buckets to fit even if every id in the list were this large and assigned to them.
    bucket = pmod(xxhash64(by), ceil(col("longest.n_left") * n_joined_rows / max_rows))
    owner = pmod(
        xxhash64(f"longest.{on}", bucket),
        lit(estimate_num_tasks(left.sparkSession, load)),
    )
    owners_df = totals_df.select(
        by,
        when(n_joined_rows > max_rows, _NO_OWNER)
        .otherwise(owner)
        .cast("int")
        .alias(OWNER_COLUMN),
    )
    assigned_df = lookup_join(
        left.dropna(subset=on), materialize(owners_df), by, on, "left"
    )
    return assigned_df.fillna({OWNER_COLUMN: _NO_OWNER}).sortWithinPartitions(
        OWNER_COLUMN, by
    )
