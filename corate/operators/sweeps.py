"""Pair sweeps: compare each set with every set it overlaps and keep only the reduced result.

Overlapping pairs far outnumber ratings, so they are neither materialized nor shuffled. All pairs
of an anchor set are generated in its owner partition; see ``plans.homes``. Anchors with the same
longest posting list are co-located where they fit. An anchor with too many joined rows for one
partition falls back to a tiled join.

As in ``co_ratings``, each set is excluded from the join on its most frequent hub and carries its
hub ratings as columns. Sums are exact for every generated pair. Any pair that is not generated
shares at most one hub.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from corate.operators.overlap import IDS, suffix_columns, aggregate_co_ratings
from corate.plans.homes import (
    PartitionStep,
    at_home,
    find_hot_members,
    max_rows_per_id,
    max_short_list_length,
    with_id_totals,
)
from corate.plans.lookup import is_broadcastable, lookup_join
from corate.plans.scratch import materialize, stores_result
from corate.plans.tiling import tiled_join


def sweep_pairs(
    sets_df: DataFrame,
    hubs: list[int],
    step: PartitionStep,
    schema: str,
    reduce_tiled_pairs: Callable[[DataFrame], DataFrame],
    requests_df: DataFrame | None = None,
    **traits: Column,
) -> DataFrame:
    """Apply ``step`` to each owner partition and ``reduce_tiled_pairs`` to the tiled pairs.

    The combined result has the given ``schema``. If ``requests_df`` (``id, member``) is provided,
    only its sets are anchors, and their partitions also receive the requested posting lists.
    ``traits`` are aggregates over a set's rows; request rows have ``is_listed`` set to false.
    ``reduce_tiled_pairs`` receives ``co_ratings`` with the anchor on side a, the traits of both
    sides and ``n_hubs``, the number of common hubs. ``rating`` is optional if no sum is used.
    """
    rows = sets_df.withColumn("is_listed", lit(True))
    max_rows = max_rows_per_id(sets_df.sparkSession)
    if requests_df is not None:
        unlisted_df = requests_df.withColumn("is_listed", lit(False))
        rows = rows.unionByName(unlisted_df, allowMissingColumns=True)
    rows = rows.dropna(subset=["id", "member"])
    rating_cols = ["rating"] * ("rating" in sets_df.columns)
    rows = rows if rating_cols else rows.withColumn("rating", lit(0.0))

    for rank, hub in enumerate(hubs):
        is_hub = col("member") == hub
        is_listed = col("is_listed")
        traits[f"hub_{rank}"] = F.max(when(is_hub & is_listed, col("rating")))
        if requests_df is not None:
            traits[f"asks_{rank}"] = count_if(is_hub & ~is_listed)
    hot_members_df = find_hot_members(rows)
    assigned_df = _assign_anchor_placement(
        rows, hot_members_df, hubs, traits, all_ask=requests_df is None
    )
    n_rows, n_joined_rows, has_oversized = assigned_df.selectExpr(
        "count(*)", "nvl(sum(if(place IS NULL, 0, length)), 0)", "any(is_homeless)"
    ).first()
    if n_joined_rows <= max_rows:
        return reduce_tiled_pairs(
            _build_tiled_pairs(
                assigned_df, "is_homeless OR place IS NOT NULL", hubs, list(traits)
            )
        )

    input_df = assigned_df.filter(col("length") <= max_rows)
    input_df = input_df.select(
        "id", "member", "is_listed", "place", *rating_cols, *traits
    )
    result_df = at_home(input_df, hot_members_df, n_rows, n_joined_rows, step, schema)
    if has_oversized:
        return result_df.unionByName(
            reduce_tiled_pairs(
                _build_tiled_pairs(assigned_df, "is_homeless", hubs, list(traits))
            )
        )
    return result_df


@stores_result
def _assign_anchor_placement(
    rows: DataFrame,
    crowded: DataFrame,
    hubs: list[int],
    traits: dict[str, Column],
    all_ask: bool,
) -> DataFrame:
    """Return the rows to join, with a posting list ``length`` bound and partition key ``place``."""
    spark = rows.sparkSession
    length = col("length")
    is_listed = col("is_listed")
    lengths_df = crowded.drop("n_rows")
    with_length_df = (
        lookup_join(rows, lengths_df, "member", "id", "left")
        .withColumn("length", greatest(length, lit(max_short_list_length(spark))))
        .withColumn("rating", col("rating").cast("double"))
    )
    # The aggregates scan these rows several times; materialize to avoid repeating a shuffle join.
    with_length_df = (
        with_length_df if is_broadcastable(lengths_df) else materialize(with_length_df)
    )
    rank = array_position(lit(hubs).cast("array<long>"), col("member"))
    listed_hub_rank = when(is_listed & (rank > 0), rank)
    # Pack the list length and member hash into one long so that max() identifies the longest list.
    packed_length = shiftleft(length, 32) + shiftrightunsigned(xxhash64("member"), 32)
    aggregates = {
        "is_anchor": F.max(~is_listed | lit(all_ask)),
        "top_hub": F.min(listed_hub_rank.cast("int")),
        "top_length": min_by(length, listed_hub_rank),
        "all_lengths": F.sum(when(is_listed | (rank == 0), length)),
        "longest": F.max(when(rank == 0, packed_length)),
    }
    n_joined_rows = expr("all_lengths - nvl(top_length, 0)")
    max_rows = max_rows_per_id(spark)
    # Use enough buckets to fit even if every set in the list were this large and assigned to them.
    bucket = pmod(
        xxhash64("id"), ceil(shiftright("longest", 32) * (n_joined_rows / max_rows))
    )
    partition_key = F.hash("longest", coalesce(bucket, col("id")))
    return (
        with_id_totals(with_length_df, aggregates | traits)
        .filter((rank == 0) | (listed_hub_rank > col("top_hub")))
        .select(
            *("id", "member", "rating", "is_listed", "length", "top_hub", *traits),
            when(col("is_anchor") & (n_joined_rows <= max_rows), partition_key).alias(
                "place"
            ),
            (col("is_anchor") & (n_joined_rows > max_rows)).alias("is_homeless"),
        )
    )


def _build_tiled_pairs(
    assigned_df: DataFrame, is_anchor: str, hubs: list[int], traits: list[str]
) -> DataFrame:
    """Build pairs with a tiled shuffle join for sets matching the SQL predicate ``is_anchor``."""
    hub_cols = [f"hub_{rank}" for rank in range(len(hubs))]
    listed_df = assigned_df.filter("is_listed")
    sides = suffix_columns(listed_df.filter(is_anchor), "a", "member"), suffix_columns(
        listed_df, "b", "member"
    )
    joined_df = tiled_join(*sides, "member", ("id_a", "id_b")).filter("id_a <> id_b")
    joined_df = joined_df.withColumns(
        {f"hub_ratings_{s}": array(*(f"{name}_{s}" for name in hub_cols)) for s in "ab"}
    )
    sums_df = aggregate_co_ratings(
        joined_df, [*IDS, *(f"{name}_{s}" for name in traits for s in "ab")], hubs
    )
    common_hub_flags = (
        expr(f"int({name}_a IS NOT NULL AND {name}_b IS NOT NULL)") for name in hub_cols
    )
    return sums_df.withColumn("n_hubs", sum(common_hub_flags, lit(0)))
