"""Pearson correlation weights between users or between movies, computed over their co-ratings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from corate.functions.numeric import pearson
from corate.operators.overlap import (
    EXTREME_RATING_THRESHOLD,
    IS_EXTREME_RATING,
    as_sets,
    symmetrize_pairs,
    co_ratings,
    co_ratings_of,
    measure_self_join,
    join_both_sides,
)
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize
from corate.plans.tiling import JoinStats

SUM_COLUMNS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def pearson_weights(
    ratings: DataFrame,
    by: str,
    anchors: DataFrame | None = None,
    load: JoinStats | None = None,
) -> DataFrame:
    """Return ``id_a, id_b, n_common, mean_a, mean_b, weight`` for pairs of ids in column ``by``.

    Both means cover the co-ratings only. Pairs with fewer than two co-ratings have weight 0 and
    are omitted. ``anchors``, any table with the column ``by``, limits the result to pairs that
    include one of its ids. ``load`` is the result of ``measure_self_join``, if already computed.
    """
    anchor_ids = None if anchors is None else anchors.select(col(by).alias("id"))
    return compute_set_weights(as_sets(ratings, by, "rating"), anchor_ids, load)


def compute_set_weights(
    sets: DataFrame,
    anchors: DataFrame | None = None,
    load: JoinStats | None = None,
    directed: bool = False,
) -> DataFrame:
    """Compute ``pearson_weights`` from ``id, member, rating`` rows; see ``co_ratings``."""
    load = load or measure_self_join(sets)
    aggregate_fn = partial(
        co_ratings, min_common=2, anchors=anchors, load=load, directed=directed
    )
    return compute_centred_weights(sets, aggregate_fn, load)


def pearson_weights_for_pairs(
    pairs: DataFrame, ratings: DataFrame, by: str
) -> DataFrame:
    """Compute ``pearson_weights`` for the given ``id_a, id_b, n_a, n_b`` only, keeping both sizes."""
    return compute_centred_weights(
        as_sets(ratings, by, "rating"), partial(co_ratings_of, pairs)
    )


def build_neighbour_lists(
    weights: DataFrame, by: str, condition: str = "weight <> 0", **extra_cols: str
) -> DataFrame:
    """Return ``by, neighbour_id, weight`` in both directions for pairs that match the condition.

    ``extra_cols`` maps additional output columns to columns of ``weights``; side b is the neighbour.
    """
    return build_directed_neighbour_lists(
        symmetrize_pairs(weights, condition), by, **extra_cols
    )


def build_directed_neighbour_lists(
    weights: DataFrame, by: str, **extra_cols: str
) -> DataFrame:
    """Like ``build_neighbour_lists``, but unfiltered and only from side a to side b."""
    return weights.select(
        col("id_a").alias(by),
        col("id_b").alias("neighbour_id"),
        "weight",
        *(col(source).alias(name) for name, source in extra_cols.items()),
    )


def centre_sets(
    sets: DataFrame, load: JoinStats | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Centre each set that has only extreme ratings on its rating closest to 0; weights are unaffected.

    Also returns each set's offset as ``id, origin``, or None if no rating is extreme. Passing the
    result of ``measure_self_join`` as ``load`` avoids a scan to check for extreme ratings.
    """
    if not load.is_flagged if load else sets.filter(IS_EXTREME_RATING).isEmpty():
        return sets, None
    rating = col("rating")
    closest_to_zero = min_by(rating, struct(F.abs(rating), rating))
    offset = when(
        F.abs(closest_to_zero) > EXTREME_RATING_THRESHOLD, closest_to_zero
    ).otherwise(0.0)
    offsets = materialize(sets.groupBy("id").agg(offset.alias("origin")))
    centred = lookup_join(sets, offsets, "id", "member").withColumn(
        "rating", rating - col("origin")
    )
    return materialize(centred.select(sets.columns)), offsets


def weights_from_sums(sums: DataFrame) -> DataFrame:
    """Derive ``mean_a, mean_b, weight`` from the five ``co_ratings`` sums and drop the sums."""
    n = col("n_common")
    derived_cols = {
        "mean_a": col("sum_a") / n,
        "mean_b": col("sum_b") / n,
        "weight": pearson(n, *map(col, SUM_COLUMNS)),
    }
    return sums.withColumns(derived_cols).drop(*SUM_COLUMNS)


def compute_centred_weights(
    sets: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    load: JoinStats | None = None,
) -> DataFrame:
    """Compute weights from ``aggregate_fn`` of the centred sets, then uncentre means and any ``rating_b``."""
    centred, offsets = centre_sets(sets, load)
    weights = weights_from_sums(aggregate_fn(centred))
    if offsets is None:
        return weights
    centred_cols = [
        name for name in ("mean_a", "mean_b", "rating_b") if name in weights.columns
    ]
    restored_cols = {
        name: col(name) + col(f"origin_{name[-1]}") for name in centred_cols
    }
    return (
        join_both_sides(weights, offsets)
        .withColumns(restored_cols)
        .select(weights.columns)
    )
