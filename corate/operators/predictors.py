"""User-based and item-based collaborative filtering.

Each predictor returns one row per request. ``source`` records how the prediction was made:
``neighbours``, the fallback ``user_mean`` or ``pooled_mean``, ``cold_item`` or ``cold_user``.
Pass materialized ``rating_means`` as ``means`` to reuse them across predictors on one training set.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from corate.functions.numeric import RATING_BOUNDS, Bounds, clamp
from corate.operators.baselines import (
    fill_cold_items,
    mean_rating,
    pooled_mean,
    with_means,
)
from corate.operators.cleaning import PAIR_KEY
from corate.operators.jaccard import DEFAULT_THRESHOLD
from corate.operators.lsh import MinHash, lsh_similar_sets
from corate.operators.neighbours import (
    DEFAULT_NEIGHBOURS,
    movie_neighbours,
    similar_neighbours,
    top_k_neighbours,
    user_neighbours,
)
from corate.operators.overlap import as_sets
from corate.operators.profiles import rating_means
from corate.plans.parallel import run_in_parallel
from corate.plans.scratch import materialize

# A weighted rating sum within this tolerance of 0 has cancelled out and carries no signal.
_CANCELLATION_TOLERANCE = 1e-7


def predict_user_cf(
    train: DataFrame,
    requests: DataFrame,
    k: int | None = None,
    bounds: Bounds = RATING_BOUNDS,
    means: DataFrame | None = None,
) -> DataFrame:
    """Predict the user's mean plus the weighted deviation of the movie's raters from their own means.

    Uses all raters, including those with negative weights, unless ``k`` limits it to the most similar.
    """
    neighbours, means = _compute_neighbours_and_means(
        train, means, lambda: user_neighbours(train, requests, k)
    )
    if k is not None:
        neighbours = top_k_neighbours(neighbours, k)
    return predict_from_users(neighbours, requests, means, bounds)


def predict_from_users(
    neighbours: DataFrame,
    requests: DataFrame,
    means: DataFrame,
    bounds: Bounds = RATING_BOUNDS,
) -> DataFrame:
    """Compute user-based predictions from selected neighbours and materialized ``rating_means``."""
    deviation = col("neighbour_rating") - col("neighbour_mean")
    weighted_deviation = F.sum(col("weight") * deviation) / F.sum(F.abs("weight"))
    adjustments = neighbours.groupBy(PAIR_KEY).agg(weighted_deviation.alias("shift"))
    joined = with_means(requests, means).join(adjustments, PAIR_KEY, "left")
    return fill_cold_items(
        joined,
        clamp(mean_rating("user") + coalesce("shift", lit(0.0)), bounds),
        when(col("shift").isNull(), "user_mean").otherwise("neighbours"),
    )


def predict_item_cf(
    train: DataFrame,
    requests: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    bounds: Bounds = RATING_BOUNDS,
    means: DataFrame | None = None,
) -> DataFrame:
    """Predict the weighted average of the user's ratings of the ``k`` most similar movies."""
    neighbours, means = _compute_neighbours_and_means(
        train, means, lambda: movie_neighbours(train, requests, k)
    )
    return predict_from_movies(top_k_neighbours(neighbours, k), requests, means, bounds)


def predict_item_cf_lsh(
    train: DataFrame,
    requests: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    lsh: MinHash = MinHash(),
    bounds: Bounds = RATING_BOUNDS,
    means: DataFrame | None = None,
) -> DataFrame:
    """Run ``predict_item_cf_from_pairs`` on the pairs that MinHash LSH finds in the training set."""
    similar_pairs = lsh_similar_sets(
        as_sets(train, "movie_id"), threshold, lsh, min_common=2
    )
    return predict_item_cf_from_pairs(
        train, requests, materialize(similar_pairs), bounds, means
    )


def predict_item_cf_from_pairs(
    train: DataFrame,
    requests: DataFrame,
    similar_pairs: DataFrame,
    bounds: Bounds = RATING_BOUNDS,
    means: DataFrame | None = None,
) -> DataFrame:
    """Predict the Pearson-weighted average of the user's ratings of all neighbours in ``similar_pairs``."""
    find_neighbours = partial(similar_neighbours, train, requests, similar_pairs)
    neighbours, means = _compute_neighbours_and_means(train, means, find_neighbours)
    return predict_from_movies(neighbours, requests, means, bounds)


def predict_from_movies(
    neighbours: DataFrame,
    requests: DataFrame,
    means: DataFrame,
    bounds: Bounds = RATING_BOUNDS,
) -> DataFrame:
    """Compute item-based predictions from selected neighbours and materialized ``rating_means``."""
    weighted_ratings = neighbours.groupBy(PAIR_KEY).agg(
        weighted_neighbour_rating(lit(True)).alias("vote")
    )
    return fill_cold_items(
        with_means(requests, means).join(weighted_ratings, PAIR_KEY, "left"),
        item_prediction(col("vote"), bounds),
        when(col("vote").isNull(), "pooled_mean").otherwise("neighbours"),
    )


def weighted_neighbour_rating(condition: Column) -> Column:
    """Aggregate the neighbours that match ``condition`` into a weighted average rating.

    The result is null if none match or if their weighted ratings cancel out.
    """
    weight = when(condition, col("weight"))
    weighted_sum = F.sum(weight * col("neighbour_rating"))
    return when(
        F.abs(weighted_sum) > _CANCELLATION_TOLERANCE,
        weighted_sum / F.sum(F.abs(weight)),
    )


def item_prediction(weighted_rating: Column, bounds: Bounds = RATING_BOUNDS) -> Column:
    """Return the weighted rating, or the pooled mean if it is null, clamped to ``bounds``."""
    return clamp(coalesce(weighted_rating, pooled_mean()), bounds)


def _compute_neighbours_and_means(
    train: DataFrame, means: DataFrame | None, find_neighbours: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Return the neighbours and ``means``, materializing ``rating_means`` in parallel if not given."""
    if means is not None:
        return [find_neighbours(), means]
    spark = train.sparkSession
    return run_in_parallel(
        spark, find_neighbours, lambda: materialize(rating_means(train))
    )
