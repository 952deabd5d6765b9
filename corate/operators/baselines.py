"""Baseline predictors using means and biases. They also serve as fallbacks for other predictors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, try_divide, when

from corate.functions.kernels import sum_residuals
from corate.functions.numeric import RATING_BOUNDS, Bounds, clamp
from corate.operators.cleaning import PAIR_KEY
from corate.operators.profiles import (
    KINDS,
    select_kind,
    rating_means,
    join_users_and_movies,
)
from corate.operators.rating_blocks import RatingBlocks, rating_blocks
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize, scratch_scope, replace_materialized

_RESIDUAL_SCHEMA = (
    "id bigint, is_sliced boolean, readers array<int>, n bigint, total double"
)
# Packing a rating uses about as much memory as a vector of this rank, which is more than a bias.
_BLOCK_RANK = 8


def with_means(requests: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``n_user, total_user, n_movie, total_movie`` from materialized ``rating_means``.

    Counts are 0 for an unknown user or movie. The column expressions below rely on these columns.
    """
    stats_dfs = (
        select_kind(means, kind, **{f"n_{kind}": "n", f"total_{kind}": "total"})
        for kind in KINDS
    )
    return join_users_and_movies(requests, *stats_dfs).fillna(
        0, [f"n_{kind}" for kind in KINDS]
    )


def mean_rating(kind: str) -> Column:
    """Return the user's or movie's mean training rating, or null if it has no ratings."""
    return try_divide(f"total_{kind}", f"n_{kind}")


def pooled_mean() -> Column:
    """Return the mean of the user's and movie's combined ratings, not the mean of their means."""
    total = col("total_user") + col("total_movie")
    return try_divide(total, col("n_user") + col("n_movie"))


def is_warm() -> Column:
    """Return whether both the user and the movie appear in the training data."""
    return (col("n_user") > 0) & (col("n_movie") > 0)


def cold_start_source(default: Column | str) -> Column:
    """Label unknown users ``cold_user``, then unknown movies ``cold_item``, else ``default``."""
    cold_start_label = when(col("n_user") == 0, "cold_user").when(
        col("n_movie") == 0, "cold_item"
    )
    return cold_start_label.otherwise(default)


def overall_mean(ratings: DataFrame) -> Column:
    """Return the global mean rating as a literal column, or null if there are no ratings."""
    return lit(ratings.agg(avg("rating")).first()[0]).cast("double")


def split_cold_items(
    requests: DataFrame, train: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split requests into those whose movie appears in ``train`` and those whose movie does not."""
    known_movies = materialize(train.select("movie_id").distinct())
    return (
        lookup_join(requests, known_movies, "movie_id", "user_id", "left_semi").select(
            requests.columns
        ),
        lookup_join(requests, known_movies, "movie_id", "user_id", "left_anti").select(
            requests.columns
        ),
    )


def fill_cold_items(
    df: DataFrame, prediction: Column, source: Column | str
) -> DataFrame:
    """Build predictions from the output of ``with_means``, using ``prediction`` for warm requests.

    Unknown movies fall back to the user's unclamped mean. Unknown users get a null prediction.
    """
    return df.select(
        *PAIR_KEY,
        when(is_warm(), prediction).otherwise(mean_rating("user")).alias("prediction"),
        cold_start_source(source).alias("source"),
    )


def predict_pooled_mean(
    train: DataFrame, requests: DataFrame, bounds: Bounds = RATING_BOUNDS
) -> DataFrame:
    """Predict the clamped ``pooled_mean``, handling cold starts with ``fill_cold_items``."""
    enriched = with_means(requests, materialize(rating_means(train)))
    return fill_cold_items(enriched, clamp(pooled_mean(), bounds), "pooled_mean")


def predict_bias_baseline(
    train: DataFrame,
    requests: DataFrame,
    passes: int = 10,
    damping: float = 5.0,
    bounds: Bounds = RATING_BOUNDS,
) -> DataFrame:
    """Predict every request as the global mean plus a user bias and a movie bias.

    Each pass refits the movie biases and then the user biases on the other kind's residuals.
    ``damping`` shrinks each bias towards 0, acting as that many extra ratings with zero residual.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed.")
    (global_mean,) = train.agg(avg("rating")).first()
    mean_col = lit(global_mean).cast("double")
    biases = _fit_biases(train, global_mean, passes, damping)
    joined = join_users_and_movies(requests, *biases).fillna(
        0.0, ["user_offset", "movie_offset"]
    )
    prediction = clamp(mean_col + col("user_offset") + col("movie_offset"), bounds)
    return joined.select(
        *PAIR_KEY, prediction.alias("prediction"), lit("offsets").alias("source")
    )


def _fit_biases(
    train: DataFrame, global_mean: float, passes: int, damping: float
) -> list[DataFrame]:
    """Fit the user and movie biases. Ratings stay in their blocks; only biases are shuffled."""
    with scratch_scope(train.sparkSession) as keep, rating_blocks(
        train, _BLOCK_RANK
    ) as blocks_by_kind:
        fixed_biases, checkpoints, fitted = (
            blocks_by_kind["movie"].needed_ids().withColumn("offset", lit(0.0)),
            {},
            {},
        )
        for kind in passes * ["movie", "user"]:
            sums = _compute_residuals(blocks_by_kind[kind], fixed_biases, global_mean)
            checkpoints[kind] = (
                replace_materialized(checkpoints[kind], sums)
                if kind in checkpoints
                else materialize(sums)
            )
            sums = (
                _unite_slices(checkpoints[kind])
                if blocks_by_kind[kind].has_slices
                else checkpoints[kind]
            )
            fixed_biases = fitted[kind] = sums.withColumn(
                "offset", col("total") / (col("n") + damping)
            )
        bias_dfs = (
            fitted[k].selectExpr(f"id AS {k}_id", f"offset AS {k}_offset")
            for k in KINDS
        )
        return [keep(biases.distinct()) for biases in bias_dfs]


def _compute_residuals(
    blocks: RatingBlocks, fixed_biases: DataFrame, global_mean: float
) -> DataFrame:
    vectors = fixed_biases.withColumn("features", array("offset"))
    return blocks.apply(
        vectors,
        lambda block, fixed: sum_residuals(block, fixed, global_mean),
        _RESIDUAL_SCHEMA,
    )


def _unite_slices(sums: DataFrame) -> DataFrame:
    """Replace each slice's ``n`` and ``total`` with the sums over all slices of the same id."""
    slices = sums.filter("is_sliced")
    totals = materialize(
        slices.groupBy("id").sum("n", "total").toDF("id", "n", "total")
    )
    updated_slices = lookup_join(slices.drop("n", "total"), totals, "id", "readers")
    return sums.filter("NOT is_sliced").unionByName(updated_slices)
