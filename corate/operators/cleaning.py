"""Validate and deduplicate raw ratings to one row per user and movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from corate.functions.numeric import is_finite

PAIR_KEY = ["user_id", "movie_id"]

VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``movie_id`` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Return whether a row has both ids and a finite rating, even one outside ``VALID_RATINGS``."""
    return has_ids() & is_finite(col("rating"))


def recency_key() -> Column:
    """Return the sort key for a pair's ratings: timestamp (nulls first), then rating."""
    return struct("rated_at", "rating")


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user-movie pairs, regardless of rating."""
    return df.filter(has_ids()).select(PAIR_KEY).distinct()


def highest_ratings(df: DataFrame) -> DataFrame:
    """Return the highest valid rating for each pair."""
    return (
        df.filter(is_valid_rating())
        .groupBy(PAIR_KEY)
        .agg(F.max("rating").alias("rating"))
    )


def latest_ratings(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each pair's latest valid ``rating`` and its ``rated_at``, plus any ``extra_aggs``."""
    pairs = (
        df.filter(is_valid_rating())
        .groupBy(PAIR_KEY)
        .agg(F.max(recency_key()).alias("latest"), *extra_aggs)
    )
    return pairs.select(
        *PAIR_KEY,
        "latest.rating",
        "latest.rated_at",
        *pairs.columns[len(PAIR_KEY) + 1 :],
    )


def get_earliest_ratings(df: DataFrame) -> DataFrame:
    """Return each pair's earliest valid ``rating`` and its ``rated_at``.

    Rows without a timestamp are ignored, and ties go to the highest rating.
    """
    earliest = F.min(struct("rated_at", (-col("rating")).alias("negated"), "rating"))
    timestamped = df.filter(is_valid_rating() & col("rated_at").isNotNull())
    pairs = timestamped.groupBy(PAIR_KEY).agg(earliest.alias("first"))
    return pairs.select(*PAIR_KEY, "first.rating", "first.rated_at")


def build_quality_report(df: DataFrame) -> DataFrame:
    """Count missing values, off-scale ratings, duplicates and conflicts in one scan, as one row."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    has_finite_rating = is_finite(col("rating"))
    valid_rating = when(is_valid_rating(), col("rating"))
    metrics = {
        "n_rows": F.sum("count"),
        "n_missing_id": count_where(~has_ids()),
        "n_missing_rating": count_where(~has_finite_rating),
        "n_off_scale": count_where(
            has_finite_rating & ~col("rating").isin(VALID_RATINGS)
        ),
        "n_usable": count_where(is_valid_rating()),
        "n_copies": count_where(is_valid_rating()) - count(valid_rating),
        "n_pairs": count(valid_rating) > 0,
        "n_conflicting_pairs": F.min(valid_rating) < F.max(valid_rating),
    }
    per_pair = (
        df.groupBy(*PAIR_KEY, "rating", "rated_at")
        .count()
        .groupBy(PAIR_KEY)
        .agg(*(metric.cast("long").alias(name) for name, metric in metrics.items()))
    )
    return per_pair.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics)
    )
