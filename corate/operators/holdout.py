"""Train/test splits of ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, lit

from corate.functions.hashing import deterministic_uniform
from corate.operators.cleaning import PAIR_KEY, distinct_pairs, has_ids, is_valid_rating
from corate.operators.profiles import other_id
from corate.plans.lookup import lookup_join
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize


@dataclass(frozen=True)
class Holdout:
    """Every rated or requested pair as ``user_id, movie_id, rating, is_requested``.

    Each part of the split is a filter on this table.
    """

    pairs: DataFrame

    @property
    def train(self) -> DataFrame:
        """The ratings of the pairs that were not requested."""
        return self.pairs.filter(~col("is_requested")).select(*PAIR_KEY, "rating")

    @property
    def truth(self) -> DataFrame:
        """The ground-truth ratings of the requested pairs."""
        has_ground_truth = col("is_requested") & col("rating").isNotNull()
        return self.pairs.filter(has_ground_truth).select(*PAIR_KEY, "rating")

    @property
    def requests(self) -> DataFrame:
        """The requested pairs, rated or not, without their ratings."""
        return self.pairs.filter("is_requested").select(PAIR_KEY)


def split_holdout(ratings: DataFrame, requests: DataFrame) -> Holdout:
    """Clean and split raw rows in one shuffle. Duplicate pairs keep their highest rating."""
    valid_ratings = ratings.filter(is_valid_rating()).select(
        *PAIR_KEY, "rating", lit(False).alias("is_requested")
    )
    valid_requests = requests.filter(has_ids()).select(
        *PAIR_KEY, lit(True).alias("is_requested")
    )
    pairs = (
        valid_ratings.unionByName(valid_requests, allowMissingColumns=True)
        .groupBy(PAIR_KEY)
        .agg(
            F.max("rating").alias("rating"),
            bool_or("is_requested").alias("is_requested"),
        )
    )
    return Holdout(materialize(pairs))


def get_train_ratings(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ratings whose pair is not requested. Ratings must already be clean."""
    return ratings.join(distinct_pairs(requests), PAIR_KEY, "left_anti")


def get_test_ratings(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ratings whose pair is requested. Ratings must already be clean."""
    return ratings.join(distinct_pairs(requests), PAIR_KEY, "left_semi")


def draw_holdout(ratings: DataFrame, fraction: float = 0.2, seed: int = 42) -> Holdout:
    """Hold out each pair with probability ``fraction``, determined only by its ids and the seed."""
    return _build_holdout(ratings, deterministic_uniform(seed, *PAIR_KEY) < fraction)


def split_folds(ratings: DataFrame, n_folds: int = 5, seed: int = 42) -> list[Holdout]:
    """Return k-fold cross-validation splits, in which every pair is held out exactly once."""
    fold = floor(deterministic_uniform(seed, *PAIR_KEY) * n_folds)
    return [
        _build_holdout(ratings, fold == fold_index) for fold_index in range(n_folds)
    ]


def hold_out_tail(ratings: DataFrame, by: str, min_train_ratings: int = 2) -> Holdout:
    """Hold out each user's least rated movie or, by ``movie_id``, each movie's least active rater.

    A random holdout mostly tests popular movies and active users; this one measures performance on
    the long tail. Ties go to the smaller id. The chosen movie or rater must have a second rating,
    and the user or movie it is held out from must keep at least ``min_train_ratings`` ratings.
    Ratings must already be clean.
    """
    other_col = other_id(by)
    rating_counts = materialize(
        ratings.groupBy(other_col).count().filter(col("count") > 1)
    )
    tail_pairs = top_k(
        lookup_join(ratings.select(PAIR_KEY), rating_counts, other_col, by),
        [by],
        ["count", other_col],
        1,
    )
    eligible_ids = ratings.groupBy(by).count().filter(col("count") > min_train_ratings)
    return split_holdout(ratings, tail_pairs.join(eligible_ids, by, "left_semi"))


def attach_truth(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each non-null prediction to its true ``rating``, dropping unmatched rows."""
    return ratings.select(*PAIR_KEY, "rating").join(
        predictions.dropna(subset="prediction"), PAIR_KEY
    )


def _build_holdout(ratings: DataFrame, is_requested: Column) -> Holdout:
    return Holdout(
        ratings.select(*PAIR_KEY, "rating", is_requested.alias("is_requested"))
    )
