"""Queries for Pearson weights and for neighbourhood and baseline predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.jobs.stored_pairs import predict_from_stored_pairs, store_similar_pairs
from corate.operators import recommend
from corate.operators.baselines import predict_bias_baseline, predict_pooled_mean
from corate.operators.cleaning import PAIR_KEY
from corate.operators.holdout import Holdout
from corate.operators.jaccard import find_similar_sets
from corate.operators.neighbours import (
    DEFAULT_NEIGHBOURS,
    movie_neighbours,
    similar_neighbours,
    top_k_neighbours,
    user_neighbours,
)
from corate.operators.overlap import as_sets, co_ratings, rename_pair_ids
from corate.operators.pearson import pearson_weights
from corate.operators.predictors import predict_item_cf, predict_user_cf
from corate.plans.scratch import materialize, resolve_output_folder
from corate.queries.inputs import (
    load_clean_ratings,
    load_test_holdout,
    load_tail_holdout,
)
from corate.sources.tables import save_table


def movie_co_rating_sums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the co-rating count and five rating sums of every movie pair with a common rater."""
    sums = co_ratings(
        as_sets(load_clean_ratings(spark, data_dir), "movie_id", "rating")
    )
    return save_table(
        rename_pair_ids(sums, "movie"),
        f"{resolve_output_folder(spark, output)}/co_rating_sums",
    )


def movie_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson weight of every movie pair with at least two common raters."""
    return rename_pair_ids(
        pearson_weights(load_clean_ratings(spark, data_dir), "movie_id"), "movie"
    )


def user_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson weight of every user pair with at least two movies in common."""
    return rename_pair_ids(
        pearson_weights(load_clean_ratings(spark, data_dir), "user_id"), "user"
    )


def request_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top 20 movie neighbours by weight, to explain item-based predictions."""
    holdout = load_test_holdout(spark, data_dir)
    neighbours = top_k_neighbours(movie_neighbours(holdout.train, holdout.requests))
    return neighbours.select(
        *PAIR_KEY, "place", "neighbour_id", "weight", "neighbour_rating"
    )


def request_similar_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user's rated movies that are Jaccard-similar to the requested movie by rater set."""
    holdout = load_test_holdout(spark, data_dir)
    similar_pairs = materialize(
        find_similar_sets(as_sets(holdout.train, "movie_id"), min_common=2)
    )
    neighbours = similar_neighbours(holdout.train, holdout.requests, similar_pairs)
    return neighbours.select(
        *PAIR_KEY, "neighbour_id", "jaccard", "weight", "neighbour_rating"
    )


def item_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from the top 20 movie neighbours by weight, recording each one's source."""
    holdout = load_test_holdout(spark, data_dir)
    return predict_item_cf(holdout.train, holdout.requests)


def item_cf_from_stored_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training set's exact similar pairs, then predict ratings from the saved pairs."""
    holdout = load_test_holdout(spark, data_dir)
    path = f"{resolve_output_folder(spark, output)}/similar_pairs"
    store_similar_pairs(holdout.train, path)
    return predict_from_stored_pairs(holdout.train, holdout.requests, path)


def user_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from all raters of the movie, recording each prediction's source."""
    holdout = load_test_holdout(spark, data_dir)
    return predict_user_cf(holdout.train, holdout.requests)


def user_cf_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from the 20 most similar raters of the movie."""
    holdout = load_test_holdout(spark, data_dir)
    return predict_user_cf(holdout.train, holdout.requests, k=DEFAULT_NEIGHBOURS)


def niche_movie_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-based predictions and true ratings for each user's least popular movie."""
    holdout = load_tail_holdout(spark, data_dir, "user_id")
    return _join_truth_to_requests(
        predict_user_cf(holdout.train, holdout.requests), holdout
    )


def niche_movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 20 nearest neighbours among the raters of their least popular movie."""
    holdout = load_tail_holdout(spark, data_dir, "user_id")
    neighbours = top_k_neighbours(
        user_neighbours(holdout.train, holdout.requests, DEFAULT_NEIGHBOURS)
    )
    return neighbours.select(
        *PAIR_KEY, "place", "neighbour_id", "weight", "neighbour_rating"
    )


def casual_viewer_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-based predictions and true ratings for each movie's least active rater."""
    holdout = load_tail_holdout(spark, data_dir, "movie_id")
    return _join_truth_to_requests(
        predict_item_cf(holdout.train, holdout.requests), holdout
    )


def pooled_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with the pooled user and movie mean baseline."""
    holdout = load_test_holdout(spark, data_dir)
    return predict_pooled_mean(holdout.train, holdout.requests)


def bias_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from fitted user and movie biases, including for cold-start requests."""
    holdout = load_test_holdout(spark, data_dir)
    return predict_bias_baseline(holdout.train, holdout.requests).drop("source")


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies to every user from the neighbours of the movies they rated."""
    return recommend.recommend_item_cf(load_clean_ratings(spark, data_dir))


def user_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies to every user from their 20 most similar users."""
    return recommend.recommend_user_cf(load_clean_ratings(spark, data_dir))


def cold_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most rated unseen movies to requesting users with under two ratings."""
    holdout = load_test_holdout(spark, data_dir)
    recommendations = recommend.recommend_popular(holdout.train, holdout.requests)
    return recommendations.withColumnRenamed("score", "n_raters")


def _join_truth_to_requests(predictions: DataFrame, holdout: Holdout) -> DataFrame:
    """Join true ratings to predictions. Unlike ``attach_truth``, this keeps null predictions."""
    return holdout.truth.join(predictions, PAIR_KEY)
