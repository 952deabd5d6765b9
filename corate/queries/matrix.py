"""Queries that validate, split and profile the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corate.jobs.ingest import validate_lines
from corate.operators import graph, profiles
from corate.operators.baselines import cold_start_source, with_means
from corate.operators.cleaning import (
    PAIR_KEY,
    distinct_pairs,
    has_ids,
    highest_ratings,
    build_quality_report,
)
from corate.operators.holdout import draw_holdout
from corate.plans.scratch import materialize, resolve_output_folder
from corate.queries.inputs import (
    load_clean_pairs,
    load_clean_ratings,
    load_test_holdout,
)
from corate.sources.csv_files import PAIR_FIELDS, RATING_FIELDS
from corate.sources.tables import read_table, save_table
from corate.sources.text_files import write_pairs_csv


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV lines and return them with their location and rejection reason."""
    schemas = {"rating_lines": RATING_FIELDS, "test_lines": PAIR_FIELDS}
    inputs = {
        name: (read_table(spark, data_dir, name), fields)
        for name, fields in schemas.items()
    }
    return validate_lines(inputs, resolve_output_folder(spark, output))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ratings table that would break or bias the predictors."""
    return build_quality_report(read_table(spark, data_dir, "movie_ratings"))


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the ``train`` and ``truth`` tables and return their union, labelled by ``subset``."""
    holdout, output = load_test_holdout(spark, data_dir), resolve_output_folder(
        spark, output
    )
    train, truth = (
        save_table(df, f"{output}/{name}").withColumn("subset", lit(name))
        for name, df in (("train", holdout.train), ("truth", holdout.truth))
    )
    return train.union(truth)


def draw_random_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deterministic 20% sample of the rated pairs as test CSV files and return it."""
    ratings = highest_ratings(read_table(spark, data_dir, "movie_ratings"))
    test_pairs = materialize(draw_holdout(ratings).requests)
    write_pairs_csv(test_pairs, f"{resolve_output_folder(spark, output)}/test_pairs")
    return test_pairs


def request_cold_start_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's user and movie training counts, cold-start status and true rating."""
    holdout = load_test_holdout(spark, data_dir)
    means = materialize(profiles.rating_means(holdout.train))
    return with_means(holdout.pairs.filter("is_requested"), means).select(
        *PAIR_KEY,
        "n_user",
        "n_movie",
        cold_start_source("warm").alias("status"),
        "rating",
    )


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and density of the full matrix and of each holdout subset."""
    rated = col("rating").isNotNull()
    requested = col("is_requested")
    subsets = {
        "all": rated,
        "train": ~requested,
        "truth": rated & requested,
        "requests": requested,
    }
    return profiles.matrix_stats(load_test_holdout(spark, data_dir).pairs, subsets)


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per user and movie, to check skew before a similarity job."""
    return profiles.activity_histogram(
        distinct_pairs(read_table(spark, data_dir, "movie_ratings"))
    )


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of users, movies and rated pairs by month."""
    return profiles.matrix_growth(read_table(spark, data_dir, "movie_ratings"))


def dense_id_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a mapping from ids to contiguous indices, numbered separately for users and movies."""
    index = profiles.build_id_index(
        read_table(spark, data_dir, "movie_ratings").filter(has_ids())
    )
    return save_table(
        index.drop("n"), f"{resolve_output_folder(spark, output)}/id_index"
    )


def movie_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each movie's sorted rater ids, in blocks of 1,000 to cap row size for popular movies."""
    pairs = distinct_pairs(read_table(spark, data_dir, "movie_ratings"))
    blocks = profiles.build_adjacency_lists(pairs, "movie_id")
    return blocks.withColumnsRenamed({"members": "user_ids", "n": "n_raters"})


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sorted movie ids and their ratings as parallel arrays."""
    ratings = highest_ratings(read_table(spark, data_dir, "movie_ratings"))
    return profiles.build_rating_vectors(ratings, "user_id").withColumnRenamed(
        "members", "movie_ids"
    )


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and average the training ratings of every user and movie."""
    return profiles.rating_means(load_test_holdout(spark, data_dir).train)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the connected components of the user-movie graph.

    Collaborative filtering has no signal across components.
    """
    return graph.summarize_rating_components(load_clean_pairs(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: the largest submatrix with at least five ratings per user and movie."""
    return graph.dense_core(load_clean_ratings(spark, data_dir))
