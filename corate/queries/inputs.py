"""Load a data folder's tables as cleaned, materialized query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.operators.cleaning import distinct_pairs, highest_ratings
from corate.operators.holdout import Holdout, hold_out_tail, split_holdout
from corate.operators.overlap import as_sets
from corate.plans.scratch import materialize, resolve_output_folder
from corate.sources.store import Store
from corate.sources.tables import read_table


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the highest finite rating for each user-movie pair."""
    return materialize(highest_ratings(read_table(spark, data_dir, "movie_ratings")))


def load_clean_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct user-movie pairs, regardless of rating."""
    return materialize(distinct_pairs(read_table(spark, data_dir, "movie_ratings")))


def load_movie_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the set of users who rated each movie."""
    return as_sets(load_clean_pairs(spark, data_dir), "movie_id")


def load_test_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Split the ratings into training and holdout sets using ``test_pairs``."""
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("movie_ratings", "test_pairs")
    )
    return split_holdout(*input_dfs)


def load_tail_holdout(spark: SparkSession, data_dir: str, group_by: str) -> Holdout:
    """Hold out each user's least-rated movie, or each movie's least active user."""
    return hold_out_tail(load_clean_ratings(spark, data_dir), group_by)


def open_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store in the output folder, reusing an existing one if present."""
    return Store(spark, resolve_output_folder(spark, output_dir))
