"""Jobs for loading and validating CSV inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corate.sources.csv_files import (
    PAIR_FIELDS,
    RATING_FIELDS,
    Field,
    mark_headers,
    parse_lines,
    read_numbered_lines,
    read_pairs,
    read_ratings,
    rejected_lines,
)
from corate.sources.tables import save_table


def load_ratings(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load rating CSVs into ``output/ratings``, and malformed lines into ``output/quarantine``.

    With ``strict``, a malformed line fails the job and leaves the existing table unchanged.
    """
    ratings = read_ratings(spark, path, f"{output}/quarantine/ratings", strict)
    return save_table(ratings, f"{output}/ratings")


def load_requests(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load test CSVs into ``output/requests``, and malformed lines into ``output/quarantine``."""
    requests = read_pairs(spark, path, f"{output}/quarantine/requests", strict)
    return save_table(requests, f"{output}/requests")


def validate_files(
    spark: SparkSession, ratings: str, requests: str, output: str
) -> DataFrame:
    """Write the malformed lines of the ratings and requests files to ``output/rejected``."""
    inputs = {
        "ratings": (read_numbered_lines(spark, ratings), RATING_FIELDS),
        "requests": (read_numbered_lines(spark, requests), PAIR_FIELDS),
    }
    return validate_lines(inputs, output)


def validate_lines(
    inputs: Mapping[str, tuple[DataFrame, Sequence[Field]]], output: str
) -> DataFrame:
    """Write each named input's malformed lines and their locations to ``output/rejected``."""
    rejected = (
        rejected_lines(parse_lines(mark_headers(lines), fields)).select(
            lit(name).alias("input_name"), "*"
        )
        for name, (lines, fields) in inputs.items()
    )
    return save_table(reduce(DataFrame.union, rejected), f"{output}/rejected")
