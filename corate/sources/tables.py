"""Readers for the Parquet tables in a data folder, and a writer for Parquet output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from corate.sources.filesystem import overwrite_output

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "test_pairs": "user_id bigint, movie_id bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "rating_lines": _LINES_SCHEMA,
    "test_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``data_dir/name.parquet`` as a file stream, including files that are added later."""
    reader = file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a reader that picks up every new file. Spark's default skips files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous run's output, and read it back."""
    overwrite_output(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)
