"""Streaming ingestion of rating CSV files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from corate.plans.reports import sum_if
from corate.plans.scratch import materialize
from corate.sources import csv_files
from corate.sources.store import Store, Table
from corate.sources.tables import file_stream_reader
from corate.streaming.runner import start_stream

ACCEPTED_LINES = Table("ratings", "user_id bigint, movie_id bigint, rating double")
REJECTED_LINES = Table(
    "quarantine", "file_name string, reason string, line_text string"
)
INGESTION_AUDIT = Table(
    "ledger",
    "file_name string, n_headers bigint, n_accepted bigint, n_rejected bigint, rating_total double",
)


def start_file_ingest(
    store: Store, folder: str, interval: str | None = None, files_per_batch: int = 1000
) -> StreamingQuery:
    """Append each new file's valid ratings and rejected lines, plus one audit row per file."""

    def apply_batch(lines: DataFrame) -> None:
        fields = csv_files.RATING_FIELDS
        parsed = materialize(
            csv_files.parse_lines(csv_files.mark_file_headers(lines), fields)
        )
        is_accepted = col("status") == csv_files.ACCEPTED
        audit_df = parsed.groupBy("file_name").agg(
            count_if(col("status") == csv_files.HEADER).alias("n_headers"),
            count_if(is_accepted).alias("n_accepted"),
            count_if(csv_files.is_rejected()).alias("n_rejected"),
            sum_if(is_accepted, "rating").alias("rating_total"),
        )
        store.append(ACCEPTED_LINES, csv_files.accepted_lines(parsed, fields))
        store.append(REJECTED_LINES, csv_files.rejected_lines(parsed))
        store.append(INGESTION_AUDIT, audit_df)

    raw_df = file_stream_reader(store.spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    lines = csv_files.locate_lines(raw_df)
    return start_stream(
        lines, store, apply_batch, interval, prepare=csv_files.stamp_lines
    )
