"""Shared test helpers."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import DataFrame

from corate.plans.scratch import materialize
from corate.sources.tables import SCHEMAS

RATINGS = "user_id long, movie_id long, rating double"
PAIR_SCHEMA = "user_id long, movie_id long"


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(**offset)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def measure_shuffle_writes(spark, action) -> tuple[int, int]:
    """Run ``action`` and return the shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long-running sessions evict skipped stages first. They wrote nothing, so they can be ignored.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(status_store.lastStageAttempt, retained_stage_ids))
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def make_clustered_ratings(
    spark, n_clusters: int, n_users: int, n_movies: int
) -> DataFrame:
    """Generate ratings where each cluster's users rate about 75% of that cluster's movies."""
    ratings_df = spark.range(n_clusters * n_users * n_movies).selectExpr(
        f"id div {n_movies} AS user_id",
        f"id div {n_users * n_movies} * {n_movies} + id % {n_movies} AS movie_id",
        "pmod(xxhash64(id), 5) + 1D AS rating",
    )
    return materialize(ratings_df.filter("pmod(hash(user_id, movie_id), 4) > 0"))


def run_sql(query: str, data_dir: str, tables=tuple(SCHEMAS)):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def run_sql_on_arrow(query: str, **tables):
    """Run a DuckDB query on the given Arrow tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if hasattr(rows, "to_pylist"):
        return [tuple(row.values()) for row in rows.to_pylist()]
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert rows are equal in any order, comparing floats within ``tolerance`` and timestamps in UTC."""

    def split_exact_and_floats(row):
        cells = [
            c.astimezone(timezone.utc) if isinstance(c, datetime) else c for c in row
        ]
        exact = repr([float if isinstance(cell, float) else cell for cell in cells])
        return exact, [cell for cell in cells if isinstance(cell, float)]

    actual_rows, expected_rows = (
        sorted(map(split_exact_and_floats, to_tuples(rows)))
        for rows in (actual, expected)
    )
    assert [exact for exact, _ in actual_rows] == [exact for exact, _ in expected_rows]
    for (exact, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        assert actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, abs=tolerance
        ), exact


def root_mean_square(errors) -> float:
    errors = list(errors)
    return math.sqrt(sum(error**2 for error in errors) / len(errors))


def make_sets_df(spark, sets: dict[int, set[int]]) -> DataFrame:
    rows = [(key, member) for key, members in sets.items() for member in members]
    return materialize(spark.createDataFrame(rows, "id long, member long"))


def group_by_key(pairs) -> dict[int, set[int]]:
    """Group ``(key, value)`` pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def brute_force_jaccard(sets: dict[int, set[int]]) -> dict[tuple[int, int], float]:
    """Compute the Jaccard similarity of every overlapping pair of sets by brute force."""
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    }
