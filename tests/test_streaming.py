"""Test that streams match batch results across micro-batches and pre- and post-commit failures."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from corate.operators.als import fit_als
from corate.operators.cleaning import highest_ratings
from corate.queries import neighbourhood_sql, updates_sql
from corate.queries.inputs import load_test_holdout
from corate.sources.filesystem import SharedPath
from corate.sources.store import Store
from corate.sources.tables import read_table, stream_table
from corate.streaming import files, ratings, serving
from tests.awkward_data import make_edge_case_feed, make_edge_case_requests, write_table
from tests.support import assert_same_rows, timestamp_at, run_sql, to_tuples


@pytest.fixture
def in_three_files(spark, tmp_path):
    def make_stream(name, rows):
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            write_table(table_dir / f"{part}.parquet", name, rows[part::3])
        return stream_table(spark, str(tmp_path), name, files_per_batch=1)

    return make_stream


@pytest.fixture
def feed(in_three_files):
    return in_three_files("rating_feed", make_edge_case_feed())


@pytest.fixture
def history(spark, awkward_dir):
    return read_table(spark, awkward_dir, "movie_ratings")


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Fail a stream just before its second batch commits, then just after, then run it to completion."""
    original_publish = SharedPath.publish_text
    failure_points = ["before", "after"]

    def publish_or_fail(path, text):
        failure_point = (
            failure_points.pop(0)
            if failure_points and '"batch_no": 1' in text
            else None
        )
        if failure_point != "before":
            original_publish(path, text)
        if failure_point:
            raise InterruptedError("stopped by the test")

    def run(start_stream, *args, **kwargs):
        monkeypatch.setattr(SharedPath, "publish_text", publish_or_fail)
        path = str(tmp_path / "store")
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_stream(Store(spark, path), *args, **kwargs).awaitTermination()
        start_stream(Store(spark, path), *args, **kwargs).awaitTermination()
        assert Store(spark, path).notes["batch_no"] == 2
        return Store(spark, path)

    return run


def test_current_ratings(run_with_stops, feed, awkward_dir):
    store = run_with_stops(ratings.start_current_ratings, feed)
    expected = run_sql(updates_sql.CURRENT_RATINGS, awkward_dir)
    assert_same_rows(store.read(ratings.CURRENT_RATINGS), expected)


def test_rating_means(run_with_stops, history, feed, awkward_dir):
    store = run_with_stops(ratings.start_rating_means, history, feed)
    expected = run_sql(updates_sql.CURRENT_MEANS, awkward_dir)
    assert_same_rows(store.read(ratings.MEANS).drop("total"), expected)


def test_daily_activity_and_late_events(run_with_stops, feed, awkward_dir):
    store = run_with_stops(ratings.start_daily_activity, feed)
    expected = run_sql(updates_sql.DAILY_MOVIE_ACTIVITY, awkward_dir)
    assert_same_rows(store.read(ratings.DAILY_ACTIVITY).drop("rating_total"), expected)
    assert (
        store.read(ratings.LATE_EVENTS).count()
        == sum(expected["n_late"].to_pylist())
        > 0
    )


def test_watermark_bounds_state_and_drops_late_duplicate(spark, tmp_path):
    def make_event(day):
        return (day, 1, 2, 3.0, timestamp_at(days=day), timestamp_at(days=day))

    store = Store(spark, f"{tmp_path}/store")
    feed_dir = tmp_path / "rating_feed.parquet"
    feed_dir.mkdir()
    for part, events in enumerate(
        [[make_event(0), make_event(5)], [make_event(0), make_event(10)]]
    ):
        write_table(feed_dir / f"{part}.parquet", "rating_feed", events)
        feed = stream_table(spark, str(tmp_path), "rating_feed")
        query = ratings.start_daily_activity(
            store, feed.withWatermark("received_at", "1 day")
        )
        query.awaitTermination()
    assert [row.n_ratings for row in store.read(ratings.DAILY_ACTIVITY).collect()] == [
        1,
        1,
        1,
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_error_monitor(run_with_stops, history, feed, awkward_dir):
    store = run_with_stops(serving.start_error_monitor, highest_ratings(history), feed)
    expected = run_sql(updates_sql.DAILY_ERRORS, awkward_dir)
    assert_same_rows(store.read(serving.DAILY_ERRORS).drop("squared_error"), expected)


def test_request_scoring(spark, run_with_stops, in_three_files, awkward_dir):
    requests_df = in_three_files(
        "test_pairs", make_edge_case_requests() + make_edge_case_requests()[1:]
    )
    train_df = load_test_holdout(spark, awkward_dir).train
    store = run_with_stops(serving.start_request_scoring, train_df, requests_df)
    expected = run_sql(updates_sql.SCORED_REQUESTS, awkward_dir)
    assert_same_rows(store.read(serving.PREDICTIONS).drop("source"), expected)


def test_user_cf_scoring_with_nearest_neighbours(
    spark, run_with_stops, in_three_files, awkward_dir
):
    requests_df = in_three_files(
        "test_pairs", make_edge_case_requests() + make_edge_case_requests()[1:]
    )
    train_df = load_test_holdout(spark, awkward_dir).train
    store = run_with_stops(serving.start_user_cf_scoring, train_df, requests_df, k=20)
    expected = run_sql(neighbourhood_sql.USER_CF_NEAREST_NEIGHBOURS, awkward_dir)
    assert_same_rows(
        store.read(serving.PREDICTIONS).select(expected.column_names), expected
    )


def test_files_are_ingested_exactly_once(run_with_stops, tmp_path):
    # Synthetic data with deliberately malformed lines.
    file_contents = {
        "a.csv": "h\n1,2,3.5\nh\n\n1,2,3.5\n",
        "b.csv": "1,1,1\nh\n4,5,1\n",
        "c.csv": "h\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text)
    store = run_with_stops(
        files.start_file_ingest, str(tmp_path / "in"), files_per_batch=1
    )
    audit_rows = [
        (Path(name).name, *rest)
        for name, *rest in store.read(files.INGESTION_AUDIT).collect()
    ]
    assert_same_rows(
        audit_rows,
        [("a.csv", 2, 2, 1, 7.0), ("b.csv", 1, 1, 1, 1.0), ("c.csv", 1, 0, 0, 0.0)],
    )
    assert_same_rows(
        store.read(files.ACCEPTED_LINES), [(1, 2, 3.5), (1, 2, 3.5), (4, 5, 1.0)]
    )
    assert_same_rows(
        store.read(files.REJECTED_LINES).select("line_text"), [("",), ("h",)]
    )
