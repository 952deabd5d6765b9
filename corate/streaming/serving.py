"""Streaming request scoring and prediction error monitoring against a training snapshot."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, sqrt, try_divide
from pyspark.sql.streaming import StreamingQuery

from corate.functions.dates import utc_day
from corate.functions.numeric import clamp
from corate.operators.baselines import is_warm, pooled_mean, with_means
from corate.operators.changes import add_to_totals, new_rows
from corate.operators.cleaning import PAIR_KEY, distinct_pairs
from corate.operators.metrics import error_histogram, squared_error
from corate.operators.neighbours import (
    DEFAULT_NEIGHBOURS,
    movie_neighbours,
    top_k_neighbours,
    user_neighbours,
)
from corate.operators.predictors import predict_from_movies, predict_from_users
from corate.plans.parallel import run_in_parallel
from corate.plans.reports import sum_if
from corate.sources.store import Store, Table
from corate.streaming.frozen import (
    TRAINING,
    save_training_snapshot,
    lookup_means,
    select_required_ratings,
)
from corate.streaming.runner import deduplicate_events, start_stream

PREDICTIONS = Table(
    "predictions", "user_id bigint, movie_id bigint, prediction double, source string"
)
DAILY_ERRORS = Table(
    "daily_errors",
    "received_day date, n_cold bigint, n_scored bigint, squared_error double, rmse double, "
    "error_counts array<bigint>",
    ("received_day",),
)


def start_request_scoring(
    store: Store,
    train: DataFrame,
    requests: DataFrame,
    interval: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
) -> StreamingQuery:
    """Score each distinct request once using item-based collaborative filtering.

    The first run saves a snapshot of ``train``; see ``frozen``. Each batch reads only the ratings
    from ``select_required_ratings`` and computes only the similarity weights its requests need.
    """

    def find_neighbours(batch: DataFrame) -> DataFrame:
        ratings = select_required_ratings(store, batch, "movie_id")
        return top_k_neighbours(movie_neighbours(ratings, batch, k), k)

    save_training_snapshot(store, train)
    return _start_scoring(
        store, requests, interval, find_neighbours, predict_from_movies
    )


def start_user_cf_scoring(
    store: Store,
    train: DataFrame,
    requests: DataFrame,
    interval: str | None = None,
    k: int | None = None,
) -> StreamingQuery:
    """User-based variant of ``start_request_scoring``, using all raters or the ``k`` nearest."""

    def find_neighbours(batch: DataFrame) -> DataFrame:
        raters = user_neighbours(
            select_required_ratings(store, batch, "user_id"), batch, k
        )
        return raters if k is None else top_k_neighbours(raters, k)

    save_training_snapshot(store, train)
    return _start_scoring(
        store, requests, interval, find_neighbours, predict_from_users
    )


def start_error_monitor(
    store: Store, train: DataFrame, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track the pooled-mean predictor's errors and cold starts per UTC day of ``received_at``.

    Events for pairs in ``train`` are excluded, since the predictor was trained on those pairs.
    """
    save_training_snapshot(store, train, by_movie_too=False)

    def apply_batch(events: DataFrame) -> None:
        prediction = clamp(pooled_mean())
        unseen = new_rows(store.read(TRAINING, near=events), events, PAIR_KEY)
        increments = (
            with_means(unseen, lookup_means(store, events))
            .groupBy(utc_day("received_at").alias("received_day"))
            .agg(
                count_if(~is_warm()).alias("n_cold"),
                count_if(is_warm()).alias("n_scored"),
                sum_if(is_warm(), squared_error(prediction)).alias("squared_error"),
                error_histogram(prediction).alias("error_counts"),
            )
        )
        totals = add_to_totals(store.read(DAILY_ERRORS), increments, DAILY_ERRORS.key)
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        store.upsert(DAILY_ERRORS, totals.withColumn("rmse", rmse))

    return start_stream(deduplicate_events(feed), store, apply_batch, interval)


def _start_scoring(
    store: Store,
    requests: DataFrame,
    interval: str | None,
    find_neighbours: Callable[[DataFrame], DataFrame],
    predict: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
) -> StreamingQuery:
    def apply_batch(batch: DataFrame) -> None:
        neighbours, means = run_in_parallel(
            store.spark,
            lambda: find_neighbours(batch),
            lambda: lookup_means(store, batch),
        )
        store.append(PREDICTIONS, predict(neighbours, batch, means))

    return start_stream(distinct_pairs(requests), store, apply_batch, interval)
