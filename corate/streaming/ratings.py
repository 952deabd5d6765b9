"""Current ratings, means and daily activity from a feed with duplicate, late and update events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log10,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from corate.functions.dates import utc_day
from corate.jobs.refresh import RATINGS, build_ratings, update_ratings
from corate.operators.changes import add_to_totals, rows_for
from corate.operators.cleaning import PAIR_KEY, latest_ratings
from corate.operators.profiles import unpivot_by_kind
from corate.plans.reports import sum_if
from corate.plans.scratch import materialize
from corate.sources.store import Store, Table
from corate.sources.tables import SCHEMAS
from corate.streaming.runner import deduplicate_events, start_stream

CURRENT_RATINGS = Table(
    "current_ratings", f"{RATINGS.schema}, n_events bigint", RATINGS.key
)
MEANS = Table(
    "means",
    "kind string, id bigint, n bigint, total double, mean double",
    ("kind", "id"),
    layout=("id",),
)
# Ratings are summed as decimals, grouped by ``magnitude`` (their nearest power of a million), so
# retracting a rating leaves no rounding error, however large it was.
_TERM = "decimal(28, 19)"
_TOTAL = "decimal(37, 19)"
EXACT_TOTALS = Table(
    "exact_totals",
    f"kind string, id bigint, magnitude int, n bigint, total {_TOTAL}",
    ("kind", "id", "magnitude"),
    layout=("id",),
)
DAILY_ACTIVITY = Table(
    "daily_activity",
    "movie_id bigint, rating_day date, n_ratings bigint, rating_total double, "
    "mean_rating double, n_late bigint",
    ("movie_id", "rating_day"),
    layout=("movie_id",),
)
LATE_EVENTS = Table("late_events", SCHEMAS["rating_feed"])


def start_current_ratings(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest rating and distinct event count for each user-movie pair."""
    latest_df = latest_ratings(deduplicate_events(feed), count("*").alias("n_events"))
    return start_stream(
        latest_df, store, partial(store.upsert, CURRENT_RATINGS), interval
    )


def start_rating_means(
    store: Store, history: DataFrame, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the mean rating per user and movie, bootstrapping from ``history`` on the first run.

    An updated rating replaces the previous one in the totals and is counted once.
    """
    if not store.has(EXACT_TOTALS):
        with store.transaction():
            if not store.has(RATINGS):
                build_ratings(store, history)
            inserts = store.read(RATINGS).withColumn("sign", lit(1))
            store.replace(EXACT_TOTALS, _exact_total_deltas(inserts))
            store.replace(MEANS, _means(store.read(EXACT_TOTALS)))

    def apply_batch(events: DataFrame) -> None:
        stack_expr = "stack(2, 1, rating, -1, old_rating) AS (sign, rating)"
        changelog = (
            update_ratings(store, events).selectExpr(*PAIR_KEY, stack_expr).dropna()
        )
        increments = materialize(_exact_total_deltas(changelog))
        stored = store.read(EXACT_TOTALS, near=increments)
        totals = add_to_totals(stored, increments, EXACT_TOTALS.key)
        store.upsert(
            EXACT_TOTALS, totals.withColumn("total", col("total").cast(_TOTAL))
        )
        affected = rows_for(
            store.read(EXACT_TOTALS, near=increments), increments, MEANS.key
        )
        store.upsert(MEANS, _means(affected))

    return start_stream(feed, store, apply_batch, interval)


def start_daily_activity(
    store: Store,
    feed: DataFrame,
    interval: str | None = None,
    late_after: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Count and average each movie's ratings per UTC day, routing late events to a separate table.

    Lateness is the difference between an event's own ``received_at`` and ``rated_at``. A watermark
    would depend on other events, so clock skew or micro-batch boundaries would change the results.
    """
    delay = unix_micros("received_at") - unix_micros("rated_at")
    is_late = delay > late_after // timedelta(microseconds=1)

    def apply_batch(events: DataFrame) -> None:
        increments = events.groupBy(
            "movie_id", utc_day("rated_at").alias("rating_day")
        ).agg(
            count_if(~is_late).alias("n_ratings"),
            sum_if(~is_late, "rating").alias("rating_total"),
            count_if(is_late).alias("n_late"),
        )
        stored = store.read(DAILY_ACTIVITY, near=events)
        totals = add_to_totals(stored, increments, DAILY_ACTIVITY.key)
        mean = try_divide("rating_total", "n_ratings")
        store.upsert(DAILY_ACTIVITY, totals.withColumn("mean_rating", mean))
        store.append(LATE_EVENTS, events.filter(is_late))

    dated_events = deduplicate_events(feed.dropna(subset="rated_at"))
    return start_stream(dated_events, store, apply_batch, interval)


def _exact_total_deltas(changelog: DataFrame) -> DataFrame:
    """Aggregate inserted (``sign`` 1) and retracted (-1) ratings into ``EXACT_TOTALS`` deltas."""
    magnitude = F.round(log10(F.abs("rating")) / 6).cast("int")
    unpivoted = unpivot_by_kind(changelog, "sign", "rating").withColumn(
        "magnitude", greatest(coalesce(magnitude, lit(0)), lit(-50))
    )
    term = (col("sign") * col("rating") / F.pow(1e6, "magnitude")).cast(_TERM)
    return unpivoted.groupBy(*EXACT_TOTALS.key).agg(
        F.sum("sign").alias("n"), F.sum(term).cast(_TOTAL).alias("total")
    )


def _means(exact_totals: DataFrame) -> DataFrame:
    total = F.sum(col("total").cast("double") * F.pow(1e6, "magnitude"))
    return exact_totals.groupBy(*MEANS.key).agg(
        F.sum("n").alias("n"), total.alias("total"), (total / F.sum("n")).alias("mean")
    )
