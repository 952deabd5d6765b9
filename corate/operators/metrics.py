"""Evaluation metrics for predictions, similar pairs and recommendation lists.

Scored rows have a true ``rating`` and a prediction. Rows with a null prediction are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
)

from corate.operators.cleaning import PAIR_KEY
from corate.plans.reports import build_report_rows, sum_if

# Absolute errors are binned into [0, 1), [1, 2), [2, 3), [3, 4), and 4 or more.
NUM_ERROR_BINS = 5

# An error that rounds to an integer at nine decimals falls in the bin starting at that integer.
_ROUNDING_TOLERANCE = 0.5e-9

# The relative rank error of an approximate percentile is at most 1 / this value.
_QUANTILE_ACCURACY = 10_000


def squared_error(prediction: Column) -> Column:
    """Return the squared difference between each row's prediction and its true rating."""
    error = prediction - col("rating")
    return error * error


def rmse(prediction: Column) -> Column:
    """Return an aggregate for the root mean squared error, which is null for empty input."""
    return sqrt(avg(squared_error(prediction)))


def error_histogram(prediction: Column) -> Column:
    """Return an aggregate array of absolute error counts per bin, including empty bins."""
    error_bin = floor(F.abs(prediction - col("rating")) + _ROUNDING_TOLERANCE)
    last_bin = NUM_ERROR_BINS - 1
    return array(
        *(count_if(error_bin == i) for i in range(last_bin)),
        count_if(error_bin >= last_bin),
    )


def error_metrics(prediction: Column) -> dict[str, Column]:
    """Return the aggregates ``n, mse, rmse, error_counts``, keyed by name."""
    return {
        "n": count(prediction),
        "mse": avg(squared_error(prediction)),
        "rmse": rmse(prediction),
        "error_counts": error_histogram(prediction),
    }


def error_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``error_metrics`` for the ``prediction`` column, overall or per group."""
    metrics = error_metrics(col("prediction"))
    return scored.groupBy(*by).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def error_quantiles(scored: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return absolute error percentiles as ``pct, n, abs_error``, using a mergeable sketch."""
    abs_error = F.abs(col("prediction") - col("rating"))
    probabilities = [percent / 100 for percent in percents]
    summary = scored.agg(
        count(abs_error).alias("n"),
        percentile_approx(abs_error, probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    exploded = summary.select("*", posexplode(lit(list(percents))).alias("line", "pct"))
    return exploded.select("pct", "n", get("quantiles", "line").alias("abs_error"))


def pair_precision_recall(is_candidate: Column, is_true: Column) -> dict[str, Column]:
    """Return the precision and recall of a pair search as named aggregates.

    Apply them to the outer join of the candidates and the true pairs, in which each row represents
    ``n_pairs`` pairs.
    """
    n_candidates = sum_if(is_candidate, "n_pairs")
    n_true = sum_if(is_true, "n_pairs")
    n_found = sum_if(is_candidate & is_true, "n_pairs")
    return {
        "n_candidates": n_candidates,
        "n_true": n_true,
        "n_found": n_found,
        "candidate_precision": try_divide(n_found, n_candidates),
        "recall": try_divide(n_found, n_true),
    }


def precision_recall_at_k(
    recommendations: DataFrame, held_out: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute precision@k and recall@k for each of ``k_values``, over users with held-out pairs."""
    pairs = recommendations.join(
        held_out.select(*PAIR_KEY, lit(True).alias("is_held")), PAIR_KEY, "full"
    )
    user_stats = (
        pairs.groupBy("user_id")
        .agg(
            count("is_held").alias("n_held_out"),
            count("place").alias("n_listed"),
            collect_list(when(col("is_held"), col("place"))).alias("hit_places"),
        )
        .filter(col("n_held_out") > 0)
    )

    def metrics_at_k(k: int) -> dict[str, Column | int]:
        all_users = lit(True)
        n_recommended = sum_if(all_users, least("n_listed", lit(k)))
        n_held_out = sum_if(all_users, "n_held_out")
        n_hits = sum_if(all_users, size(F.filter("hit_places", lambda rank: rank <= k)))
        return {
            "k": k,
            "n_users": count("*"),
            "n_recommended": n_recommended,
            "n_held_out": n_held_out,
            "n_hits": n_hits,
            "precision_at_k": try_divide(n_hits, n_recommended),
            "recall_at_k": try_divide(n_hits, n_held_out),
        }

    return build_report_rows(user_stats, map(metrics_at_k, k_values))
