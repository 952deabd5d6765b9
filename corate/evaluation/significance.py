"""Significance tests for RMSE differences between predictors, using a Poisson bootstrap.

Errors from the same user are not independent, so the resampling unit is the test user rather than
the user-movie pair. Errors are first aggregated per user. Each user then gets a Poisson(1) weight
in each resample, which requires no coordination between tasks (Chamandy et al., "Estimating
uncertainty for massive data streams", 2012). All predictors are evaluated on the same resamples.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from corate.functions.kernels import bootstrap_sums
from corate.functions.numeric import round9
from corate.operators.cleaning import PAIR_KEY
from corate.operators.metrics import squared_error
from corate.plans.reports import build_report_rows
from corate.plans.scratch import materialize

RESAMPLES = 4000

_USERS_PER_BLOCK = 8192


def join_common_predictions(
    truth: DataFrame, predictions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join one prediction column per method to ``truth``, keeping pairs every method predicts."""
    for method, method_df in predictions.items():
        truth = truth.join(
            method_df.select(*PAIR_KEY, col("prediction").alias(method)), PAIR_KEY
        )
    return truth.dropna(subset=list(predictions))


def bootstrap_rmse_differences(
    predictions_df: DataFrame,
    methods: Sequence[str],
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the RMSE difference of each pair of methods.

    Takes the output of ``join_common_predictions`` and returns one row per ``method_a < method_b``,
    with the sample sizes ``n, n_users``. ``gap`` is RMSE(a) - RMSE(b), and ``gap_low, gap_high``
    bound its percentile interval at the given ``confidence``. All three are null for empty input.
    ``significant`` is true if the interval excludes 0.
    """
    if not 0 < confidence < 1 or resamples < 1:
        raise ValueError(
            "The confidence must lie between 0 and 1, and resamples be positive."
        )
    methods = sorted(methods)
    sse_exprs = (F.sum(squared_error(col(method))) for method in methods)
    user_sums_df = materialize(
        predictions_df.groupBy("user_id").agg(
            array(count("*"), *sse_exprs).alias("sums")
        )
    )
    totals_expr = array(*(F.sum(col("sums")[i]) for i in range(1 + len(methods))))
    n_users, observed_totals = user_sums_df.agg(count("*"), totals_expr).first()

    block = pmod(xxhash64("user_id"), lit(math.ceil((n_users or 1) / _USERS_PER_BLOCK)))
    resampled_df = (
        user_sums_df.select(block.alias("block"), col("user_id").alias("id"), "sums")
        .groupBy("block")
        .applyInArrow(
            lambda table: bootstrap_sums(table, resamples, seed),
            "resample bigint, sums array<double>",
        )
        .groupBy("resample")
        .agg(totals_expr.alias("sums"))
    )

    def compute_rmse(sums: Column, method: str) -> Column:
        return sqrt(try_divide(sums[1 + methods.index(method)], sums[0]))

    def build_comparison_row(a: str, b: str) -> dict[str, Column | str]:
        observed_sums = lit(observed_totals).cast("array<double>")
        tail_prob = (1 - confidence) / 2
        rmse_diff = compute_rmse(col("sums"), a) - compute_rmse(col("sums"), b)
        ci_low, ci_high = (
            round9(percentile(rmse_diff, q)) for q in (tail_prob, 1 - tail_prob)
        )
        return {
            "method_a": a,
            "method_b": b,
            "n": lit(observed_totals[0] or 0).cast("bigint"),
            "n_users": lit(n_users).cast("bigint"),
            "gap": compute_rmse(observed_sums, a) - compute_rmse(observed_sums, b),
            "gap_low": ci_low,
            "gap_high": ci_high,
            "significant": ((ci_low > 0) | (ci_high < 0)).eqNullSafe(True),
        }

    return build_report_rows(
        resampled_df, (build_comparison_row(a, b) for a, b in combinations(methods, 2))
    )
