"""Test confidence intervals for RMSE differences against a reference bootstrap."""

import numpy as np
import pytest

from corate.evaluation import significance
from corate.evaluation.significance import bootstrap_rmse_differences
from tests.support import assert_same_rows, to_tuples

SCORED_SCHEMA = "user_id long, rating double, close double, far double, twin double"
METHODS = ["twin", "far", "close"]


def test_confidence_intervals_match_user_level_bootstrap(spark, monkeypatch):
    monkeypatch.setattr(significance, "_USERS_PER_BLOCK", 40)
    rng = np.random.default_rng(0)
    rating_counts = np.minimum(rng.zipf(1.7, 120), 150)
    user_ids = np.repeat(np.arange(120), rating_counts)
    # Errors are correlated within a user, so resampling rows would give far too narrow intervals.
    close_errors, far_errors = (
        rng.normal(0, stddev, 120)[user_ids] for stddev in (0.4, 1.5)
    )
    rows = [
        (user, 0.0, a, b, a)
        for user, a, b in zip(
            *(x.tolist() for x in (user_ids, close_errors, far_errors))
        )
    ]
    scored_df = spark.createDataFrame(rows, SCORED_SCHEMA)
    report = to_tuples(bootstrap_rmse_differences(scored_df, METHODS))

    weights = rng.multinomial(120, [1 / 120] * 120, 50_000)
    a, b = (
        np.sqrt(weights @ np.bincount(user_ids, x**2) / (weights @ rating_counts))
        for x in (close_errors, far_errors)
    )
    ci_low, ci_high = np.percentile(a - b, [2.5, 97.5])
    rmse_diff = np.sqrt(np.mean(close_errors**2)) - np.sqrt(np.mean(far_errors**2))
    assert report[0][:5] == (
        "close",
        "far",
        len(user_ids),
        120,
        pytest.approx(rmse_diff),
    )
    assert report[0][5:7] == pytest.approx(
        (ci_low, ci_high), abs=(ci_high - ci_low) / 15
    )
    assert report[1][4:7] == (0, 0, 0) and [row[-1] for row in report] == [
        True,
        False,
        True,
    ]
    assert_same_rows(
        bootstrap_rmse_differences(scored_df.repartition(5), METHODS),
        report,
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    "rows, figures",
    [
        ([], (0, 0, None, None, None, False)),
        ([(1, 3.0, 3.0, 1.0, 3.0)], (1, 1, -2, -2, -2, True)),
    ],
)
def test_bootstrap_handles_empty_and_single_user_input(spark, rows, figures):
    report = bootstrap_rmse_differences(
        spark.createDataFrame(rows, SCORED_SCHEMA), ["close", "far"]
    )
    assert to_tuples(report) == [("close", "far", *figures)]
