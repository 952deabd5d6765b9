"""Tests that random splits and sketches stay within their stated error bounds."""

import math

from corate.operators.holdout import split_folds
from corate.queries import matrix, matrix_sql
from corate.queries.inputs import load_clean_ratings
from tests.support import assert_same_rows, run_sql, to_tuples


def test_folds_hold_out_every_pair_once(spark, small_dir):
    ratings = load_clean_ratings(spark, small_dir)
    assert_same_rows(
        [row for fold in split_folds(ratings) for row in to_tuples(fold.truth)], ratings
    )


def test_approx_matrix_growth_is_within_tolerance(spark, medium_dir, awkward_dir):
    for data_dir in (medium_dir, awkward_dir):
        exact = sorted(to_tuples(run_sql(matrix_sql.EXACT_MATRIX_GROWTH, data_dir)))
        estimated = sorted(to_tuples(matrix.approx_matrix_growth(spark, data_dir)))
        assert [row[:2] for row in estimated] == [row[:2] for row in exact]
        for actual, expected in zip(estimated, exact):
            assert all(abs(a - b) <= 0.03 * b for a, b in zip(actual[2:], expected[2:]))
