"""Tests for the predictors on rating matrices small enough to verify by hand."""

from collections import Counter, defaultdict

import pytest

from corate.operators.baselines import split_cold_items
from corate.operators.holdout import (
    attach_truth,
    get_train_ratings,
    get_test_ratings,
    split_holdout,
)
from corate.operators.jaccard import find_similar_sets
from corate.operators.metrics import error_report
from corate.operators.overlap import as_sets
from corate.operators.pearson import pearson_weights
from corate.operators.predictors import (
    predict_item_cf,
    predict_item_cf_from_pairs,
    predict_user_cf,
)
from corate.queries import neighbourhood
from corate.queries.inputs import load_test_holdout
from tests.support import (
    PAIR_SCHEMA,
    RATINGS,
    assert_same_rows,
    group_by_key,
    to_tuples,
)

RATING_MATRIX = {
    1: {10: 5, 20: 4, 30: 4.5, 40: 5},
    2: {10: 3, 20: 1, 30: 2, 40: 5, 50: 2},
    3: {10: 1, 20: 2, 30: 4, 40: 0.5, 50: 4},
    4: {10: 4, 20: 3.5, 30: 1, 50: 1.5},
    5: {10: 4.5, 60: 0.5, 70: 2},
    6: {20: 2, 30: 2, 40: 3},
    7: {10: 3},
}
REQUESTS = [(1, 40), (1, 50), (4, 50), (5, 10), (5, 70), (6, 40), (7, 10)]
COLD_START_ROWS = [(5, 70, 0.5, "cold_item"), (7, 10, None, "cold_user")]


def make_ratings_df(spark, matrix):
    rows = [
        (user, movie, float(r))
        for user, row in matrix.items()
        for movie, r in row.items()
    ]
    return spark.createDataFrame(rows, RATINGS)


@pytest.fixture(scope="module")
def holdout(spark):
    return split_holdout(
        make_ratings_df(spark, RATING_MATRIX),
        spark.createDataFrame(REQUESTS, PAIR_SCHEMA),
    )


def assert_error_report(predictions, holdout, rmse, error_counts):
    report = error_report(attach_truth(predictions, holdout.truth))
    assert_same_rows(report, [(5, rmse**2, rmse, error_counts)], 1e-5)


def test_train_and_truth_partition_the_ratings(spark, holdout):
    ratings = make_ratings_df(spark, RATING_MATRIX)
    assert (holdout.train.count(), holdout.truth.count()) == (19, 6)
    assert_same_rows(holdout.train.union(holdout.truth), ratings)
    assert_same_rows(get_train_ratings(ratings, holdout.requests), holdout.train)
    assert_same_rows(get_test_ratings(ratings, holdout.requests), holdout.truth)


def test_split_cold_items_separates_unknown_movies(holdout):
    warm, cold = split_cold_items(holdout.requests, holdout.train)
    assert_same_rows(cold, [(5, 70)])
    assert_same_rows(warm, set(REQUESTS) - {(5, 70)})


@pytest.mark.parametrize(
    "by, expected",
    [
        (
            "user_id",
            {
                (1, 2): 1,
                (1, 3): -0.327327,
                (2, 4): 0.155543,
                (3, 4): -0.984324,
                (1, 6): 0,
            },
        ),
        (
            "movie_id",
            {(10, 20): 0.691051, (10, 30): -0.103378, (10, 50): -1, (20, 50): 1},
        ),
    ],
)
def test_pearson_weights(holdout, by, expected):
    weights = {
        (r.id_a, r.id_b): r.weight for r in pearson_weights(holdout.train, by).collect()
    }
    assert {pair: weights[pair] for pair in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_user_based_predictions(holdout):
    predictions = predict_user_cf(holdout.train, holdout.requests)
    expected = [
        (1, 40, 5.0, "neighbours"),
        (1, 50, 4.088990, "neighbours"),
        (4, 50, 1.394095, "neighbours"),
        (5, 10, 1.0, "user_mean"),
        (6, 40, 2.0, "user_mean"),
    ]
    assert_same_rows(predictions, expected + COLD_START_ROWS, 1e-6)
    assert_error_report(predictions, holdout, 1.761319, [2, 2, 0, 1, 0])


def test_item_based_predictions(holdout):
    predictions = predict_item_cf(holdout.train, holdout.requests)
    expected = [
        (1, 40, 1.0, "neighbours"),
        (1, 50, 1.166667, "neighbours"),
        (4, 50, 1.0, "neighbours"),
        (5, 10, 2.7, "pooled_mean"),
        (6, 40, 1.0, "neighbours"),
    ]
    assert_same_rows(predictions, expected + COLD_START_ROWS, 1e-6)
    assert_error_report(predictions, holdout, 2.268920, [1, 2, 1, 0, 1])


def test_item_based_predictions_from_jaccard_pairs(holdout):
    similar_pairs = find_similar_sets(as_sets(holdout.train, "movie_id"))
    predictions = predict_item_cf_from_pairs(
        holdout.train, holdout.requests, similar_pairs
    )
    expected = [
        (1, 40, 5.0, "neighbours"),
        (1, 50, 1.0, "neighbours"),
        (4, 50, 1.0, "neighbours"),
        (5, 10, 2.7, "pooled_mean"),
        (6, 40, 2.375, "pooled_mean"),
    ]
    assert_same_rows(predictions, expected + COLD_START_ROWS, 1e-6)
    assert_error_report(predictions, holdout, 1.107305, [3, 2, 0, 0, 0])


@pytest.mark.parametrize("k, expected", [(1, 4.0), (2, 4.25)])
def test_neighbour_ties_are_broken_by_smaller_id(spark, holdout, k, expected):
    request = spark.createDataFrame([(1, 50)], PAIR_SCHEMA)
    assert predict_item_cf(holdout.train, request, k).first().prediction == expected


def test_falls_back_to_pooled_mean_when_neighbour_weights_cancel(spark):
    train = make_ratings_df(
        spark, {1: {1: 1, 2: 1, 3: 2}, 2: {1: 2, 2: 2, 3: 1}, 3: {2: 3, 3: 3}}
    )
    predictions = predict_item_cf(train, spark.createDataFrame([(3, 1)], PAIR_SCHEMA))
    assert_same_rows(predictions, [(3, 1, 2.25, "pooled_mean")])


def test_predictions_are_independent_of_request_batch_size(
    spark, awkward_dir, small_tiles
):
    holdout = load_test_holdout(spark, awkward_dir)
    predictions = to_tuples(predict_user_cf(holdout.train, holdout.requests))
    expected = sorted(row for row in predictions if row[3] == "neighbours")[::20]
    sampled_requests = spark.createDataFrame([row[:2] for row in expected], PAIR_SCHEMA)
    assert_same_rows(predict_user_cf(holdout.train, sampled_requests), expected)


def test_bias_baseline_matches_reference_implementation(spark, awkward_dir):
    holdout = load_test_holdout(spark, awkward_dir)
    train = to_tuples(holdout.train)
    mean = sum(row[2] for row in train) / len(train)
    biases = [defaultdict(float), defaultdict(float)]
    for fit_col, fixed_col in [(1, 0), (0, 1)] * 10:
        totals, counts = Counter(), Counter(row[fit_col] for row in train)
        for row in train:
            totals[row[fit_col]] += row[2] - mean - biases[fixed_col][row[fixed_col]]
        biases[fit_col].update(
            {key: totals[key] / (n + 5) for key, n in counts.items()}
        )
    expected = [
        (user, movie, min(5.0, max(1.0, mean + biases[0][user] + biases[1][movie])))
        for user, movie in to_tuples(holdout.requests)
    ]
    assert_same_rows(
        neighbourhood.bias_baseline_predictions(spark, awkward_dir), expected
    )


def test_cold_users_get_most_rated_unseen_movies(spark, small_dir):
    holdout = load_test_holdout(spark, small_dir)
    train = [row[:2] for row in to_tuples(holdout.train)]
    seen = group_by_key(train)
    rating_counts = Counter(movie for _, movie in train)
    ranked_movies = sorted(
        rating_counts, key=lambda movie: (-rating_counts[movie], movie)
    )
    expected = [
        (user, rank, movie, rating_counts[movie])
        for user in {
            user for user, _ in to_tuples(holdout.requests) if len(seen[user]) < 2
        }
        for rank, movie in enumerate(
            [m for m in ranked_movies if m not in seen[user]][:10], start=1
        )
    ]
    assert_same_rows(
        neighbourhood.cold_user_recommendations(spark, small_dir), expected
    )
