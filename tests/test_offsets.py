"""Tests for fitting user and movie biases over rating blocks."""

import numpy as np

from corate.operators.baselines import predict_bias_baseline
from tests.support import (
    assert_same_rows,
    make_clustered_ratings,
    settings,
    measure_shuffle_writes,
    to_tuples,
)


def test_extra_pass_does_not_shuffle_ratings(spark):
    train = make_clustered_ratings(spark, 1, 100, 40)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        one_pass_rows, two_pass_rows = (
            measure_shuffle_writes(
                spark, lambda n=n: predict_bias_baseline(train, train, passes=n)
            )[0]
            for n in (1, 2)
        )
    assert two_pass_rows - one_pass_rows < train.count() / 10


def test_biases_of_sliced_ids_include_all_their_ratings(spark, small_tiles):
    train = make_clustered_ratings(spark, 1, 60, 3)
    users, movies, ratings = map(np.array, zip(*to_tuples(train)))
    user_bias = np.zeros(len(ratings))
    for _ in range(2):
        residuals = ratings - ratings.mean()
        movie_bias = (
            np.bincount(movies, residuals - user_bias) / (np.bincount(movies) + 5)
        )[movies]
        user_bias = (
            np.bincount(users, residuals - movie_bias) / (np.bincount(users) + 5)
        )[users]
    expected = zip(
        users.tolist(),
        movies.tolist(),
        (ratings.mean() + user_bias + movie_bias).tolist(),
    )
    assert_same_rows(
        predict_bias_baseline(train, train, passes=2).drop("source"), expected
    )
