"""Test the long-tail holdout split and the join cost of predicting it."""

import pytest

from corate.operators import neighbours
from corate.operators.holdout import hold_out_tail
from corate.queries.neighbourhood import (
    casual_viewer_predictions,
    niche_movie_predictions,
)
from tests.support import RATINGS, assert_same_rows, settings, to_tuples

# Movie 10 has four raters, 20 has three, 30 and 40 have two, and 50 has one.
MOVIES_BY_USER = {1: [10, 20, 30, 40, 50], 2: [10, 20, 40], 3: [10, 30], 4: [10, 20]}
RATING_ROWS = [
    (user, movie, user / 2)
    for user, movies in MOVIES_BY_USER.items()
    for movie in movies
]


@pytest.mark.parametrize(
    "by, min_kept, held_out",
    [
        ("user_id", 2, [(1, 30), (2, 40)]),
        ("user_id", 1, [(1, 30), (2, 40), (3, 30), (4, 20)]),
        ("movie_id", 2, [(3, 10), (4, 20)]),
    ],
)
def test_holds_out_rating_of_least_frequent_shared_member(
    spark, by, min_kept, held_out
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        holdout = hold_out_tail(
            spark.createDataFrame(RATING_ROWS, RATINGS), by, min_kept
        )
    assert_same_rows(holdout.truth, [row for row in RATING_ROWS if row[:2] in held_out])
    assert_same_rows(
        holdout.train, [row for row in RATING_ROWS if row[:2] not in held_out]
    )


def test_empty_ratings_return_empty_holdout(spark):
    assert hold_out_tail(spark.createDataFrame([], RATINGS), "user_id").pairs.isEmpty()


@pytest.mark.parametrize("query", [niche_movie_predictions, casual_viewer_predictions])
def test_tail_predictions_join_fewer_rows_than_all_pairs_plan(
    spark, medium_dir, joined_rows, monkeypatch, query
):
    default_plan_result = to_tuples(query(spark, medium_dir))
    default_plan_joined_rows = sum(joined_rows)
    joined_rows.clear()
    monkeypatch.setattr(neighbours, "sweeping_all_pays", lambda *_: True)
    assert_same_rows(default_plan_result, query(spark, medium_dir))
    assert 3 * default_plan_joined_rows < sum(joined_rows)
