"""Tests that a request batch reads a subset of the training snapshot and gets the same neighbours."""

import random

import pytest

from corate.operators.neighbours import movie_neighbours, user_neighbours
from corate.operators.routing import flag_smaller_sets
from corate.sources.store import Store
from corate.streaming.frozen import save_training_snapshot, select_required_ratings
from tests.support import PAIR_SCHEMA, assert_same_rows, to_tuples
from tests.test_routing import make_input_dfs, make_data_with_popular_requests

NEIGHBOUR_FUNCTIONS = {"user_id": user_neighbours, "movie_id": movie_neighbours}


def snapshot_and_select_ratings(store_dir, train, requests, by):
    store = Store(train.sparkSession, str(store_dir))
    save_training_snapshot(store, train)
    return select_required_ratings(store, requests, by)


def make_data_with_heavy_users(n_movies: int) -> tuple[list[tuple], list[tuple]]:
    """Build data where users 0 to 2 rate every movie, and user 3 rates four and requests a fifth."""
    pairs = [(3, movie) for movie in range(4)]
    pairs += [(user, movie) for movie in range(n_movies) for user in range(3)]
    rng = random.Random(1)
    return [(*pair, rng.randint(1, 10) / 2) for pair in pairs], [(3, 9)]


def test_flag_smaller_sets_matches_hand_computed_result(spark):
    rated_pairs = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 12), (2, 12), (2, 13), (3, 14)], PAIR_SCHEMA
    )
    requests = spark.createDataFrame([(1, 20), (2, 21), (3, 99), (4, 22)], PAIR_SCHEMA)
    counts = [(10, 2), (11, 5), (12, 90), (13, 7), (14, 3), (20, 5), (21, 95), (22, 1)]
    flagged = flag_smaller_sets(
        rated_pairs, requests, spark.createDataFrame(counts, ["id", "n"]), "movie_id"
    )
    smaller = [(10, 2), (11, 5), (12, 90), (13, 7), (20, 5)]
    assert_same_rows(flagged, [(*row, True) for row in smaller] + [(21, 95, False)])


@pytest.mark.parametrize("by", NEIGHBOUR_FUNCTIONS)
def test_required_ratings_do_not_grow_with_larger_sets(spark, tmp_path, by):
    subsets = []
    for n_members in (50, 2000):
        train, requests = make_input_dfs(
            spark, make_data_with_heavy_users(n_members), by
        )
        subsets.append(
            snapshot_and_select_ratings(tmp_path / str(n_members), train, requests, by)
        )
    # The requesting set, its overlap with the three large sets, and their ratings of the requested id.
    assert subsets[1].count() == 4 + 3 * 4 + 3
    assert_same_rows(subsets[1], to_tuples(subsets[0]))


@pytest.mark.parametrize("by", NEIGHBOUR_FUNCTIONS)
@pytest.mark.parametrize("step", [1, 40])
def test_required_ratings_give_same_neighbours_as_all_ratings(
    spark, tmp_path, by, step
):
    ratings, requests = make_data_with_popular_requests(200)
    movies = sorted({row[1] for row in ratings})
    rng = random.Random(2)
    ratings += [
        (user, movie, rng.randint(1, 10) / 2) for user in (-5, -6) for movie in movies
    ]
    train, requests = make_input_dfs(
        spark, (ratings, [*requests[::step], ratings[-1][:2]]), by
    )
    find_neighbours = NEIGHBOUR_FUNCTIONS[by]
    required = snapshot_and_select_ratings(tmp_path, train, requests, by)
    expected = find_neighbours(train, requests)
    assert_same_rows(
        find_neighbours(required, requests).select(expected.columns),
        to_tuples(expected),
    )


def test_requests_with_unknown_ids_select_only_requested_movie_ratings(spark, tmp_path):
    train, requests = make_input_dfs(
        spark, (make_data_with_heavy_users(50)[0], [(-1, 9), (3, -1)])
    )
    required = snapshot_and_select_ratings(tmp_path, train, requests, "user_id")
    assert_same_rows(required, to_tuples(train.filter("movie_id = 9")))
