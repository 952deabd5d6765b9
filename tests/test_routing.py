"""Tests for request routing on long-tailed data, where computing all overlaps would be quadratic."""

import random

import pytest

from corate.operators import neighbours
from corate.operators.neighbours import (
    movie_neighbours,
    find_jaccard_neighbours,
    top_k_neighbours,
)
from corate.operators.predictors import predict_item_cf, predict_user_cf
from corate.operators.routing import route_requests, sweeping_all_pays
from corate.plans.scratch import materialize
from corate.queries import neighbourhood_sql
from corate.sources.store import Store
from corate.streaming import serving
from tests.support import (
    PAIR_SCHEMA,
    RATINGS,
    assert_same_rows,
    run_sql_on_arrow,
    settings,
    to_tuples,
)

RARE_MOVIE_ID = 1000


def make_long_tail_data(n_users: int) -> tuple[list[tuple], list[tuple]]:
    """Build ratings and requests with Zipf-distributed movie popularity.

    Movie k of 200 is rated by 0.8 / k of the users. Each user requests a movie with five raters.
    """
    rng = random.Random(n_users)
    users = range(n_users)
    pairs = [
        (user, k) for k in range(1, 201) for user in users if rng.random() < 0.8 / k
    ]
    rare_movies = range(RARE_MOVIE_ID, RARE_MOVIE_ID + n_users // 5)
    pairs += [(user, movie) for movie in rare_movies for user in rng.sample(users, 5)]
    requests = {(user, rng.choice(rare_movies)) for user in users} - set(pairs)
    return [(*pair, rng.randint(1, 10) / 2) for pair in pairs], sorted(requests)


def make_data_with_popular_requests(n_users: int) -> tuple[list[tuple], list[tuple]]:
    """Build long-tail data with extra requests for the most popular movies and for unknown ids."""
    ratings, requests = make_long_tail_data(n_users)
    popular_requests = {(user, k) for user in range(12) for k in (1, 2)} - {
        row[:2] for row in ratings
    }
    return ratings, [*requests, *popular_requests, (-1, 1), (0, -1)]


def make_input_dfs(spark, data, by: str = "user_id"):
    """Return ratings and requests DataFrames, swapping users and movies for a search by movie."""
    if by == "movie_id":
        data = ([(row[1], row[0], *row[2:]) for row in rows] for rows in data)
    dfs = map(spark.createDataFrame, data, (RATINGS, PAIR_SCHEMA))
    return [materialize(df) for df in dfs]


def run_reference_sql(statement: str, train, requests):
    ratings = train.selectExpr("*", "timestamp(NULL) AS rated_at")
    return run_sql_on_arrow(
        statement, movie_ratings=ratings.toArrow(), test_pairs=requests.toArrow()
    )


@pytest.mark.parametrize(
    "predict, by", [(predict_user_cf, "user_id"), (predict_item_cf, "movie_id")]
)
def test_join_rows_scale_linearly_with_input_size(spark, joined_rows, predict, by):
    row_counts = []
    for n_users in (2000, 4000):
        predict(*make_input_dfs(spark, make_long_tail_data(n_users), by))
        row_counts.append(sum(joined_rows) - sum(row_counts))
    # A full sweep over all overlaps would join 1.4 and 5.2 million rows.
    assert row_counts[0] < 100 * 2000 and row_counts[1] == pytest.approx(
        2 * row_counts[0], rel=0.1
    )


def test_routes_short_lists_to_pairwise_join_and_long_lists_to_sweep(spark):
    train, requests = make_input_dfs(spark, make_data_with_popular_requests(600))
    assert not sweeping_all_pays(train, requests, "user_id", [])
    assert sweeping_all_pays(
        train, train.filter("hash(user_id, movie_id) % 5 = 0"), "user_id", []
    )
    pairwise_requests, sweep_requests, _ = route_requests(
        train, requests, "user_id", hubs=[1]
    )
    assert (
        pairwise_requests.count() > 500
        and pairwise_requests.filter("movie_id = 1").isEmpty()
    )
    assert 0 < sweep_requests.count() < 50


@pytest.mark.parametrize(
    "operator, by, statement",
    [
        pytest.param(
            predict_user_cf,
            "user_id",
            neighbourhood_sql.USER_CF_PREDICTIONS,
            id="users",
        ),
        pytest.param(
            lambda train, requests: predict_user_cf(train, requests, k=20),
            "user_id",
            neighbourhood_sql.USER_CF_NEAREST_NEIGHBOURS,
            id="nearest users",
        ),
        pytest.param(
            lambda train, requests: top_k_neighbours(movie_neighbours(train, requests)),
            "movie_id",
            neighbourhood_sql.REQUEST_TOP_NEIGHBOURS,
            id="top movies",
        ),
    ],
)
def test_combined_routes_match_reference_sql(spark, operator, by, statement):
    train, requests = make_input_dfs(spark, make_data_with_popular_requests(800), by)
    expected = run_reference_sql(statement, train, requests)
    assert_same_rows(operator(train, requests).select(expected.column_names), expected)


def test_pairwise_route_with_cohorts_and_no_broadcast_matches_full_sweep(
    spark, monkeypatch
):
    train, requests = make_input_dfs(
        spark, make_data_with_popular_requests(300), "movie_id"
    )

    def compute_weighted_sums():
        neighbours_df = find_jaccard_neighbours(train, requests, 0.2)
        weighted = neighbours_df.selectExpr("*", "weight * neighbour_rating AS vote")
        return to_tuples(weighted.groupBy("user_id", "movie_id").sum("weight", "vote"))

    with monkeypatch.context() as patch:
        patch.setattr(neighbours, "sweeping_all_pays", lambda *_: True)
        expected = compute_weighted_sums()
    monkeypatch.setattr(neighbours, "dominant_hubs", lambda load: [1, 2])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(compute_weighted_sums(), expected)


def test_requests_with_unknown_ids_are_marked_cold(spark):
    train, requests = make_input_dfs(
        spark, (make_long_tail_data(100)[0], [(-1, 1), (0, -1)])
    )
    sources = predict_user_cf(train, requests).select("source")
    assert_same_rows(sources, [("cold_user",), ("cold_item",)])


def test_stream_computes_only_required_weights(spark, tmp_path, joined_rows):
    train, requests = make_input_dfs(spark, make_long_tail_data(2000), "movie_id")
    requests.write.parquet(f"{tmp_path}/requests")
    stream = spark.readStream.schema(PAIR_SCHEMA).parquet(f"{tmp_path}/requests")
    store = Store(spark, f"{tmp_path}/store")
    serving.start_request_scoring(store, train, stream).awaitTermination()
    assert sum(joined_rows) < 100 * 2000
    expected = run_reference_sql(neighbourhood_sql.ITEM_CF_PREDICTIONS, train, requests)
    assert_same_rows(store.read(serving.PREDICTIONS), expected)
