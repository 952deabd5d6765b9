"""Test that overlapping pairs are filtered and aggregated within partitions, without being shuffled."""

import random

import pyarrow as pa
import pytest
from corate.functions import home_steps, list_parcels
from corate.operators import jaccard, neighbours
from corate.operators.overlap import as_sets, measure_self_join
from corate.operators.predictors import predict_user_cf
from corate.operators.profiles import rating_means
from corate.plans import homes
from corate.plans.scratch import materialize
from corate.plans.tiling import TILE_ROWS_SETTING
from tests.support import (
    PAIR_SCHEMA,
    RATINGS,
    brute_force_jaccard,
    assert_same_rows,
    make_clustered_ratings,
    group_by_key,
    make_sets_df,
    settings,
    measure_shuffle_writes,
    to_tuples,
)


def count_shuffled_rows(spark, build_df, tile_rows: int = 64) -> int:
    """Count the rows shuffled when tiles are small enough for the input to be treated as large.

    Also assert that the result is non-empty and matches a run with the original tile size.
    """
    actual = []
    with settings(spark, {TILE_ROWS_SETTING: str(tile_rows)}):
        n_shuffled_rows, _ = measure_shuffle_writes(
            spark, lambda: actual.extend(build_df().collect())
        )
    assert actual
    assert_same_rows(actual, build_df())
    return n_shuffled_rows


def make_skewed_pairs() -> list[tuple[int, int]]:
    """Build (set id, member) pairs with three hubs (high-frequency members) and a long tail.

    The ids include the int64 extremes, and one set contains every member.
    """
    rng = random.Random(7)
    set_ids = [-(2**63), 2**63 - 1, *range(1, 119)]
    member_probs = {0: 0.8, 1: 0.5, 2: 0.3} | dict.fromkeys(range(3, 123), 0.05)
    pairs = [
        (set_id, member)
        for set_id in set_ids
        for member, p in member_probs.items()
        if rng.random() < p
    ]
    return pairs + [(0, member) for member in member_probs]


@pytest.mark.parametrize("hubs", [[], [0], [0, 1, 2]], ids=str)
def test_partition_local_neighbours_match_materialized_weights(
    spark, monkeypatch, hubs
):
    rng = random.Random(3)
    rows = [
        (*pair, rng.randint(1, 10) / 2 + 1e7 * (pair[0] == 5))
        for pair in make_skewed_pairs()
    ]
    requested_pairs = [row[:2] for row in rows[::5] + rows[1::40] + rows[:50:5]]
    train_df = materialize(
        spark.createDataFrame(sorted(set(rows) - set(rows[::5])), RATINGS)
    )
    requests_df = materialize(
        spark.createDataFrame(
            [*requested_pairs, (None, 1), (1, None), (1, 999)], PAIR_SCHEMA
        )
    )
    expected_df = neighbours.user_neighbours(train_df, requests_df)

    monkeypatch.setattr(neighbours, "dominant_hubs", lambda load: [])
    monkeypatch.setattr(neighbours, "pick_hubs", lambda load: hubs)
    monkeypatch.setattr(homes, "_SERVED_TILES", 1)
    with settings(spark, {TILE_ROWS_SETTING: "10"}):
        actual_df = neighbours.user_neighbours(train_df, requests_df).select(
            expected_df.columns
        )
    assert "MapInArrow" in actual_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(actual_df, to_tuples(expected_df))


def test_user_cf_does_not_shuffle_weights_or_neighbours(spark):
    ratings_df = make_clustered_ratings(spark, 1, 500, 40)
    is_requested = "hash(movie_id, user_id) % 5 = 0"
    ratings_df = ratings_df.filter("pmod(xxhash64(movie_id, user_id), 3) = 0")
    train_df = ratings_df.filter(f"NOT {is_requested}")
    requests_df = ratings_df.filter(is_requested).drop("rating")
    n_shuffled_rows = count_shuffled_rows(
        spark, lambda: predict_user_cf(train_df, requests_df), 128
    )
    assert n_shuffled_rows < 5 * ratings_df.count()


def make_skewed_sets() -> dict[int, set[int]]:
    """Group ``make_skewed_pairs`` into sets, then add duplicate sets and sets containing only hubs."""
    sets = dict(group_by_key(make_skewed_pairs()))
    return (
        sets
        | {200 + n: sets[n % 4] for n in range(9)}
        | {300: {0}, 301: {0}, 302: {1, 2}}
    )


@pytest.mark.parametrize("hubs", [[], [0, 1, 2]], ids=str)
def test_partition_local_threshold_profile_matches_brute_force(
    spark, monkeypatch, hubs
):
    sets = make_skewed_sets()
    threshold_pcts = (0, 5, 10, 25, 50, 100)
    scores = brute_force_jaccard(sets)
    pairs_per_threshold = (
        [pair for pair in scores if scores[pair] >= p / 100] for p in threshold_pcts
    )
    expected = [
        (p, len(pairs), len(set().union(*pairs)))
        for p, pairs in zip(threshold_pcts, pairs_per_threshold)
    ]
    monkeypatch.setattr(jaccard, "pick_hubs", lambda load: hubs)
    with settings(spark, {TILE_ROWS_SETTING: "10"}):
        assert_same_rows(
            jaccard.build_threshold_profile(make_sets_df(spark, sets), threshold_pcts),
            expected,
        )


def test_threshold_profile_does_not_shuffle_pairs(spark):
    ratings_df = make_clustered_ratings(spark, 1, 60, 600).filter(
        "pmod(xxhash64(movie_id, user_id), 5) = 0"
    )
    sets_df = as_sets(ratings_df, "movie_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        n_shuffled_rows = count_shuffled_rows(
            spark, lambda: jaccard.build_threshold_profile(sets_df, [0, 20]), 128
        )
    assert n_shuffled_rows < 12 * ratings_df.count()


@pytest.mark.parametrize("hubs", [[], [0, 1, 2]], ids=str)
def test_partition_local_top_k_matches_brute_force(spark, monkeypatch, hubs):
    sets = make_skewed_sets()
    scores = brute_force_jaccard(sets)
    candidates_by_id = group_by_key(
        (a, (-scores[pair], b)) for pair in scores for a, b in (pair, pair[::-1])
    )
    expected = [
        (a, b, -neg_score, rank)
        for a in candidates_by_id
        for rank, (neg_score, b) in enumerate(sorted(candidates_by_id[a])[:5], start=1)
    ]
    monkeypatch.setattr(jaccard, "pick_hubs", lambda load: hubs)
    with settings(spark, {TILE_ROWS_SETTING: "10"}):
        assert_same_rows(
            jaccard.find_top_similar(make_sets_df(spark, sets), 5), expected
        )


def make_home_for_set_zero(rows: list[tuple]) -> list_parcels.Home:
    """Build a home partition that owns only set 0, from all ``(id, member, is_listed, rating)`` rows."""
    columns = dict(zip(("id", "member", "is_listed", "rating"), map(list, zip(*rows))))
    partition_ids = [
        list_parcels.NO_PARTITION if set_id else 0 for set_id in columns["id"]
    ]
    packed_batches = list_parcels.pack_lists(
        [pa.record_batch({"home": partition_ids, **columns})]
    )
    return list_parcels.Home(pa.Table.from_batches(packed_batches), 10_000)


@pytest.mark.parametrize("n_distinct", [5, 1000])
def test_partition_sorts_co_occurrences_only_for_requested_pairs(
    monkeypatch, n_distinct
):
    rows = [
        (set_id, movie, True, set_id % n_distinct + movie / 2)
        for set_id in range(1000)
        for movie in (1, 2)
    ]
    partition = make_home_for_set_zero([*rows, (7, 3, True, 4.5), (0, 3, False, None)])
    co_occurrence_counts = []
    original_cls = list_parcels.Meetings
    monkeypatch.setattr(
        list_parcels,
        "Meetings",
        lambda *args: co_occurrence_counts.append(len(args[-1])) or original_cls(*args),
    )
    (actual,) = home_steps.asked_co_ratings(partition, [], [])
    columns = [
        actual[name].tolist()
        for name in ("id_b", "member", "rating_b", "n_common", "sum_b")
    ]
    assert columns == [[7], [3], [4.5], [2], [7 % n_distinct * 2 + 1.5]]
    assert sum(co_occurrence_counts) < 20


def test_measure_self_join_shuffles_member_counts_once(spark):
    sets_df = as_sets(
        materialize(make_clustered_ratings(spark, 100, 8, 8).coalesce(1)),
        "user_id",
        "rating",
    )
    n_shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: measure_self_join(sets_df)
    )
    assert n_shuffled_rows < 1.5 * sets_df.select("member").distinct().count()
