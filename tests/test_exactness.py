"""Exactness tests for hash collisions, very large ratings and block size boundaries."""

from pyspark.sql.functions import expr

from corate.operators import jaccard
from corate.operators.copies import group_duplicate_sets, summarise_sets
from corate.operators.pearson import pearson_weights
from corate.operators.profiles import build_adjacency_lists
from tests.support import (
    PAIR_SCHEMA,
    RATINGS,
    brute_force_jaccard,
    assert_same_rows,
    make_sets_df,
)

SETS = {
    1: {1, 2, 3},
    2: {4, 5, 6},
    3: {1, 2, 3},
    4: {1, 2, 4},
    5: {4, 5, 6},
    6: {1},
    7: {2},
}


def colliding_summaries(sets):
    return summarise_sets(sets).withColumn("fingerprint", expr("array(0L, 0L)"))


def test_fingerprint_collisions_do_not_create_false_duplicates(spark, monkeypatch):
    sets = make_sets_df(spark, SETS)
    groups = group_duplicate_sets(colliding_summaries(sets), sets).select(
        "id", "group_id", "group_size"
    )
    duplicates = {
        key: [other for other in SETS if SETS[other] == SETS[key]] for key in SETS
    }
    assert_same_rows(
        groups, [(key, min(ids), len(ids)) for key, ids in duplicates.items()]
    )

    monkeypatch.setattr(jaccard, "summarise_sets", colliding_summaries)
    expected = [
        (*pair, score)
        for pair, score in brute_force_jaccard(SETS).items()
        if score >= 0.5
    ]
    assert_same_rows(
        jaccard.find_similar_sets(sets).select("id_a", "id_b", "jaccard"), expected
    )


def test_pearson_is_numerically_stable_for_large_ratings(spark):
    by_movie = {1: (1e7, 1e7 + 1), 2: (1.0, 2.0), 3: (-1e15, -1e15)}
    rows = [
        (user, movie, ratings[user])
        for movie, ratings in by_movie.items()
        for user in (0, 1)
    ]
    weights = pearson_weights(spark.createDataFrame(rows, RATINGS), "movie_id")
    expected = [(1, 2, 1e7 + 0.5, 1.0), (1, 3, 1e7 + 0.5, 0.0), (2, 3, 1.5, 0.0)]
    assert_same_rows(weights.select("id_a", "id_b", "mean_a", "weight"), expected)


def test_adjacency_lists_are_split_into_blocks_of_1000(spark):
    sizes = (1000, 1001, 2500)
    pairs = spark.createDataFrame(
        [(user, n) for n in sizes for user in reversed(range(n))], PAIR_SCHEMA
    )
    expected = [
        (n, start // 1000, list(range(start, min(start + 1000, n))), n)
        for n in sizes
        for start in range(0, n, 1000)
    ]
    assert_same_rows(build_adjacency_lists(pairs, "movie_id"), expected)
