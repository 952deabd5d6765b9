"""Test the shuffle cost of finding the top-k most similar sets for each set."""

from corate.operators.jaccard import find_top_similar
from corate.operators.overlap import as_sets
from corate.plans.tiling import TILE_ROWS_SETTING
from tests.support import (
    brute_force_jaccard,
    assert_same_rows,
    make_clustered_ratings,
    group_by_key,
    settings,
    measure_shuffle_writes,
    to_tuples,
)


def test_top_k_does_not_shuffle_candidate_list_per_rating(spark):
    ratings_df = make_clustered_ratings(spark, 1, 600, 200).filter(
        "pmod(xxhash64(movie_id, user_id), 3) = 0"
    )
    sets_df = as_sets(ratings_df, "movie_id")
    k = 30
    actual = []
    with settings(spark, {TILE_ROWS_SETTING: "96"}):
        n_shuffled_rows, _ = measure_shuffle_writes(
            spark, lambda: actual.extend(find_top_similar(sets_df, k).collect())
        )
    scores = brute_force_jaccard(group_by_key(to_tuples(sets_df)))
    candidates_by_id = group_by_key(
        (pair[i], (-score, pair[1 - i]))
        for pair, score in scores.items()
        for i in (0, 1)
    )
    expected = [
        (set_id, neighbour_id, -neg_score, rank)
        for set_id, candidates in candidates_by_id.items()
        for rank, (neg_score, neighbour_id) in enumerate(
            sorted(candidates)[:k], start=1
        )
    ]
    assert_same_rows(actual, expected)
    assert n_shuffled_rows < 10 * sets_df.count()
