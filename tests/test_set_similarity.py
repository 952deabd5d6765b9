"""Test exact and MinHash similarity search against a brute-force reference."""

import random

import pytest

from corate.operators.jaccard import compute_jaccard_scores, find_similar_sets
from corate.operators.overlap import co_ratings, with_dummy_rating
from tests.support import brute_force_jaccard, assert_same_rows, make_sets_df, to_tuples


def make_sets():
    """Build random sets, sets skewed toward member 0, duplicate sets and nested sets."""
    rng = random.Random(5)
    sets = {key: set(rng.sample(range(16), rng.randint(1, 10))) for key in range(40)}
    sets |= {100 + key: {0, 50 + key // 2, *[70] * (key % 2)} for key in range(40)}
    sets |= {-key: {0} for key in range(1, 13)}
    sets |= {2**40 + size: set(range(200, 200 + size)) for size in (3, 7, 10, 20, 30)}
    return sets


SETS = make_sets()
JACCARD_SCORES = brute_force_jaccard(SETS)


@pytest.fixture(scope="module")
def sets(spark):
    return make_sets_df(spark, SETS)


def expected_scored_rows(pairs):
    return [
        (a, b, len(SETS[a]), len(SETS[b]), len(SETS[a] & SETS[b]), JACCARD_SCORES[a, b])
        for a, b in pairs
    ]


@pytest.mark.parametrize(
    "threshold, min_common", [(0.1, 1), (0.3, 3), (0.5, 2), (0.7, 1), (1, 1)]
)
def test_exact_search_matches_brute_force(sets, small_tiles, threshold, min_common):
    expected = [
        row
        for row in expected_scored_rows(JACCARD_SCORES)
        if row[5] >= threshold and row[4] >= min_common
    ]
    assert_same_rows(find_similar_sets(sets, threshold, min_common), expected)


def test_jaccard_scores_for_all_pairs_and_candidate_pairs(spark, sets, small_tiles):
    assert_same_rows(compute_jaccard_scores(sets), expected_scored_rows(JACCARD_SCORES))
    sampled_pairs = list(JACCARD_SCORES)[::7]
    candidates_df = spark.createDataFrame(
        [*sampled_pairs, (-1, 2**40 + 3)], "id_a long, id_b long"
    )
    assert_same_rows(
        compute_jaccard_scores(sets, candidates_df), expected_scored_rows(sampled_pairs)
    )


def test_co_ratings_filters_pairs_by_anchor_ids(spark, sets, small_tiles):
    anchor_ids = {3, 4, 17, 101}
    anchors_df = spark.createDataFrame([(key,) for key in [*anchor_ids, 3]], "id long")
    actual_df = co_ratings(with_dummy_rating(sets), 2, anchors_df).select(
        "id_a", "id_b", "n_common"
    )
    expected = [
        (a, b, n)
        for a, b, _, _, n, _ in expected_scored_rows(JACCARD_SCORES)
        if n > 1 and {a, b} & anchor_ids
    ]
    assert_same_rows(actual_df, expected)
