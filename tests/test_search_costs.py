"""Tests for the cost of set similarity search."""

import random

from corate.operators.jaccard import find_prefix_candidates, find_similar_sets
from corate.operators.overlap import IDS, compute_set_sizes
from tests.support import brute_force_jaccard, assert_same_rows, make_sets_df, settings


def test_prefix_filter_prunes_pairs_with_incidental_overlap(spark):
    rng = random.Random(5)
    members = {n: set(rng.sample(range(300), 10)) for n in range(300)}
    members |= {300 + n: set(sorted(members[n])[n % 6 :]) for n in range(30)}
    expected = [
        (*pair, score)
        for pair, score in brute_force_jaccard(members).items()
        if score >= 0.5
    ]
    sets = make_sets_df(spark, members)
    candidates = (
        find_prefix_candidates(sets, compute_set_sizes(sets), 0.5)
        .select(IDS)
        .distinct()
    )
    assert len(expected) == 30 and candidates.count() < 2 * len(expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(find_similar_sets(sets).select(*IDS, "jaccard"), expected)
