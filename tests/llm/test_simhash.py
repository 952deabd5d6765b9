import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from corate.llm import SimHash, drop_near_duplicates, near_duplicate_groups
from corate.llm.pigeonring import (
    Ring,
    build_bounded_buckets,
    build_chain_masks,
    find_spanning_edges,
    is_viable,
)
from corate.llm.queries import simhash_groups
from corate.plans.scratch import materialize
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    load_sample_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, settings, to_tuples


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words_of(text)
    ]
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, brute_force_near_pairs(set(fingerprints))
    )
    min_doc_ids = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[components[fp]] = min(
                doc_id, min_doc_ids.get(components[fp], doc_id)
            )
    return [
        (doc_id, fp, min_doc_ids.get(components[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force_on_sample_corpus(spark, medium_dir):
    expected = reference_groups(
        load_sample_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    expected_hex = [(doc_id, f"{fp:016x}", group) for doc_id, fp, group in expected]
    assert_same_rows(simhash_groups(spark, medium_dir), expected_hex)


def test_handles_edge_cases_with_auto_broadcast_disabled(spark):
    docs = add_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, TEXT_SCHEMA),
        "fingerprint",
        "component_id",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = to_tuples(near_duplicate_groups(docs))
    assert_same_rows(
        [(i, fp % 2**64, group) for i, fp, group in actual],
        reference_groups(EDGE_CASE_ROWS),
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = prose(2000, seed=7)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (8, f"{text.upper().replace('É', 'é')} more"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame([*rows, (None, "alone"), (2, None), (3, "")], TEXT_SCHEMA)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(5, text), (None, "alone"), (2, None)]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(spark.createDataFrame([], TEXT_SCHEMA)).count() == 0


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    center = rng.getrandbits(63)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), 6)) for _ in range(400)
    )
    fingerprints = {center ^ mask for mask in flip_masks} | {-1, -2, -(2**63), 0}
    fingerprints_df = materialize(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    )
    expected = connected_components(fingerprints, brute_force_near_pairs(fingerprints))
    assert 10 < len(set(expected.values())) < len(fingerprints) - 10
    assert (
        connected_components(
            fingerprints,
            to_tuples(find_spanning_edges(fingerprints_df, 4, bucket_rows=16)),
        )
        == expected
    )

    buckets_df = reduce(
        DataFrame.union, build_bounded_buckets(fingerprints_df, Ring(4), 16)
    )
    assert (
        max(Counter(bucket for bucket, *_ in to_tuples(buckets_df)).values()) <= 2 * 16
    )


@given(st.sets(st.integers(0, 63), max_size=7), st.integers(0, 2))
def test_near_pair_has_viable_chain_with_matching_key(bits, slack):
    ring = Ring(len(bits) + slack)
    xor_diff = sum(1 << bit for bit in bits)
    xor_diffs = np.full(ring.segments, xor_diff, np.uint64)
    start, *_ = is_viable(
        xor_diffs, np.arange(ring.segments), ring, build_chain_masks(ring)
    ).tolist()
    assert any(
        not mask & xor_diff for mask in ring.key_masks(start, min(4, ring.segments))
    )


def test_chain_filter_prunes_nearly_all_pairs_sharing_only_one_segment():
    ring = Ring(4)
    xor_diffs = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    xor_diffs &= ~np.uint64(ring.chain(0, 1))
    assert (
        len(is_viable(xor_diffs, np.zeros(100_000, int), ring, build_chain_masks(ring)))
        < 5
    )


def test_rejects_invalid_max_distance():
    with pytest.raises(ValueError):
        SimHash(max_distance=64)
