import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corate.llm import pack_documents
from corate.llm.best_fit import best_fit_decreasing
from corate.llm.queries import packed_pieces
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_ROWS,
    reference_token_ids,
    prose,
    load_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples


def reference_chunks(rows, window):
    """Yield ``(doc_id, start, doc_tokens, ids)`` for each document's full windows and remainder."""
    for doc_id, text in rows:
        ids = (*reference_token_ids(text), 2)
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window]


def validate_and_unpack(sequences, window):
    """Assert sequences are contiguous and correctly padded; yield ``reference_chunks`` tuples."""
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        *offsets, n_tokens = accumulate(
            (piece.length for piece in row.pieces), initial=0
        )
        assert [piece.offset for piece in row.pieces] == offsets
        assert (
            len(row.ids)
            == (n_tokens if n_tokens.bit_count() == 1 else window)
            <= window
        )
        assert row.ids[n_tokens:] == [-1] * row.n_padding
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            yield doc_id, start, doc_tokens, tuple(row.ids[offset : offset + length])


@given(st.integers(1, 40), st.lists(st.integers(0, 1000), max_size=60))
def test_best_fit_tree_matches_linear_search(capacity, raw_sizes):
    sizes = np.array([1 + raw_size % capacity for raw_size in raw_sizes], np.int64)
    windows, offsets = best_fit_decreasing(sizes, capacity)
    free_space = defaultdict(lambda: capacity)
    for item in np.argsort(-sizes, kind="stable"):
        best_fit_space = min(
            (space for space in free_space.values() if space >= sizes[item]),
            default=capacity,
        )
        assert free_space[windows[item]] == best_fit_space == capacity - offsets[item]
        free_space[windows[item]] -= sizes[item]


def test_packs_entire_sample_corpus_with_minimal_padding(spark, medium_dir):
    rows = load_sample_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), doc_tokens)
        for doc_id, start, doc_tokens, ids in reference_chunks(rows, 4096)
    ]
    pieces = sorted(
        to_tuples(packed_pieces(spark, medium_dir)), key=lambda piece: piece[5:]
    )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    token_counts = Counter()
    for _, _, length, _, _, sequence_id, offset in pieces:
        assert offset == token_counts[sequence_id] <= 4096 - length
        token_counts[sequence_id] += length
    assert len(token_counts) < token_counts.total() / 4096 + 2


def test_pools_shuffle_length_sorted_input_deterministically(spark, many_partitions):
    rows = [(n, "word " * (n % 17 + (30 if n < 600 else 0))) for n in range(1800)]
    docs_df = spark.createDataFrame(rows, TEXT_SCHEMA)
    first_run, second_run = (
        pack_documents(docs_df, 2, 60, -1, pool_tokens=9000).collect() for _ in range(2)
    )
    assert Counter(validate_and_unpack(first_run, 60)) == Counter(
        reference_chunks(rows, 60)
    )
    # The long documents need 600 sequences; packing the short ones separately would add 180 more.
    assert len(first_run) < 630
    assert sorted(first_run) == sorted(second_run)


def test_handles_edge_case_rows_and_duplicates_exceeding_pool_size(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "word " * 63),
        (2, "word " * 64),
        *[(3, prose(5, 3))] * 2000,
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "ids", "start", "pool", "length"
    )
    sequences = pack_documents(docs_df, 2, 64, -1, pool_tokens=20_000).collect()
    assert Counter(validate_and_unpack(sequences, 64)) == Counter(
        reference_chunks(rows, 64)
    )


@pytest.mark.parametrize("n_words, n_ids", [(3, 4), (4, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, n_words, n_ids):
    docs_df = spark.createDataFrame([(1, "word " * n_words)], TEXT_SCHEMA)
    assert len(pack_documents(docs_df, 2, window=16).first().ids) == n_ids


def test_handles_empty_input_and_rejects_invalid_window(spark):
    docs_df = spark.createDataFrame([], TEXT_SCHEMA)
    assert pack_documents(docs_df, 2).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs_df, 2, window=0)
