"""Test that steps whose intermediate arrays far exceed their input process long texts in chunks."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corate.llm import SimHash, arrays, quality_rules
from corate.llm.language import ngram_counts
from corate.llm.quality_rules import BASE_MEASURES, DEFAULT_RULES, TextStats
from corate.llm.quality_votes import term_counts
from corate.llm.segments import cut_segments
from corate.llm.tokenizer import Codec
from tests.llm.corpus import library, reference_token_ids, prose

PART = (prose(16_200, 1) + "\n").encode()
PARTS = 500


def run_with_memory_limit(func, *args):
    """Run ``func`` on a 50 MB text, assert peak memory is under 300 MB and return the result."""
    text = PART * PARTS
    tracemalloc.start()
    try:
        result = func(text, *args)
        assert len(text) > 50e6 and tracemalloc.get_traced_memory()[1] < 300e6
    finally:
        tracemalloc.stop()
    return result


@pytest.mark.parametrize("count", [ngram_counts, term_counts])
def test_counts_include_all_terms(count):
    total = run_with_memory_limit(lambda text: count([b"short", text])[1].sum())
    assert total == pytest.approx(PARTS * count([PART]).sum(), rel=1e-4)


def test_segments_cover_all_windows():
    segments = run_with_memory_limit(cut_segments, 400, 266)
    assert (segments.starts[1:] == segments.ends[:-1] - 399).all() and segments.ends[
        -1
    ] == len(PART) * PARTS


def test_token_ids_match_reference_tokenizer():
    codec = Codec(library().to_str())
    ids, offsets = run_with_memory_limit(lambda text: codec.encode([b"", text]))
    assert np.array_equal(ids, np.tile(reference_token_ids(PART.decode()), PARTS))
    assert offsets.tolist() == [0, 0, len(ids)]


def judged(data: bytes) -> dict:
    stats = TextStats(data)
    failed_rules = [rule.name for rule in DEFAULT_RULES if rule.fails(stats)]
    return {name: getattr(stats, name) for name in BASE_MEASURES} | {
        "failed": failed_rules
    }


def test_quality_metrics_include_all_words():
    metrics = run_with_memory_limit(judged)
    assert metrics["n_words"] == metrics["n_repeat_words"] == PARTS * len(PART.split())


def test_simhash_includes_all_shingles():
    assert run_with_memory_limit(SimHash().fingerprint) == SimHash().fingerprint(
        PART * 20
    )


@given(st.text("abA \n\t\x1cé", max_size=80).map(str.encode), st.integers(1, 9))
def test_chunk_size_does_not_affect_fingerprint_or_quality_results(text, chunk_size):
    expected = SimHash().fingerprint(text), judged(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "PIECE_BYTES", chunk_size)
        patch.setattr(quality_rules, "_WINDOWS_AT_ONCE", chunk_size)
        assert (SimHash().fingerprint(text), judged(text)) == expected
