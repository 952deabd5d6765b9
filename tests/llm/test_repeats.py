import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corate.llm import cut_passages, remove_repeats, repeat_groups, segments
from corate.llm.queries import repeat_occurrences, repeat_removal
from corate.llm.segments import cut_segments
from corate.llm.suffix_array import build_suffix_array, maximal_repeats
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    load_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples

STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"abababab"]), min_size=3, max_size=14
)
STRINGS = STRINGS.map(b"".join)


def brute_force_dedup(rows, size):
    """Yield ``doc_id, spans, kept`` after removing every ``size``-byte window that occurs more than once."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + size]) for text in texts for i in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        covered = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if window_counts[hash(text[start : start + size])] > 1:
                covered[start : start + size] = b"x" * size
        kept = bytes(byte for byte, is_removed in zip(text, covered) if not is_removed)
        yield doc_id, [match.span() for match in re.finditer(b"x+", covered)], kept


def reference_passage_dedup(rows, keep_first, n_words=51, size=400):
    """Yield ``doc_id, text, n_removed, spans`` by scanning all windows in ``doc_id`` order."""
    texts = [(n, (text or "").encode()) for n, text in sorted(rows)]
    window = 2 * n_words - 1
    window_hashes = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for _, t in texts
    ]
    window_counts = (
        Counter()
        if keep_first
        else Counter(key for doc_hashes in window_hashes for key in doc_hashes)
    )
    for (doc_id, text), doc_hashes in zip(texts, window_hashes):
        covered, spans, remaining = bytearray(len(text)), [], text
        for start, key in enumerate(doc_hashes):
            window_counts[key] += keep_first
            if window_counts[key] > 1:
                covered[start : start + window] = b"x" * window
        for start, end in (match.span() for match in re.finditer(b"x+", covered)):
            boundaries = [b.start() for b in re.finditer(rb"(?<!\S)|(?!\S)", text)]
            if end - start >= size or len(text[start:end].split()) >= n_words:
                span_boundaries = [pos for pos in boundaries if start <= pos <= end]
                spans.append({"start": span_boundaries[0], "end": span_boundaries[-1]})
        for span in reversed(spans):
            remaining = remaining[: span["start"]] + b"\xff" + remaining[span["end"] :]
        remaining = b"\n".join(filter(None, re.split(rb"\s*\xff\s*", remaining)))
        yield doc_id, remaining.decode(), sum(
            span["end"] - span["start"] for span in spans
        ), spans


def brute_force_maximal_repeats(rows, size):
    """Find the occurrences of each maximal repeat by extending repeated windows one byte at a time."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    repeats = {}
    pending = [
        (size, [(n, text, start) for n, text in texts for start in range(len(text))])
    ]
    for length, candidates in pending:
        groups = defaultdict(list)
        for n, text, start in candidates:
            groups[text[start : start + length]].append((n, text, start))
        for content, occurrences in groups.items():
            left_contexts = {text[start - 1 : start] for _, text, start in occurrences}
            right_contexts = {
                text[start + length : start + length + 1]
                for _, text, start in occurrences
            }
            if (
                len(content) == length
                and len(occurrences) > 1
                and (len(left_contexts) > 1 or b"" in left_contexts)
            ):
                pending.append((length + 1, occurrences))
                if len(right_contexts) > 1 or b"" in right_contexts:
                    repeats[content] = Counter(
                        (n, start) for n, _, start in occurrences
                    )
    return repeats


def make_overlapping_rows():
    """Build rows with near-duplicates, nested and overlapping excerpts, and periodic text."""
    rng = random.Random(0)
    words = prose(120, 1, "abcé").split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, "ab " * 70),
        (4, "x" + "ab " * 40),
    ]
    for n in range(5, 30):
        excerpt = words[rng.randrange(50) : rng.randrange(70, 120)]
        excerpt[rng.randrange(len(excerpt))] = f"edit{n}"
        rows.append(
            (n * (-1) ** n, f"{prose(3, n)} {' '.join(excerpt)} {prose(3, n + 50)}")
        )
    return rows


def assert_matches_brute_force(deduped_df, rows, size):
    actual = to_tuples(deduped_df.select("doc_id", "spans", "kept"))
    actual = [
        (i, [tuple(span.values()) for span in spans], kept) for i, spans, kept in actual
    ]
    assert_same_rows(actual, brute_force_dedup(rows, size))


def test_repeat_removal_matches_brute_force_on_sample_corpus(spark, medium_dir):
    rows, expected, remaining_rows = (
        load_sample_rows(medium_dir, "documents", "doc_id", "text"),
        [],
        [],
    )
    for doc_id, spans, kept in brute_force_dedup(sorted(rows), 400):
        n_removed, digest = (
            sum(end - start for start, end in spans),
            hashlib.sha256(kept).hexdigest(),
        )
        span_structs = [{"start": start, "end": end} for start, end in spans]
        expected.append(
            (doc_id, len(kept) + n_removed, n_removed, len(spans), digest, span_structs)
        )
        boundaries, text = [0, *sum(spans, ()), None], dict(rows)[doc_id].encode()
        fragments = (
            text[a:b].decode(errors="ignore")
            for a, b in zip(boundaries[::2], boundaries[1::2])
        )
        remaining_rows.append((doc_id, "".join(fragments)))
    cleaned = [
        (text, n_cut)
        for _, text, n_cut, _ in reference_passage_dedup(
            remaining_rows, keep_first=False
        )
    ]
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected) and any(
        n for _, n in cleaned
    )
    expected = [
        (*row, text, row[2] + n_cut) for row, (text, n_cut) in zip(expected, cleaned)
    ]
    assert_same_rows(repeat_removal(spark, medium_dir), expected)


def test_cut_passages_keeps_first_occurrence_in_oversized_shards(
    spark, many_partitions
):
    docs = add_conflicting_columns(
        spark.createDataFrame(make_overlapping_rows(), TEXT_SCHEMA),
        "address",
        "is_remnant",
    )
    deduped_df = cut_passages(docs, min_words=14, min_bytes=70, shard_segments=3)
    expected = reference_passage_dedup(
        make_overlapping_rows(), True, n_words=14, size=70
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_removed", "spans"), expected
    )


def test_cut_passages_handles_single_letter_words_unspaced_text_and_edge_cases(spark):
    at_min, below_min = (
        " ".join(prose(30, n, "abcdefgh").replace(" ", "")[:n]) for n in (51, 50)
    )
    unspaced = "".join(map(chr, range(0x4E00, 0x4F00)))
    cases = [
        (1, f"1 {at_min} 1", None),
        (2, f"2 {at_min} 2", "2\n2"),
        (None, at_min, ""),
    ]
    cases += [
        (3, f"3 {below_min} 3", None),
        (4, f"4 {below_min} 4", None),
        (5, None, None),
    ]
    cases += [(6, f"é{unspaced}ü", None)] * 2 + [
        (7, f"ũ{unspaced}ö", "ũ\nö"),
        (8, "", None),
    ]
    deduped_df = cut_passages(
        spark.createDataFrame([case[:2] for case in cases], TEXT_SCHEMA)
    )
    expected = [
        (n, text if remaining is None else remaining, remaining is not None)
        for n, text, remaining in cases
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "is_remnant"), expected)


def test_remove_repeats_handles_edge_cases_and_min_length_boundary(spark):
    passage = prose(300, 9, "abcdef")
    rows = [*EDGE_CASE_ROWS, (1, f"<{passage[:400]}>"), (2, f"[{passage[:400]}]")]
    rows += [
        (3, f"<{passage[-399:]}>"),
        (4, f"[{passage[-399:]}]"),
        (5, "y" * 400),
        (6, "z" * 401),
    ]
    rows += [(7, passage[500:750]), (8, passage[750:1000]), (9, passage[500:1000])]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "spans", "Kept", "hits"
    )
    deduped_df = remove_repeats(docs)
    assert_matches_brute_force(deduped_df, rows, 400)
    null_text_df = deduped_df.filter("doc_id = 9001").select(
        "text", "hits", "n_removed"
    )
    assert to_tuples(null_text_df) == [(None, "extra", 0)]


def test_remove_repeats_handles_shard_skew_from_frequent_passage(
    spark, many_partitions
):
    passage = prose(30, 1)
    below_min = prose(30, 2, "ab")[:59]
    rows = [(n, f"{prose(9, n)} {passage} {prose(9, -n)}") for n in range(100, 140)]
    rows += [
        (n, chr(n).join([prose(9, n), below_min, prose(9, n + 500)]))
        for n in range(33, 70)
    ]
    assert_matches_brute_force(
        remove_repeats(spark.createDataFrame(rows, TEXT_SCHEMA), 60, shard_segments=3),
        rows,
        60,
    )


def test_partial_characters_are_dropped_from_text_only_and_exempt_spans_are_kept(spark):
    rows = [
        (1, "1 shared wordsé"),
        (2, "2 shared wordsè"),
        (3, "spare me, spare me, spare"),
    ]
    deduped_df = remove_repeats(
        spark.createDataFrame(rows, TEXT_SCHEMA),
        10,
        spare=lambda content: b"spare" in content,
    )
    expected = [("1", b"1\xa9"), ("2", b"2\xa8"), (rows[2][1], rows[2][1].encode())]
    assert_same_rows(deduped_df.select("text", "kept"), expected)


def validate_repeat_groups(docs, rows, size, **options):
    """Assert that repeats are maximal and cover the removed spans, then return their occurrences."""
    texts = {n: (text or "").encode() for n, text in rows}
    groups = defaultdict(list)
    covered = {n: bytearray(len(text)) for n, text in texts.items()}
    for digest, length, n, start in to_tuples(repeat_groups(docs, size, **options)):
        content = texts[n][start : start + length]
        assert (
            len(content) == length >= size
            and digest == hashlib.sha256(content).hexdigest()
        )
        groups[content].append((n, start))
        covered[n][start : start + length] = b"x" * length
    for content, occurrences in groups.items():
        left_contexts = {texts[n][:start][-1:] for n, start in occurrences}
        right_contexts = {
            texts[n][start + len(content) :][:1] for n, start in occurrences
        }
        assert len(occurrences) > 1 and all(
            len(side) > 1 or b"" in side for side in (left_contexts, right_contexts)
        )
    for n, spans, _ in brute_force_dedup(rows, size):
        assert [match.span() for match in re.finditer(b"x+", covered[n])] == spans
    return {content: Counter(occurrences) for content, occurrences in groups.items()}


def test_groups_are_maximal_and_list_all_occurrences(spark, many_partitions):
    passage = prose(60, 1, "abcdef")
    rows = [(n, f"{prose(20, n + 9)}{n}{passage[: 300 - 30 * n]}{n}") for n in range(6)]
    groups = validate_repeat_groups(spark.createDataFrame(rows, TEXT_SCHEMA), rows, 50)
    assert sorted(map(len, groups.values())) == [2, 3, 4, 5, 6]
    for content, occurrences in groups.items():
        matches = ((n, text.encode().find(content)) for n, text in rows)
        assert occurrences == Counter(match for match in matches if match[1] >= 0)


def test_long_passage_stays_one_group_when_partially_repeated_elsewhere(spark):
    passage = prose(400, 1, "abcdef")
    duplicate = prose(200, 2)
    rows = [(1, f"<{passage}>"), (2, f"[[{passage}]]"), (3, f"({passage[200:1500]})")]
    rows += [
        (4, f"-{passage[1400:]}-"),
        (5, duplicate),
        (5, duplicate),
        (None, duplicate),
    ]
    rows += [(6, None), (7, ""), (8, "again, " * 30)]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "start", "repeats", "copies"
    )
    groups = validate_repeat_groups(docs, rows, 50)
    assert {
        content: occurrences
        for content, occurrences in groups.items()
        if b"," not in content
    } == {
        passage.encode(): {(1, 1): 1, (2, 2): 1},
        passage[200:1500].encode(): {(1, 201): 1, (2, 202): 1, (3, 1): 1},
        passage[1400:].encode(): {(1, 1401): 1, (2, 1402): 1, (4, 1): 1},
        passage[1400:1500].encode(): {
            (1, 1401): 1,
            (2, 1402): 1,
            (3, 1201): 1,
            (4, 1): 1,
        },
        duplicate.encode(): {(5, 0): 2, (None, 0): 1},
    }


def test_nested_overlapping_and_periodic_groups_match_brute_force(spark):
    passage = prose(600, 2, "abcdef")[:3000]
    rows = [
        *make_overlapping_rows(),
        (101, f"<{passage}>"),
        (102, f"[{passage}]"),
        (105, "z" * 120),
    ]
    rows += [(103, f"({passage[:2200]})"), (104, f"-{passage[-2200:]}-")]
    groups = validate_repeat_groups(
        spark.createDataFrame(rows, TEXT_SCHEMA), rows, 40, shard_segments=20
    )
    assert (
        groups == brute_force_maximal_repeats(rows, 40) and passage.encode() in groups
    )


def test_groups_match_brute_force_on_sample_corpus(spark, small_dir):
    groups = brute_force_maximal_repeats(
        load_sample_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (hashlib.sha256(content).hexdigest(), len(content), *occurrence)
        for content, occurrences in groups.items()
        for occurrence in occurrences.elements()
    ]
    assert expected
    assert_same_rows(repeat_occurrences(spark, small_dir), expected)


def test_window_keys_are_independent_of_chunk_size(monkeypatch):
    def compute_window_keys():
        segmented = cut_segments(prose(500, 1).encode(), 30, 20)
        return [
            (n, key)
            for start, end, key, _ in zip(*segmented)
            for n in range(start, end - 29)
        ]

    unchunked_keys = compute_window_keys()
    monkeypatch.setattr(segments, "PIECE_BYTES", 97)
    assert compute_window_keys() == unchunked_keys


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    docs = spark.createDataFrame([], TEXT_SCHEMA)
    assert all(operator(docs).isEmpty() for operator in (remove_repeats, repeat_groups))
    with pytest.raises(ValueError):
        remove_repeats(docs, 0)


@given(st.dictionaries(STRINGS, st.booleans(), min_size=1, max_size=4))
def test_stack_scan_finds_exactly_the_maximal_repeats(is_duplicated):
    strings = list(is_duplicated)
    contexts = defaultdict(list)
    for string_idx, string in enumerate(strings):
        for copy_idx in range(1 + is_duplicated[string]):
            padded = [(string_idx, copy_idx), *string, (string_idx, copy_idx)]
            for start in range(len(string)):
                for end in range(start + 3, len(string) + 1):
                    context = padded[start], padded[end + 1], (string_idx, start)
                    contexts[string[start:end]].append(context)
    expected = []
    for content, occurrences in contexts.items():
        left_contexts, right_contexts, positions = map(set, zip(*occurrences))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected.append((len(content), sorted(positions)))

    suffixes = build_suffix_array(
        strings, np.zeros(len(strings)), np.array([*is_duplicated.values()]), 3
    )
    positions = list(zip(suffixes.string.tolist(), suffixes.start.tolist()))
    repeats = maximal_repeats(suffixes, 3)
    actual = [
        (length, sorted(set(positions[first:last]))) for length, first, last in repeats
    ]
    assert sorted(actual) == sorted(expected)


@given(st.lists(STRINGS, min_size=5, max_size=9).map(b"".join), st.integers(1, 10))
def test_each_window_maps_to_one_segment_with_content_defined_key(text, width):
    segmented = cut_segments(text, 15, width)
    keys = {}
    window_starts = []
    for start, end, key in zip(segmented.starts, segmented.ends, segmented.keys):
        assert end - start < 15 + width
        for pos in range(start, end - 14):
            assert keys.setdefault(text[pos : pos + 15], key) == key
            window_starts.append(pos)
    assert window_starts == list(range(len(text) - 14))
