"""Exact substring deduplication: remove or list long byte strings repeated in a corpus.

All three operators process full texts of any length as UTF-8, and matches never cross row
boundaries. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    inline,
    size,
    when,
)

from corate.llm.arrays import as_bytes, lengths_to_offsets
from corate.llm.columns import digest, deduplicate_by_key, utf8_bytes
from corate.llm.repeat_extension import extend_repeats
from corate.llm.repeat_search import SHARD_SEGMENTS, Search, with_hits
from corate.llm.suffix_array import Repeat, SuffixArray
from corate.llm.tasks import get_value_lengths, with_arrow_columns
from corate.plans.scratch import materialize, stores_result
from corate.plans.tiling import tiled_join
from corate.session import default_settings

MIN_BYTES = 400
MIN_WORDS = 51

_REMOVAL_SCHEMA = "n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
# Fall back to a character boundary if no whitespace is this close to a cut, as in some scripts.
_WORD_SEARCH_BYTES = 64
# Orders rows by id (nulls last), then by text hash, reserving 2^31 byte addresses per row.
_ADDRESS_SQL = """
cast(nvl(cast(doc_id AS decimal(19, 0)), 9223372036854775808) * 65536 + pmod(hash(text), 65536)
     AS decimal(24, 0)) * 2147483648
"""
# Repeat lists compress so well that broadcast decisions must use runtime sizes, not estimates.
_ADAPTIVE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

Span = tuple[int, int]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    spare: Callable[[bytes], bool] | None = None,
    shard_segments: int = SHARD_SEGMENTS,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a repeated substring of at least ``min_bytes``.

    A substring is repeated if it also starts at any other position, including in the same row or a
    duplicate row. All occurrences are removed, except runs for which ``spare`` returns true. Adds
    ``spans`` (byte offsets of the removed runs), ``n_removed`` (their total length) and ``kept``
    (the remaining bytes). ``text`` is set to the remaining bytes, minus any character split by a
    removal. Null text stays null, and empty input produces empty output. ``shard_segments`` limits
    the shard size and does not affect the result.
    """

    def remove_runs(text: bytes, runs: list[Span]) -> tuple:
        spans = [
            (start, end)
            for start, end in runs
            if not (spare and spare(text[start:end]))
        ]
        if not spans:
            return 0, spans, None, None
        slices = _slices_outside_spans(text, spans)
        remaining = b"".join(slices)
        decoded = (part.decode(errors="ignore") for part in slices)
        return len(text) - len(remaining), spans, remaining, "".join(decoded)

    hits_df = with_hits(docs, Search.of(min_bytes, shard_segments, _report_all_runs))
    edited_df = _edit_texts(hits_df, f"{_REMOVAL_SCHEMA}, kept binary", remove_runs)
    return _flatten_row(
        edited_df.withColumn("kept", coalesce("kept", utf8_bytes("row.text")))
    )


def cut_passages(
    docs: DataFrame,
    keep_first: bool = True,
    min_words: int = MIN_WORDS,
    min_bytes: int = MIN_BYTES,
    shard_segments: int = SHARD_SEGMENTS,
) -> DataFrame:
    """Remove repeated passages of at least ``min_words`` or ``min_bytes`` from ``text``.

    A passage is a run of repeats, each at least ``min(2 * min_words - 1, min_bytes)`` bytes long.
    With ``keep_first``, the first occurrence of each repeat is retained, ordered by ``doc_id``
    (nulls last) and then by text hash. Rows that tie on both get the same edits. Partially covered
    words are preserved, and a newline replaces the passage and its surrounding whitespace.

    Adds ``spans`` and ``n_removed`` as in ``remove_repeats``, plus ``is_remnant``, which is true if
    the removal left no words, or less than 20% of the text and fewer than ``min_words`` words. Null
    text stays null, and empty input produces empty output.
    """

    def remove_passages(text: bytes, runs: list[Span]) -> tuple:
        long_runs = (
            (start, end)
            for start, end in runs
            if end - start >= min_bytes or len(text[start:end].split()) >= min_words
        )
        spans = [
            span for run in long_runs if (span := _trim_to_word_boundaries(text, *run))
        ]
        if not spans:
            return 0, spans, False, None
        first, *middle, last = _slices_outside_spans(text, spans)
        remaining = b"\n".join(
            filter(None, [first.rstrip(), *map(bytes.strip, middle), last.lstrip()])
        )
        is_remnant = (
            5 * len(remaining) < len(text)
            and len(remaining.split(None, min_words)) < min_words
        )
        return (
            sum(b - a for a, b in spans),
            spans,
            is_remnant,
            remaining.decode(errors="replace"),
        )

    report_fn, address = (
        (_report_duplicate_runs, expr(_ADDRESS_SQL))
        if keep_first
        else (_report_all_runs, None)
    )
    search = Search.of(min(2 * min_words - 1, min_bytes), shard_segments, report_fn)
    hits_df = with_hits(docs, search, address)
    return _flatten_row(
        _edit_texts(hits_df, f"{_REMOVAL_SCHEMA}, is_remnant boolean", remove_passages)
    )


@stores_result
def repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_segments: int = SHARD_SEGMENTS
) -> DataFrame:
    """List every occurrence of every maximal repeat of at least ``min_bytes``.

    Returns ``repeat_id, length, doc_id, start``, where ``repeat_id`` is the repeat's SHA-256. A
    repeat is maximal if no byte extends all its occurrences. Repeats may nest and overlap, so a
    text with n periods, or near-duplicates with n edits, can produce O(n^2) of them. Together they
    cover exactly what ``remove_repeats`` removes. Duplicate rows are listed separately. Null text,
    short text and empty input produce no rows. Other columns are ignored.
    """
    search = Search.of(min_bytes, shard_segments, _report_repeat_starts)
    with default_settings(docs.sparkSession, _ADAPTIVE_BROADCAST_CONF):
        hits_df = with_hits(docs.select("doc_id", "text"), search).dropna(subset="hits")
        starts = array_distinct("hits.start").alias("start")
        seeds_df = hits_df.select(
            "row.doc_id", utf8_bytes("row.text").alias("data"), starts
        )
        seeds_df = materialize(seeds_df.withColumn("digest", digest("data")))
        texts_df = deduplicate_by_key(seeds_df.drop("doc_id"), "digest")
        texts_df = texts_df.join(
            seeds_df.groupBy("digest").agg(count("*").alias("copies")), "digest"
        )
        extended_df = extend_repeats(materialize(texts_df), min_bytes, shard_segments)
    occurrences_df = tiled_join(
        seeds_df.select("digest", "doc_id"), extended_df, "digest", ("doc_id", "start")
    )
    return occurrences_df.select(inline("repeats"), "doc_id", "start")


def _report_all_runs(
    shards: pa.RecordBatch, suffixes: SuffixArray, repeats: Iterator[Repeat]
) -> tuple:
    """Return the byte runs covered by any occurrence of a repeat."""
    return _lengths_to_runs(suffixes, _longest_repeat_lengths(suffixes, repeats))


def _report_duplicate_runs(
    shards: pa.RecordBatch, suffixes: SuffixArray, repeats: Iterator[Repeat]
) -> tuple:
    """Return the runs excluding each repeat's first occurrence, plus later string copies in full."""
    ranks = pc.rank(shards["address"]).to_numpy().astype(np.int64)
    sizes = get_value_lengths(shards["data"])
    sort_keys = ranks[suffixes.string] * sizes.max() + suffixes.start
    duplicates = np.flatnonzero(shards["copies"].to_numpy() > 1)
    duplicate_runs = (
        duplicates,
        np.zeros_like(duplicates),
        sizes[duplicates],
        np.zeros(len(duplicates), bool),
    )
    runs = _lengths_to_runs(
        suffixes, _longest_repeat_lengths(suffixes, repeats, sort_keys)
    )
    return tuple(map(np.concatenate, zip(runs, duplicate_runs)))


def _report_repeat_starts(
    shards: pa.RecordBatch, suffixes: SuffixArray, repeats: Iterator[Repeat]
):
    """Return every position where a repeat starts."""
    max_lengths = _longest_repeat_lengths(suffixes, repeats)
    indices = np.flatnonzero(max_lengths)
    return (
        suffixes.string[indices],
        suffixes.start[indices],
        max_lengths[indices],
        max_lengths[indices] > 0,
    )


def _longest_repeat_lengths(
    suffixes: SuffixArray,
    repeats: Iterator[Repeat],
    sort_keys: np.ndarray | None = None,
) -> np.ndarray:
    """Return the length of the longest repeat that each suffix starts with.

    If ``sort_keys`` is given, each repeat's first occurrence in that order is excluded.
    """
    max_lengths = np.zeros(len(suffixes.start), np.int64)
    for length, first, last in reversed(list(repeats)):
        is_duplicate = (
            True
            if sort_keys is None
            else sort_keys[first:last] > sort_keys[first:last].min()
        )
        np.copyto(max_lengths[first:last], length, where=is_duplicate)
    return max_lengths


def _lengths_to_runs(suffixes: SuffixArray, lengths: np.ndarray) -> tuple:
    indices = np.flatnonzero(lengths)
    stride = (suffixes.start + lengths).max(initial=0) + 1
    starts = suffixes.string[indices] * stride + suffixes.start[indices]
    starts, ends = _merge_ranges(starts, starts + lengths[indices])
    return *np.divmod(starts, stride), ends - starts, np.ones(len(starts), bool)


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def _edit_texts(
    df: DataFrame, schema: str, edit_fn: Callable[[bytes, list[Span]], tuple]
):
    """Apply ``edit_fn`` to each text and its runs, and add the results as columns.

    ``edit_fn`` returns the fields of ``schema`` followed by the new text, or None if unchanged.
    """

    def iter_runs(hits: pa.ListArray) -> Iterator[list[Span]]:
        starts, lengths = (
            hits.flatten().field(name).to_numpy() for name in ("start", "length")
        )
        for row_slice in starmap(
            slice, pairwise(lengths_to_offsets(get_value_lengths(hits)).tolist())
        ):
            if row_slice.start == row_slice.stop:
                yield []
                continue
            merged = _merge_ranges(
                starts[row_slice], starts[row_slice] + lengths[row_slice]
            )
            yield list(zip(*(bounds.tolist() for bounds in merged)))

    def edit_batch(texts: pa.Array, hits: pa.Array) -> tuple:
        return tuple(zip(*map(edit_fn, as_bytes(texts), iter_runs(hits))))

    text_with_hits = when(size("hits") > 0, utf8_bytes("row.text"))
    edited_df = with_arrow_columns(
        df, f"{schema}, text string", edit_batch, text_with_hits, "hits"
    )
    return edited_df.drop("hits").withColumn("text", coalesce("text", "row.text"))


def _flatten_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct; other columns are appended or replace fields of the same name."""
    row = col("row")
    for name in df.drop("row").columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def _slices_outside_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _trim_to_word_boundaries(text: bytes, start: int, end: int) -> Span | None:
    """Shrink the run to exclude partially covered words. Return None if nothing remains."""

    def find_boundary(positions: range) -> int:
        for pos in positions[:_WORD_SEARCH_BYTES]:
            adjacent_bytes = text[pos - 1 : pos], text[pos : pos + 1]
            if not all(map(bytes.strip, adjacent_bytes)):
                return pos
        return next(
            (pos for pos in positions[:-1] if text[pos] & 0xC0 != 0x80), positions[-1]
        )

    start, end = find_boundary(range(start, end + 1)), find_boundary(
        range(end, start - 1, -1)
    )
    return (start, end) if start < end else None
