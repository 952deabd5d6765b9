"""Segment text by minimizers so that identical windows get the same shuffle key at any offset.

A window's anchor (minimizer) is the position with the smallest hash in its first ``width`` bytes.
Its key hashes the ``window - width + 1`` bytes from the anchor, which always fit in the window.
Both depend only on the window's content. Consecutive windows with the same key form a segment,
averaging about ``width / 2`` windows (Li et al., "Memory efficient minimum substring
partitioning", 2013).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from corate.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_MULTIPLIER,
    PIECE_BYTES,
    uint64_windows,
    row_indices,
    positions_in_rows,
    run_start_mask,
)

_POSITION_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Byte ranges of a text. A segment is ``periodic`` if its key occurs at multiple anchors."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray


def cut_segments(text: bytes, window: int, width: int) -> Segments:
    """Split a text of at least ``window`` bytes into segments of at most ``width`` windows."""
    chunks = [
        _segment_chunk(
            text[start : start + PIECE_BYTES + window - 1], start, window, width
        )
        for start in range(0, len(text) - window + 1, PIECE_BYTES)
    ]
    return (
        chunks[0] if len(chunks) == 1 else Segments(*map(np.concatenate, zip(*chunks)))
    )


def _segment_chunk(text: bytes, offset: int, window: int, width: int) -> Segments:
    n_windows = len(text) - window + 1
    key_length = window - width + 1
    ngrams = (
        uint64_windows(text)[: n_windows + width - 1]
        & LOW_BYTE_MASKS[min(key_length, 8)]
    )
    minimizers = ngrams * GOLDEN_RATIO_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    first_windows = np.flatnonzero(run_start_mask(minimizers))
    anchors = (minimizers[first_windows] & _POSITION_MASK).tolist()
    keys = np.array(
        [xxhash.xxh3_64_intdigest(text[a : a + key_length]) for a in anchors], np.uint64
    )
    run_offsets = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
    boundaries = offset + np.append(first_windows, n_windows)[run_offsets]
    segment_counts = (boundaries[1:] - boundaries[:-1] + width - 1) // width
    run_ids = row_indices(segment_counts)
    starts = boundaries[run_ids] + width * positions_in_rows(segment_counts)
    ends = np.minimum(starts + width, boundaries[run_ids + 1]) + window - 1
    return Segments(
        starts,
        ends,
        keys[run_offsets[run_ids]].view(np.int64),
        run_offsets[run_ids + 1] - run_offsets[run_ids] > 1,
    )
