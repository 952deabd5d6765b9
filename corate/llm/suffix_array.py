"""Find the maximal repeats in a set of short strings using an enhanced suffix array.

Suffixes that share a prefix form an interval of the suffix array, and these intervals nest like the
nodes of a suffix tree. A single stack-based pass over the longest common prefix (LCP) array visits
them all. An interval is a maximal repeat if its suffixes are not all preceded by the same byte
(Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from corate.llm.arrays import (
    LOW_BYTE_MASKS,
    uint64_windows,
    lengths_to_offsets,
    row_indices,
    positions_in_rows,
    run_start_mask,
    mix64,
)

# Each radix digit holds up to seven bytes of a suffix; the eighth byte stores how many are valid.
_DIGIT_BYTES = 7
_BYTE_LIMITS = np.array([1 << 8 * n for n in range(1, 8)], np.uint64)


class SuffixArray(NamedTuple):
    """Parallel arrays over the sorted suffixes: string index, start offset, LCP length with the
    previous suffix, and preceding byte (a unique negative sentinel at the start of a string).
    """

    string: np.ndarray
    start: np.ndarray
    common: np.ndarray
    left: np.ndarray


class Repeat(NamedTuple):
    """A repeat of ``length`` bytes, whose occurrences are the suffixes ``first:last``."""

    length: int
    first: int
    last: int


def build_suffix_array(
    strings: Sequence[bytes], shards: np.ndarray, repeated: np.ndarray, min_length: int
) -> SuffixArray:
    """Sort the suffixes of at least ``min_length`` bytes within each run of equal ``shards``.

    A string flagged as ``repeated`` represents multiple copies, so the full string is added twice.
    Its shorter suffixes are not duplicated, since they have the same preceding byte in every copy.
    Most suffixes cannot start a maximal repeat and are filtered out before sorting.
    """
    data = b"".join(strings)
    lengths = np.array([len(string) for string in strings])
    suffix_counts = lengths - min_length + 1 + repeated
    string_ids = row_indices(suffix_counts)
    starts = np.maximum(positions_in_rows(suffix_counts) - repeated[string_ids], 0)
    positions = lengths_to_offsets(lengths)[string_ids] + starts
    left_bytes = np.frombuffer(data, np.uint8)[positions - 1]
    left_bytes = np.where(starts > 0, left_bytes, -1 - np.arange(len(starts)))
    is_candidate = _repeat_candidate_mask(
        data, positions, shards[string_ids], left_bytes, min_length
    )
    string_ids, starts, positions, left_bytes = (
        array[is_candidate] for array in (string_ids, starts, positions, left_bytes)
    )
    order, lcp = _radix_sort(
        data,
        positions,
        lengths[string_ids] - starts,
        run_start_mask(shards[string_ids]),
    )
    return SuffixArray(string_ids[order], starts[order], lcp, left_bytes[order])


def maximal_repeats(suffixes: SuffixArray, min_length: int) -> Iterator[Repeat]:
    """Yield every repeat of at least ``min_length`` bytes that no byte extends in all occurrences.

    Intervals are yielded in post-order, after the longer repeats nested within them.
    """
    left_run_ids = np.cumsum(run_start_mask(suffixes.left))
    boundaries = np.append(
        np.flatnonzero(suffixes.common < min_length), len(left_run_ids)
    )
    # Skip top-level intervals whose suffixes share a preceding byte, as all nested ones do too.
    is_left_diverse = left_run_ids[boundaries[:-1]] != left_run_ids[boundaries[1:] - 1]
    for begin, end in zip(
        boundaries[:-1][is_left_diverse].tolist(),
        boundaries[1:][is_left_diverse].tolist(),
    ):
        stack = [(0, begin)]
        for index, lcp in enumerate(
            [*suffixes.common[begin + 1 : end].tolist(), 0], begin + 1
        ):
            first = index - 1
            while lcp < stack[-1][0]:
                length, first = stack.pop()
                if left_run_ids[first] != left_run_ids[index - 1]:
                    yield Repeat(length, first, index)
            if lcp > stack[-1][0]:
                stack.append((lcp, first))


def _repeat_candidate_mask(
    data: bytes,
    positions: np.ndarray,
    shards: np.ndarray,
    left_bytes: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return a mask of the suffixes that could start a maximal repeat.

    A suffix qualifies if both ends of its first ``min_length`` bytes match those of a suffix with a
    different preceding byte. The ends are compared by hash; a collision only adds suffixes to sort.
    """
    windows = uint64_windows(data)
    width = min(min_length, 8)
    hashes = shards.astype(np.uint64)
    for offset in (0, min_length - width):
        hashes = mix64(hashes) + (windows[positions + offset] & LOW_BYTE_MASKS[width])
    order = np.argsort(hashes)
    is_group_start = run_start_mask(hashes[order])
    group_ids = np.cumsum(is_group_start)
    is_left_diverse = np.zeros(len(order) + 1, bool)
    is_candidate = np.empty(len(order), bool)
    is_left_diverse[group_ids[run_start_mask(left_bytes[order]) & ~is_group_start]] = (
        True
    )
    is_candidate[order] = is_left_diverse[group_ids]
    return is_candidate


def _radix_sort(
    data: bytes, positions: np.ndarray, lengths: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """MSD radix sort the suffixes within each group, returning the sort order and LCP array.

    Only suffixes still tied with a neighbour are compared on the next digit.
    """
    windows = uint64_windows(data)
    order = np.arange(len(positions))
    lcp = np.zeros(len(positions), np.int64)
    tied, depth = order.copy(), 0
    while len(tied):
        suffixes = order[tied]
        digit_lengths = np.minimum(lengths[suffixes] - depth, _DIGIT_BYTES)
        digits = (
            windows[positions[suffixes] + depth] & LOW_BYTE_MASKS[digit_lengths]
        ).byteswap()
        digits |= digit_lengths.view(np.uint64)

        inversions = np.flatnonzero((digits[1:] < digits[:-1]) & ~is_group_start[1:])
        if len(inversions):
            group_ids = np.cumsum(is_group_start)
            unsorted = np.flatnonzero(
                np.isin(group_ids, group_ids[inversions], kind="table")
            )
            permutation = unsorted[np.lexsort((digits[unsorted], group_ids[unsorted]))]
            order[tied[unsorted]], digits[unsorted] = (
                suffixes[permutation],
                digits[permutation],
            )

        digit_lengths = (digits & np.uint64(0xFF)).view(np.int64)
        splits = np.flatnonzero(
            (run_start_mask(digits) | (digit_lengths < _DIGIT_BYTES)) & ~is_group_start
        )
        unmatched_bytes = np.searchsorted(
            _BYTE_LIMITS, digits[splits] ^ digits[splits - 1], "right"
        )
        lcp[tied[splits]] = depth + np.minimum(
            _DIGIT_BYTES - unmatched_bytes, digit_lengths[splits - 1]
        )
        is_group_start[splits] = True
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        is_group_start = is_group_start[is_tied]
        depth = depth + _DIGIT_BYTES
    return order, lcp
