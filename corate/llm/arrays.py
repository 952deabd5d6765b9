"""Vectorized NumPy helpers for text batches and ragged arrays."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Intermediate arrays are a few dozen times the size of the text, so longer texts are chunked.
PIECE_BYTES = 2**20
_WORD_END = re.compile(rb"\s|\Z")

# Mask n selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte offsets of the words in ``data``; text i has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and its first and last eight bytes."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts
        prefixes = windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        suffixes = windows[np.maximum(self.ends - 8, 0)] * (lengths > 8)
        return mix64(mix64(prefixes) + suffixes + lengths.view(np.uint64))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, treating null as empty."""
    return [text or b"" for text in texts.to_pylist()]


def split_words(texts: Sequence[bytes]) -> WordSpans:
    """Split texts on ASCII whitespace and return the word spans."""
    data = b" ".join([b"", *texts, b""])
    is_space = is_whitespace(np.frombuffer(data, np.uint8))
    transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return WordSpans(data, starts, ends, bounds)


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in order, in chunks of about ``PIECE_BYTES``."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + PIECE_BYTES).start()
        yield text[start:end].split()
        start = end


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset; offsets just past the end give 0."""
    return np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every input bit affects the high and the low bits."""
    values = values * GOLDEN_RATIO_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each element's row index in a flattened ragged array with these row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its row, for a ragged array with these row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())


def count_in_chunks(
    count_fn: Callable[[Sequence[bytes]], np.ndarray], texts: Sequence[bytes]
) -> np.ndarray:
    """Compute one ``count_fn`` row per text, summing long texts over chunks to bound memory."""
    counts = count_fn([text[:PIECE_BYTES] for text in texts])
    for row, text in zip(counts, texts):
        for start in range(PIECE_BYTES, len(text), PIECE_BYTES):
            row += count_fn([text[start : start + PIECE_BYTES]])[0]
    return counts


def count_terms(
    row_ids: np.ndarray, terms: np.ndarray, n_rows: int, n_terms: int
) -> np.ndarray:
    """Build the term-frequency matrix of shape ``(n_rows, n_terms)``."""
    flat_indices = row_ids * n_terms + terms.astype(np.int64)
    return np.bincount(flat_indices, minlength=n_rows * n_terms).reshape(
        n_rows, n_terms
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. All-zero rows stay zero."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def hellinger_normalize(counts: np.ndarray) -> np.ndarray:
    """Take the square root of L1-normalized rows, giving unit vectors that dampen frequent terms."""
    frequencies = counts.astype(np.float32)
    frequencies /= np.maximum(counts.sum(axis=1, keepdims=True), 1).astype(np.float32)
    return np.sqrt(frequencies, out=frequencies)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, inverting ``to_list_array``. Null lists count as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(), lengths_to_offsets(lengths)
