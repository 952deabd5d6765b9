"""Compressed posting list payloads, encoded before a shuffle and decoded in the target partition.

This module is pickled by value and shipped with each task, so the executors do not need this
package installed.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_PARTITION = -1

_PAYLOADS_PER_BATCH = 32
# Payload rows are sorted by these columns, so they are delta-encoded.
_DELTA_ENCODED_COLUMNS = ("member", "id")
# Columns with at most this many distinct values are dictionary-encoded with one-byte codes.
_MAX_DICTIONARY_SIZE = 64
# Header of an encoded column: dtype, value count, encoded element count and dictionary size.
_HEADER_FORMAT = "<cIIB"

Columns = dict[str, np.ndarray]


class Meetings(NamedTuple):
    """Sorted id index pairs ``a, b``, and each co-occurrence's pair, local row and list entry."""

    a: np.ndarray
    b: np.ndarray
    pairs: np.ndarray
    rows: np.ndarray
    entries: np.ndarray


class PostingLists:
    """Rows grouped by member. Each group's ``is_listed`` rows form a list, indexed from 0."""

    def __init__(self, members: np.ndarray, is_listed: np.ndarray) -> None:
        self.members, self.is_listed = members, is_listed
        self.lists = np.cumsum(is_first(members)) - 1
        self.listed = np.flatnonzero(is_listed)
        self.lengths = np.bincount(
            self.lists[self.listed], minlength=self.lists[-1] + 1
        )
        self.starts = np.cumsum(self.lengths) - self.lengths

    def walk(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join each row to every entry in its member's posting list."""
        row_indices, positions = expand_ranges(
            self.starts[self.lists[rows]], self.lengths[self.lists[rows]]
        )
        return rows[row_indices], self.listed[positions]


class Home(PostingLists):
    """The rows shuffled to one partition. ``numbers`` holds each row's index into ``ids``."""

    def __init__(self, payloads: pa.Table, chunk_size: int) -> None:
        # Sort so that sums do not depend on the shuffle order.
        self.parcels = payloads.sort_by("member")
        self.part_size = chunk_size
        members = np.repeat(self.column("member"), self.column("run_rows"))
        super().__init__(members, self.column("is_listed"))
        self.ids, self.numbers = np.unique(self.column("id"), return_inverse=True)

    def column(self, name: str) -> np.ndarray:
        """Decode a column to one value per row (per run for ``member, run_rows``). Null is NaN."""
        return np.concatenate(
            [_decode_column(cell, name) for cell in self.parcels[name].to_pylist()]
        )

    def trait(self, name: str) -> np.ndarray:
        """Return a column that is constant within each id, with one value per id index."""
        values = self.column(name)
        by_id = np.empty(len(self.ids), values.dtype)
        by_id[self.numbers] = values
        return by_id

    def parts(self) -> list[np.ndarray]:
        """Split local rows at id boundaries into chunks of about ``part_size`` list entries."""
        local_rows = np.flatnonzero(self.column("is_own"))
        local_rows = local_rows[np.argsort(self.numbers[local_rows], kind="stable")]
        row_costs = self.lengths[self.lists[local_rows]] + 1
        id_starts = np.flatnonzero(is_first(self.numbers[local_rows]))
        chunk_starts = id_starts[
            is_first((np.cumsum(row_costs) - row_costs)[id_starts] // self.part_size)
        ]
        return np.split(local_rows, chunk_starts[1:])

    def meet(self, own: np.ndarray) -> Meetings:
        """Find the co-occurrences of the given local rows, grouped by id pair."""
        return self.group(*self.walk(own))

    def group(self, rows: np.ndarray, entries: np.ndarray) -> Meetings:
        """Group the co-occurrences returned by ``walk`` by id pair."""
        keys = self.numbers[rows] << 32 | self.numbers[entries]
        order = np.argsort(keys, kind="stable")
        is_new_pair = is_first(keys[order])
        distinct_keys = keys[order[is_new_pair]]
        pairs = np.cumsum(is_new_pair) - 1
        return Meetings(
            distinct_keys >> 32,
            distinct_keys & 0xFFFFFFFF,
            pairs,
            rows[order],
            entries[order],
        )


def pack_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one payload per target partition (``home``) with its rows and their posting lists."""
    if non_empty_batches := list(filter(len, batches)):
        payloads = _build_payloads(pa.Table.from_batches(non_empty_batches))
        while payload_batch := list(islice(payloads, _PAYLOADS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(payload_batch)


def map_posting_lists(
    batches: Iterator[pa.RecordBatch],
    step: Callable[[Home], Iterator[Columns]],
    chunk_size: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to one partition's payloads and yield the non-empty result batches."""
    if payloads := list(filter(len, batches)):
        partition = Home(pa.Table.from_batches(payloads), chunk_size)
        yield from filter(len, map(pa.record_batch, step(partition)))


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges, returning the range index and the value of every element."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - np.cumsum(lengths))[range_indices],
    )


def match_sorted_keys(
    probe_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probe_keys`` and the sorted ``keys`` of every matching pair."""
    starts = np.searchsorted(keys, probe_keys)
    return expand_ranges(starts, np.searchsorted(keys, probe_keys, "right") - starts)


def _build_payloads(table: pa.Table) -> Iterator[dict[str, int | bytes]]:
    order = np.lexsort(
        [table[name].to_numpy() for name in reversed(_DELTA_ENCODED_COLUMNS)]
    )
    columns = {name: table[name].to_numpy()[order] for name in table.column_names}
    partition_ids = columns.pop("home")
    postings = PostingLists(columns.pop("member"), columns["is_listed"])
    encoded = {
        name: _dictionary_encode(values, name) for name, values in columns.items()
    }
    partition_order = np.argsort(partition_ids, kind="stable")
    for partition_rows in np.split(
        partition_order, np.flatnonzero(is_first(partition_ids[partition_order]))[1:]
    ):
        if (partition_id := int(partition_ids[partition_rows[0]])) != NO_PARTITION:
            _, entries = postings.walk(
                partition_rows[is_first(postings.lists[partition_rows])]
            )
            payload_rows = np.sort(
                np.append(entries, partition_rows[~postings.is_listed[partition_rows]]),
                kind="stable",
            )
            run_starts = np.flatnonzero(is_first(postings.lists[payload_rows]))
            yield {
                "home": partition_id,
                "member": _pack(postings.members[payload_rows[run_starts]], "member"),
                "run_rows": _pack(
                    np.diff(run_starts, append=len(payload_rows)).astype(np.int32),
                    "run_rows",
                ),
                "is_own": _pack(partition_ids[payload_rows] == partition_id, "is_own"),
                **{
                    name: _pack(codes[payload_rows], name, dictionary)
                    for name, (codes, dictionary) in encoded.items()
                },
            }


def _dictionary_encode(
    values: np.ndarray, name: str
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return ``(codes, dictionary)``, or ``(values, None)`` if the column is not eligible."""
    if values.itemsize == 8 and name not in _DELTA_ENCODED_COLUMNS:
        encoded = pa.array(values.view(np.int64)).dictionary_encode()
        if len(encoded.dictionary) <= _MAX_DICTIONARY_SIZE:
            dictionary = encoded.dictionary.to_numpy().view(values.dtype)
            return encoded.indices.to_numpy().astype(np.uint8), dictionary
    return values, None


def _pack(values: np.ndarray, name: str, key: np.ndarray | None = None) -> bytes:
    """Delta- or dictionary-encode a column where applicable, then byte-shuffle and compress it."""
    encoded = values.copy()
    key = values[:0] if key is None else key
    if name in _DELTA_ENCODED_COLUMNS:
        encoded[1:] -= values[:-1]
    elif values.dtype == np.float64:
        dict_array = pa.array(values.view(np.int64)).dictionary_encode()
        encoded = np.append(
            dict_array.indices.to_numpy(), dict_array.dictionary.to_numpy()
        )
    header = struct.pack(
        _HEADER_FORMAT, key.dtype.char.encode(), len(values), len(encoded), len(key)
    )
    byte_planes = encoded.view(np.uint8).reshape(len(encoded), -1).T.copy()
    return header + key.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)


def _decode_column(cell: bytes, name: str) -> np.ndarray:
    type_code, n_values, n_encoded, dictionary_size = struct.unpack_from(
        _HEADER_FORMAT, cell
    )
    dtype = np.dtype(type_code.decode())
    header_size = struct.calcsize(_HEADER_FORMAT)
    dictionary = np.frombuffer(cell, dtype, dictionary_size, header_size)
    n_bytes = n_encoded * (1 if dictionary_size else dtype.itemsize)
    byte_planes = np.frombuffer(
        pa.decompress(cell[header_size + dictionary.nbytes :], n_bytes, "zstd"),
        np.uint8,
    )
    if dictionary_size:
        return dictionary.take(byte_planes)
    encoded = np.stack(byte_planes.reshape(-1, n_encoded), 1).view(dtype).ravel()
    if dtype == np.float64:
        return encoded[n_values:][encoded[:n_values].view(np.int64)]
    return np.cumsum(encoded) if name in _DELTA_ENCODED_COLUMNS else encoded
