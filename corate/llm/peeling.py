"""Build trie nodes from a sorted run of conversations by bottom-up aggregation ("peeling").

Levels are processed deepest first. At each depth, the conversations that end there are combined
with the nodes propagated from the level below and grouped by prefix. This finds the level's nodes
and computes their sums in one step. Each node then drops its last turn and rolls up to its parent.

A run is a batch of branches. A branch has a ``path``, the concatenated digests of its turns;
``words``, the word counts of the root and each turn; a ``part`` number that its nodes inherit; and
``tallies``, the partial aggregates that end on it, with six values each: ``depth, conv_id, n_convs,
n_children, n_leaves, saved_tokens``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    row_indices,
    positions_in_rows,
    run_start_mask,
)
from corate.llm.columns import DIGEST_BYTES

SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_TALLY_SIZE = 2 + len(SUM_COLUMNS)


class PeelResult(NamedTuple):
    """The finalized ``nodes``, and the run's first and last branches with their pending tallies."""

    nodes: pa.RecordBatch
    borders: pa.RecordBatch


def peel(branches: pa.RecordBatch, has_neighbours: bool) -> PeelResult:
    """Aggregate a non-empty run of branches, sorted by ``path``, into trie nodes.

    If ``has_neighbours`` is true, nodes on the first and last paths may have members in other runs.
    These nodes stay pending and their children get a null ``parent_conv_id``. Such a parent is
    flagged ``is_awaited`` once it is finalized.
    """
    # A position is the flat index of a (branch, depth) pair across all branches.
    words, offsets = from_list_array(branches["words"])
    depths = positions_in_rows(np.diff(offsets))
    node_ids = pa.array(
        chain.from_iterable(map(prefix_ids, branches["path"].to_pylist())), pa.binary()
    )
    prefix_codes = node_ids.dictionary_encode().indices.to_numpy()

    boundary_positions = np.full(len(node_ids), -1)
    if has_neighbours:
        for positions in (np.arange(*offsets[-2:]), np.arange(offsets[1])):
            boundary_positions[prefix_codes[positions]] = positions

    tally_values, tally_offsets = from_list_array(branches["tallies"])
    tallies = tally_values.reshape(-1, _TALLY_SIZE).copy()
    tallies[:, 0] += offsets[row_indices(np.diff(tally_offsets) // _TALLY_SIZE)]
    finalized, pending = _aggregate_levels(
        tallies, depths, prefix_codes, words, boundary_positions[prefix_codes] >= 0
    )

    pending[:, 0] = boundary_positions[prefix_codes[pending[:, 0]]]
    pending = pending[np.argsort(pending[:, 0])]
    pending_counts = np.bincount(pending[:, 0] >= offsets[1], minlength=2)
    pending[:, 0] = depths[pending[:, 0]]
    boundary_tallies = to_list_array(
        pending.ravel(), lengths_to_offsets(pending_counts * _TALLY_SIZE)
    )
    boundary_branches = branches.drop_columns("tallies").take([0, len(branches) - 1])
    boundaries = pa.record_batch(
        [*boundary_branches.columns, boundary_tallies], schema=branches.schema
    )
    parts = branches["part"].take(row_indices(np.diff(offsets))[finalized[:, 0]])
    return PeelResult(
        _to_node_batch(finalized, node_ids, depths).append_column("part", parts),
        boundaries,
    )


def _aggregate_levels(
    tallies: np.ndarray,
    depths: np.ndarray,
    prefix_codes: np.ndarray,
    words: np.ndarray,
    is_boundary: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tallies of the finalized and pending nodes.

    In both the input and the output, a tally's first value is its position rather than its depth.
    """
    tallies = tallies[np.argsort(depths[tallies[:, 0]])]
    tally_depths = depths[tallies[:, 0]]
    propagated = tallies[:0]
    finalized = []
    pending = []
    while len(tallies) or len(propagated):
        depth = depths[(propagated if len(propagated) else tallies)[-1, 0]]
        tallies, tallies_at_depth = np.split(
            tallies, [np.searchsorted(tally_depths, depth)]
        )
        level = np.concatenate([propagated, tallies_at_depth])
        level = level[np.argsort(prefix_codes[level[:, 0]])]
        group_starts = np.flatnonzero(run_start_mask(prefix_codes[level[:, 0]]))
        group_mins = np.minimum.reduceat(level[:, :2], group_starts)
        nodes = np.hstack([group_mins, np.add.reduceat(level[:, 2:], group_starts)])
        is_pending = is_boundary[nodes[:, 0]]
        pending.append(nodes[is_pending])

        nodes = nodes[~is_pending]
        positions, _, n_convs, n_children, n_leaves, saved_tokens = nodes.T
        n_leaves += n_children == 0
        saved_tokens += (n_convs - 1) * words[positions]
        finalized.append(nodes)

        propagated = nodes.copy() if depth else nodes[:0]
        positions, _, _, n_children, _, _ = propagated.T
        positions -= 1
        n_children[:] = 1
    return np.concatenate([tallies, *finalized]), np.concatenate([tallies, *pending])


def _to_node_batch(
    tallies: np.ndarray, ids: pa.Array, depths: np.ndarray
) -> pa.RecordBatch:
    positions, conv_ids, *sums = tallies.T
    node_ids = ids.take(positions)
    parent_ids = ids.take(pa.array(positions - 1, mask=depths[positions] == 0))
    parent_rows = pc.index_in(parent_ids, node_ids)
    totals = dict(zip(SUM_COLUMNS, sums))
    n_local_children = np.bincount(parent_rows.drop_null(), minlength=len(node_ids))
    columns = {
        "node_id": node_ids,
        "parent_id": parent_ids,
        "is_awaited": n_local_children < totals["n_children"],
        "conv_id": conv_ids,
        "depth": depths[positions],
        "parent_conv_id": pa.array(conv_ids).take(parent_rows),
    }
    return pa.record_batch(columns | totals)


def prefix_ids(path: bytes) -> Iterator[bytes]:
    """Yield the ``digest`` of every turn prefix of ``path``, starting with the empty prefix."""
    hasher = hashlib.sha256()
    for start in range(0, len(path) + 1, DIGEST_BYTES):
        yield hasher.digest()[:DIGEST_BYTES]
        hasher.update(path[start : start + DIGEST_BYTES])
