"""Link 64-bit fingerprints within a Hamming distance threshold using the pigeonring principle.

The bits are arranged as a ring of m segments. If two fingerprints differ in at most d bits, there
is a start segment from which every chain of l consecutive segments has at most l * d / m differing
bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). With
m = d + 1 the start segment matches exactly, so it serves as a shuffle key. Longer chains split
oversized buckets and prune candidate pairs in a bucket before the full distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from corate.llm.tasks import map_groups
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize

BITS = 64

# A chain of l segments replicates a fingerprint into l! buckets per start, so fall back to tiling
# beyond this length.
_MAX_KEY_CHAIN_LENGTH = 4
_CELL_COLUMNS = ["bucket", "start", "fingerprint"]


@dataclass(frozen=True)
class Ring:
    """Segment layout, chain masks and distance budgets for a given maximum Hamming distance."""

    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments from ``start``, wrapping around."""
        offsets = (
            (bit * self.segments // BITS - start) % self.segments for bit in range(BITS)
        )
        return sum(1 << bit for bit, offset in enumerate(offsets) if offset < length)

    def budget(self, length: int) -> int:
        """Return the number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return the bucket key masks for a chain.

        Two fingerprints match on at least one mask if the chain and all its prefixes are within
        budget. The chain's bits outside each mask of the shorter chain are split round-robin into
        ``budget + 1`` parts, so at least one part has no differing bits.
        """
        if not length:
            return [0]
        n_parts, masks = self.budget(length) + 1, []
        for prefix_mask in self.key_masks(start, length - 1):
            remaining_mask = self.chain(start, length) & ~prefix_mask
            bits = [1 << bit for bit in range(BITS) if remaining_mask >> bit & 1]
            masks += [prefix_mask | sum(bits[part::n_parts]) for part in range(n_parts)]
        return masks


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges ``id_a, id_b`` between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``. Each bucket
    emits a spanning forest of its matching pairs, so it outputs fewer edges than it has rows.
    """
    ring = Ring(max_distance)
    cells = reduce(
        DataFrame.union, build_bounded_buckets(fingerprints, ring, bucket_rows)
    )
    return map_groups(
        cells, "bucket", "id_a bigint, id_b bigint", partial(_spanning_forest, ring)
    )


def build_bounded_buckets(
    fingerprints: DataFrame, ring: Ring, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield ``bucket, start, fingerprint`` DataFrames in which every matching pair shares a bucket.

    A bucket larger than ``bucket_rows`` is split using the next longer chain. Buckets that remain
    oversized, such as large near-duplicate clusters, are tiled: their rows are hashed into slices,
    and each pair of slices forms a bucket.
    """
    starts = explode(sequence(lit(0), lit(ring.segments - 1)))
    cells = fingerprints.select("fingerprint", starts.alias("start"))
    cells = cells.withColumn("mask_no", col("start"))
    for length in range(1, min(ring.segments, _MAX_KEY_CHAIN_LENGTH) + 1):
        cells = _bucket_by_chain(cells, ring, length)
        oversized = materialize(
            cells.groupBy("bucket").count().filter(col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            yield cells.select(_CELL_COLUMNS)
            return
        cells = materialize(
            lookup_join(cells, oversized, "bucket", "fingerprint", "left")
        )
        yield cells.filter(col("count").isNull()).select(_CELL_COLUMNS)
        cells = cells.filter(col("count").isNotNull())

    n_slices = ceil(2 * col("count") / bucket_rows)
    own_slice = pmod(xxhash64("fingerprint"), n_slices)
    other_slice = col("other")
    tiles = cells.withColumn("other", explode(sequence(lit(0), n_slices - 1)))
    tile_id = xxhash64(
        "bucket", least(own_slice, other_slice), greatest(own_slice, other_slice)
    )
    yield tiles.filter(own_slice != other_slice).withColumn("bucket", tile_id).select(
        _CELL_COLUMNS
    )


def is_viable(
    diff_bits: np.ndarray, starts: np.ndarray, ring: Ring, chain_masks: np.ndarray
):
    """Return the indices of candidates for which every chain from their start is within budget.

    ``chain_masks`` is the lookup table returned by ``build_chain_masks``.
    """
    viable = np.arange(len(diff_bits))
    for length in range(1, ring.segments):
        chain_distances = np.bitwise_count(
            diff_bits[viable] & chain_masks[length, starts[viable]]
        )
        viable = viable[chain_distances <= ring.budget(length)]
    return viable


def build_chain_masks(ring: Ring) -> np.ndarray:
    """Return a lookup table of chain bitmasks, indexed by ``[length, start]``."""
    indices = range(ring.segments)
    return np.array(
        [[ring.chain(start, n) for start in indices] for n in indices], np.uint64
    )


def _bucket_by_chain(cells: DataFrame, ring: Ring, length: int) -> DataFrame:
    masks = [
        mask for start in range(ring.segments) for mask in ring.key_masks(start, length)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    n_parts = ring.budget(length) + 1
    child_masks_expr = f"explode(sequence(mask_no * {n_parts}, (mask_no + 1) * {n_parts} - 1)) AS mask_no"
    bucket = expr(
        f"xxhash64({length}, mask_no, fingerprint & array({mask_literals})[mask_no])"
    )
    return cells.selectExpr("fingerprint", "start", child_masks_expr).withColumn(
        "bucket", bucket
    )


def _spanning_forest(
    ring: Ring, cells: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buckets, starts, fingerprints = (cells[name].to_numpy() for name in _CELL_COLUMNS)
    unsigned = fingerprints.view(np.uint64)
    chain_masks = build_chain_masks(ring)
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    rows = np.arange(len(buckets))
    remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - 1 - rows
    for offset in range(1, remaining_in_bucket.max() + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        diff_bits = unsigned[rows] ^ unsigned[rows + offset]
        candidates = is_viable(diff_bits, starts[rows], ring, chain_masks)
        matches = rows[
            candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    is_non_root = roots != np.arange(len(roots))
    yield distinct[roots[is_non_root]], distinct[is_non_root]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each node pair's components; ``roots`` maps a node to its component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
