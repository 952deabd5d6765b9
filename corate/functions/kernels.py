"""NumPy kernels for dense linear algebra that is inefficient as column expressions.

Each kernel processes one Arrow batch or one bounded tile. This module is pickled by value and
shipped with each task, so the executors do not need this package installed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import compress, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tolerance for dot product rounding error when pruning candidates.
SCORE_TOLERANCE = 1e-12
# Number of normal equation entries held in memory at once, regardless of rank.
EQUATION_CELLS = 2**22
# Number of rows for which bootstrap weights are drawn at once.
_RESAMPLE_CHUNK_ROWS = 256

# A double's last byte holds its sign and high exponent bits; only that byte compresses well.
_DOUBLE_PARTS_DTYPE = np.dtype([("digits", "V7"), ("scale", "u1")])
# Size in bytes of the element count that prefixes a payload's ids and its values.
_COUNT_BYTES = 4

# Names and dtypes of the arrays in a packed ratings block, which are serialized as bytes.
PACKED_ARRAY_DTYPES = {
    "ids": "<i8",
    "counts": "<i8",
    "sliced": "?",
    "sources": "<i4",
    "stars": "<f8",
    "readers": "<i4",
    "reader_offsets": "<i4",
}


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def solve_symmetric(upper_triangles: pa.Array, right_sides: pa.Array) -> pa.Array:
    """Solve one small symmetric linear system per row."""
    return _to_list_array(
        _solve_systems(as_matrix(upper_triangles), as_matrix(right_sides))
    )


def pack_block(ratings: pa.Table) -> pa.Table:
    """Pack a block's ratings into one row, precomputing the indices that every iteration uses.

    Ratings are sorted by id so that sums do not depend on the block partitioning. ``sources`` holds
    each rating's index in ``other_ids``, and ``readers`` each id's distinct ``other_block`` values.
    """
    ratings = ratings.sort_by([("id", "ascending"), ("other_id", "ascending")])
    ids, starts, counts = np.unique(
        ratings["id"].to_numpy(), return_index=True, return_counts=True
    )
    is_sliced = ratings["is_sliced"].to_numpy()[starts]
    rating_values = ratings["rating"].to_numpy()
    other_ids, other_indices = np.unique(
        ratings["other_id"].to_numpy(), return_inverse=True
    )
    id_indices = np.repeat(np.arange(len(ids)), counts)
    routes = np.sort(id_indices << 32 | ratings["other_block"].to_numpy())
    routes = routes[np.diff(routes, prepend=-1) > 0]
    offsets = np.searchsorted(routes >> 32, np.arange(len(ids) + 1))

    arrays = zip(
        PACKED_ARRAY_DTYPES.items(),
        (ids, counts, is_sliced, other_indices, rating_values, routes, offsets),
    )
    packed = {name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays}
    header = {
        "block": ratings["block"][:1],
        "n_ratings": [len(rating_values)],
        "other_ids": [other_ids],
    }
    return pa.table(header | packed)


def fit_block(block: pa.Table, fixed: pa.Table, reg: float) -> pa.Table:
    """Solve the factors of each ``id`` in a packed block, given the other side's ``fixed`` factors.

    Each id is returned with its ``readers`` and either its ``features`` or, if it is sliced across
    blocks, its partial normal equations.
    """
    ids, counts, is_sliced, other_indices, ratings, readers, offsets = _unpack_block(
        block
    )
    fixed_rows = _lookup_fixed_rows(block, fixed)
    fixed_factors = as_matrix(fixed["features"])
    starts = np.cumsum(counts) - counts

    # Limiting the number of ratings per chunk also limits the number of ids.
    chunk_results = []
    chunk_size = max(1, EQUATION_CELLS // fixed_factors.shape[1] ** 2)
    _, chunk_starts = np.unique(starts // chunk_size, return_index=True)
    for chunk in starmap(slice, pairwise([*chunk_starts, len(ids)])):
        rows = slice(starts[chunk.start], starts[chunk.start] + counts[chunk].sum())
        vectors = fixed_factors.take(fixed_rows[other_indices[rows]], axis=0).T.copy()
        is_partial = is_sliced[chunk]
        lhs, rhs = _build_normal_equations(vectors, ratings[rows], counts[chunk], reg)
        chunk_results.append(
            (
                _solve_systems(lhs[~is_partial], rhs[~is_partial]),
                lhs[is_partial],
                rhs[is_partial],
            )
        )
    features, upper_triangles, right_sides = map(np.concatenate, zip(*chunk_results))
    return pa.table(
        {
            "id": ids,
            "n_ratings": counts,
            "readers": pa.ListArray.from_arrays(offsets, readers),
            "features": _to_list_array(features, ~is_sliced),
            "upper_triangle": _to_list_array(upper_triangles, is_sliced),
            "right_side": _to_list_array(right_sides, is_sliced),
        }
    )


def relay_block(
    block: pa.Table, fixed: pa.Table, reg: float, n_blocks: int
) -> pa.Table:
    """Run ``fit_block`` and pack the factors into payloads for the blocks that read them next.

    The partial equations of sliced ids are replicated to every block, which sums them locally.
    """
    fitted = fit_block(block, fixed, reg)
    sliced_rows = fitted.filter(fitted["features"].is_null())
    payloads = list(
        pack_parcels(fitted.filter(fitted["features"].is_valid()).to_batches())
    )
    if len(sliced_rows):
        partial_equations = np.hstack(
            [as_matrix(sliced_rows[name]) for name in ("upper_triangle", "right_side")]
        )
        encoded = _encode_payload(sliced_rows["id"].to_numpy(), partial_equations)
        replicated = {
            name: [value] * n_blocks
            for name, value in (encoded | {"is_share": True}).items()
        }
        payloads.append(
            pa.record_batch(
                {"block": np.arange(n_blocks, dtype=np.int32), **replicated}
            )
        )
    return pa.Table.from_batches(payloads)


def squared_errors(block: pa.Table, fixed: pa.Table, fitted: pa.Table) -> pa.Array:
    """Return each id's sum of squared errors for the output of ``fit_block``, or null if sliced."""
    _, counts, is_sliced, other_indices, ratings, _, _ = _unpack_block(block)
    rows = _lookup_fixed_rows(block, fixed)[other_indices]
    fixed_factors = as_matrix(fixed["features"])
    factors = np.zeros((len(counts), fixed_factors.shape[1]))
    factors[~is_sliced] = (
        fitted["features"]
        .chunk(0)
        .flatten()
        .to_numpy()
        .reshape(-1, fixed_factors.shape[1])
    )
    predictions = sum(
        np.repeat(a, counts) * b[rows] for a, b in zip(factors.T, fixed_factors.T)
    )
    totals = np.add.reduceat((predictions - ratings) ** 2, np.cumsum(counts) - counts)
    return pa.array(totals, mask=is_sliced)


def sum_residuals(block: pa.Table, fixed: pa.Table, mean: float) -> pa.Table:
    """Return the residual sum ``total`` and rating count ``n`` for each ``id`` in a packed block.

    A residual is the rating minus ``mean`` and the other id's bias, its only ``fixed`` feature.
    """
    ids, counts, is_sliced, other_indices, ratings, readers, offsets = _unpack_block(
        block
    )
    residuals = (
        ratings
        - mean
        - as_matrix(fixed["features"])[_lookup_fixed_rows(block, fixed), 0][
            other_indices
        ]
    )
    return pa.table(
        {
            "id": ids,
            "is_sliced": is_sliced,
            "readers": pa.ListArray.from_arrays(offsets, readers),
            "n": counts,
            "total": np.add.reduceat(residuals, np.cumsum(counts) - counts),
        }
    )


def pack_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of ``id, readers, features`` into one payload per destination block."""
    for batch in filter(len, batches):
        readers = batch["readers"].flatten().to_numpy()
        order = np.argsort(readers, kind="stable")
        rows = np.repeat(
            np.arange(len(batch)), batch["readers"].value_lengths().to_numpy()
        )[order]
        blocks, starts = np.unique(readers[order], return_index=True)
        ids, vectors = batch["id"].to_numpy(), as_matrix(batch["features"])
        rows_by_block = np.split(rows, starts[1:])
        payloads = [
            _encode_payload(ids[indices], vectors.take(indices, axis=0))
            for indices in rows_by_block
        ]
        packed = {
            name: [payload[name] for payload in payloads] for name in ("ids", "vectors")
        }
        yield pa.record_batch(
            {"block": blocks, **packed, "is_share": [False] * len(blocks)}
        )


def unpack_factor_payloads(payloads: pa.Table) -> pa.Table:
    """Decode payloads from ``pack_parcels`` or ``relay_block`` into ``id, features`` rows."""
    is_partial = payloads["is_share"].to_numpy()
    decoded = [] if is_partial.all() else [_read_payloads(payloads, ~is_partial)]
    if is_partial.any():
        decoded.append(_solve_partial_equations(*_read_payloads(payloads, is_partial)))
    ids, vectors = map(np.concatenate, zip(*decoded))
    return pa.table({"id": ids, "features": _to_list_array(vectors)})


def bootstrap_sums(table: pa.Table, resamples: int, seed: int) -> pa.Table:
    """Return the total of ``sums`` for each resample, giving every row a Poisson(1) weight.

    Weights depend only on the seed, ``block`` and id order, so task retries are deterministic.
    """
    rng = np.random.default_rng([seed, table["block"][0].as_py()])
    sums = as_matrix(table.sort_by("id")["sums"])
    chunks = np.split(
        sums, range(_RESAMPLE_CHUNK_ROWS, len(sums), _RESAMPLE_CHUNK_ROWS)
    )
    totals = sum(rng.poisson(1, (resamples, len(chunk))) @ chunk for chunk in chunks)
    return pa.table({"resample": np.arange(resamples), "sums": _to_list_array(totals)})


def top_k_in_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
    """Return each query's top ``wanted`` targets by dot product, with scores at least ``floor``."""
    if not queries.num_rows or not targets.num_rows:
        return _build_score_table(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        )
    query_vectors = as_matrix(queries["vector"])
    target_vectors = as_matrix(targets["target_vector"])
    limits = np.minimum(queries["wanted"].to_numpy(), len(target_vectors))
    scores = query_vectors @ target_vectors.T
    cutoff = np.sort(scores, axis=1)[np.arange(len(query_vectors)), -limits]
    cutoff = np.maximum(cutoff, queries["floor"].to_numpy())
    query_rows, target_rows = np.nonzero(
        scores >= (cutoff - SCORE_TOLERANCE * (1 + np.abs(cutoff)))[:, None]
    )

    # A matrix product may round identical vectors differently; recompute to keep ties exact.
    pair_scores = (query_vectors[query_rows] * target_vectors[target_rows]).sum(axis=1)
    target_ids = targets["target_id"].to_numpy()[target_rows]
    order = np.lexsort((target_ids, -pair_scores, query_rows))
    top_rows = order[
        np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
        < limits[query_rows]
    ]
    return _build_score_table(
        queries["id"].to_numpy()[query_rows[top_rows]],
        target_ids[top_rows],
        pair_scores[top_rows],
    )


def build_kd_splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the axis and median value of each split in a k-d tree of the given ``depth``.

    Node 1 is the root. Node ``n`` has children ``2n`` (at or below the split) and ``2n + 1``
    (above it).
    """
    axes = np.zeros(2**depth, np.int64)
    split_values = np.zeros(2**depth)
    points_by_node = {1: sample}
    for node in range(1, 2**depth):
        points = points_by_node.pop(node)
        if len(points):
            axes[node] = points.var(axis=0).argmax()
            split_values[node] = np.median(points[:, axes[node]])
        is_above = points[:, axes[node]] > split_values[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[~is_above],
            points[is_above],
        )
    return axes, split_values


def find_nearby_cells(
    axes: np.ndarray, split_values: np.ndarray, vectors: pa.Array, radii: pa.Array
) -> pa.Array:
    """Return each point's ``build_kd_splits`` cell, followed by other cells within its radius."""
    points = as_matrix(vectors)
    sq_radii = radii.to_numpy() ** 2
    row = np.arange(len(points))
    cell = np.ones(len(points), np.int64)
    sq_distances = np.zeros_like(points)
    for _ in range(len(axes).bit_length() - 1):
        offset = points[row, axes[cell]] - split_values[cell]
        sibling_sq_distances = sq_distances.copy()
        sibling_sq_distances[np.arange(len(row)), axes[cell]] = offset**2
        crosses_split = sibling_sq_distances.sum(axis=1) < sq_radii[row]
        cell = 2 * cell + (offset > 0)
        row = np.concatenate([row, row[crosses_split]])
        cell = np.concatenate([cell, cell[crosses_split] ^ 1])
        sq_distances = np.concatenate(
            [sq_distances, sibling_sq_distances[crosses_split]]
        )
    order = np.argsort(row, kind="stable")
    starts = np.searchsorted(row[order], np.arange(len(points) + 1))
    return pa.ListArray.from_arrays(starts, cell[order])


def _unpack_block(block: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(block[name][0].as_buffer(), dtype)
        for name, dtype in PACKED_ARRAY_DTYPES.items()
    ]


def _encode_payload(ids: np.ndarray, values: np.ndarray) -> dict[str, bytes]:
    """Losslessly compress the ids and their rows of values."""
    id_deltas = (
        np.diff(ids, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.copy()
    )
    doubles = np.ascontiguousarray(values, "<f8").view(_DOUBLE_PARTS_DTYPE).ravel()
    high_bytes = pa.compress(doubles["scale"].copy(), "zstd", asbytes=True)
    return {
        "ids": len(ids).to_bytes(_COUNT_BYTES, "little")
        + pa.compress(id_deltas, "zstd", asbytes=True),
        "vectors": b"".join(
            [
                len(doubles).to_bytes(_COUNT_BYTES, "little"),
                doubles["digits"].copy(),
                high_bytes,
            ]
        ),
    }


def _decode_payload(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_ids, n_values = (
        int.from_bytes(buffer[:_COUNT_BYTES], "little") for buffer in (ids, vectors)
    )
    id_deltas = np.frombuffer(
        pa.decompress(ids[_COUNT_BYTES:], 8 * n_ids, "zstd"), np.uint8
    )
    low_bytes = np.frombuffer(
        vectors, _DOUBLE_PARTS_DTYPE["digits"], n_values, _COUNT_BYTES
    )
    high_bytes = pa.decompress(
        vectors[_COUNT_BYTES + low_bytes.nbytes :], n_values, "zstd"
    )
    doubles = np.empty(n_values, _DOUBLE_PARTS_DTYPE)
    doubles["digits"], doubles["scale"] = low_bytes, np.frombuffer(high_bytes, np.uint8)
    return np.cumsum(id_deltas.reshape(8, -1).T.copy().view("<i8")), doubles.view("<f8")


def _read_payloads(
    payloads: pa.Table, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the payloads selected by ``mask`` into ids and a matrix with one row per id."""
    selected = compress(zip(payloads["ids"], payloads["vectors"]), mask)
    decoded = (
        _decode_payload(ids.as_py(), vectors.as_py()) for ids, vectors in selected
    )
    ids, values = map(np.concatenate, zip(*decoded))
    return ids, values.reshape(len(ids), -1)


def _solve_partial_equations(
    ids: np.ndarray, partial_equations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum and solve the equations per id. Sorting gives every block the same summation order."""
    order = np.lexsort((*partial_equations.T, ids))
    ids, starts = np.unique(ids[order], return_index=True)
    sums = np.add.reduceat(partial_equations[order], starts)
    # An upper triangle plus a right-hand side has rank * (rank + 3) / 2 entries.
    rank = (math.isqrt(8 * sums.shape[1] + 9) - 3) // 2
    return ids, _solve_systems(sums[:, :-rank], sums[:, -rank:])


def _lookup_fixed_rows(block: pa.Table, fixed: pa.Table) -> np.ndarray:
    """Return the row index in ``fixed`` for each of the block's ``other_ids``."""
    fixed_ids = fixed["id"].to_numpy()
    order = np.argsort(fixed_ids)
    return order[
        np.searchsorted(fixed_ids[order], block["other_ids"][0].values.to_numpy())
    ]


def _build_normal_equations(
    components: np.ndarray, stars: np.ndarray, counts: np.ndarray, reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build the upper triangle and right-hand side for each run of ``counts`` ratings."""
    starts = np.cumsum(counts) - counts
    lhs = [
        np.add.reduceat(components[i:] * row, starts, 1)
        for i, row in enumerate(components)
    ]
    for triangle_row in lhs:
        triangle_row[0] += reg * counts
    return np.concatenate(lhs).T, np.add.reduceat(components * stars, starts, 1).T


def _solve_systems(upper_triangles: np.ndarray, right_sides: np.ndarray) -> np.ndarray:
    n_systems, size = right_sides.shape
    rows, columns = np.triu_indices(size)
    systems = np.empty((n_systems, size, size))
    systems[:, rows, columns] = systems[:, columns, rows] = upper_triangles
    return np.linalg.solve(systems, right_sides[..., None])[..., 0]


def _to_list_array(matrix: np.ndarray, is_valid: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to a list array, inserting nulls where ``is_valid`` is false."""
    is_valid = np.ones(len(matrix), bool) if is_valid is None else is_valid
    offsets = np.append(0, np.cumsum(is_valid)) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))


def _build_score_table(
    ids: np.ndarray, target_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"id": ids, "target_id": target_ids, "score": scores})
