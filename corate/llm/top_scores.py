"""Exact top-k inner product search using distributed histogram selection.

Candidates are materialized once and never shuffled; queries are broadcast in batches of bounded
size. Each pass scores a batch against all candidates, tile by tile, and builds a histogram per
query over the range known to contain its k-th score. The bin containing that score becomes the
range for the next pass. Once each bin is a single value, a final pass keeps the scores at or above
that threshold. The histogram passes never store or sort scores, and each task emits at most k rows
per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    transform,
    when,
)

from corate.llm.arrays import from_list_array, positions_in_rows
from corate.llm.tasks import map_batches
from corate.plans.parallel import materialize_all
from corate.plans.ranking import top_k, with_position
from corate.plans.scratch import new_scratch_path, stores_result

BATCH_BYTES = 2**25

_BIN_BITS = 10
_NUM_BINS = 2**_BIN_BITS
_QUERIES_PER_TILE = 256
_INT64_INFO = np.iinfo(np.int64)
# Doubles represent integers below 2^53 exactly; halving that allows for rounding error in a bound.
_MAX_EXACT_DOUBLE = 2.0**52
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


class _QueryBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    block_rows: int


class _ScoreRanges(NamedTuple):
    """Per-query search state: find the ``wanted``-th highest score in ``[low, low + 2**bits)``."""

    low: np.ndarray
    bits: np.ndarray
    wanted: np.ndarray


@stores_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    block_rows: int = 4096,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to ``floor(scale * x)``, and shorter vectors are zero-padded. Scores are clamped to
    the int64 range, and ties go to the lower id. A query is never matched with its own id. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Neither input is
    deduplicated, and the result is empty if either input is empty.

    ``batch_bytes`` limits the size of a query batch including its histograms, and ``block_rows``
    limits the number of candidates per tile. Neither affects the result.
    """
    spark = queries.sparkSession
    output_path = new_scratch_path(queries.sparkSession)
    queries, candidates = materialize_all(
        _quantise_vectors(queries, scale), _quantise_vectors(candidates, scale)
    )
    (max_norm,) = candidates.agg(F.max("length")).first()
    n_queries, max_dim = queries.agg(count("*"), F.max(size("vector"))).first()
    if max_norm is None or not n_queries:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    # Shuffle volume grows with the task count, so base that on cluster size rather than data size.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coalesced = candidates.coalesce(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    indexed_queries = with_position(queries, ["row_no"])
    batch_size = max(1, batch_bytes // 8 // (max_dim + _NUM_BINS))
    for start in range(0, n_queries, batch_size):
        query_table = indexed_queries.filter(
            col("position").between(start, start + batch_size - 1)
        ).toArrow()
        ids = query_table["vec_id"].to_numpy()
        vectors = _to_matrix(query_table["vector"].combine_chunks())
        batch = spark.sparkContext.broadcast(_QueryBatch(ids, vectors, block_rows))
        ranges = _init_score_ranges(query_table["length"].to_numpy(), max_norm, k)
        while ranges.bits.any():
            ranges = _narrow_score_ranges(coalesced, batch, ranges)
        _rank_top_scores(coalesced, batch, ranges.low, k).write.parquet(
            output_path, mode="append"
        )
        batch.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _quantise_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """Return ``row_no, vec_id, vector, length``. Components stay doubles to avoid overflow."""

    def safe_floor(x: Column) -> Column:
        return when(F.abs(x) < _MAX_EXACT_DOUBLE, floor(x).cast("double")).otherwise(x)

    vector = transform("embedding", lambda x: safe_floor(scale * x.cast("double")))
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda x: F.abs(x) < math.inf
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    rows = rows.select(col("vec_id").cast("bigint"), vector.alias("vector")).filter(
        is_valid
    )
    return rows.withColumns({"length": norm, "row_no": monotonically_increasing_id()})


def _init_score_ranges(lengths: np.ndarray, longest: float, k: int) -> _ScoreRanges:
    """Return a range covering all scores of each query, using the Cauchy-Schwarz inequality."""
    with np.errstate(all="ignore"):
        bound = np.fmin(lengths * longest * (1 + 1e-9) + 2, 2.0**63)
    bits = np.ceil(np.log2(bound)).astype(np.int64) + 1
    return _ScoreRanges(-1 << bits - 1, bits, np.full(len(bits), k))


def _narrow_score_ranges(
    candidates: DataFrame, batch: Broadcast, ranges: _ScoreRanges
) -> _ScoreRanges:
    """Narrow each range to the bin of the target score, or of the lowest if there are too few."""
    schema = "query int, wanted bigint, bin int, n bigint"
    histograms = map_batches(
        candidates, schema, partial(_compute_top_bins, batch, ranges)
    )
    window = Window.partitionBy("query").orderBy(desc("bin"))
    target_bins = (
        histograms.groupBy("query", "wanted", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(window) - col("n"))
        .filter(col("above") < col("wanted"))
        .groupBy("query")
        .agg(F.min("bin"), F.max("above"))
    )
    bins, n_above = np.zeros((2, len(ranges.low)), np.int64)
    for query, *values in target_bins.collect():
        bins[query], n_above[query] = values
    next_bits = np.maximum(ranges.bits - _BIN_BITS, 0)
    return _ScoreRanges(
        (ranges.low >> next_bits) + bins << next_bits,
        next_bits,
        ranges.wanted - n_above,
    )


def _rank_top_scores(
    candidates: DataFrame, batch: Broadcast, threshold: np.ndarray, k: int
) -> DataFrame:
    """Rank the candidates that score at or above each query's k-th score."""
    schema = "query int, query_id bigint, vec_id bigint, score bigint"
    top_scores = map_batches(
        candidates, schema, partial(_select_top_scores, batch, threshold, k)
    )
    ranked = top_k(top_scores, ["query"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _compute_top_bins(
    batch: Broadcast, ranges: _ScoreRanges, rows: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield a task's histograms, pruning bins with at least ``wanted`` local scores above them."""
    shift = np.maximum(ranges.bits - _BIN_BITS, 0)[:, None]
    first_bin = ranges.low[:, None] >> shift
    n_bins = 1 << ranges.bits[:, None] - shift
    counts = np.zeros((len(shift), _NUM_BINS), np.int64)
    for query_slice, _, scores, valid_mask in _score_tiles(batch.value, rows):
        scores >>= shift[query_slice]
        scores -= first_bin[query_slice]
        in_range = valid_mask & (
            scores.view(np.uint64) < n_bins[query_slice].view(np.uint64)
        )
        scores += np.arange(len(scores))[:, None] * _NUM_BINS
        counts[query_slice] += np.bincount(
            scores[in_range], minlength=counts[query_slice].size
        ).reshape(-1, _NUM_BINS)
    reverse_cumsum = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    queries, bins = np.nonzero(
        (counts > 0) & (reverse_cumsum - counts < ranges.wanted[:, None])
    )
    yield queries, ranges.wanted[queries], bins, counts[queries, bins]


def _select_top_scores(
    batch: Broadcast, threshold: np.ndarray, k: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield a task's top ``k`` scores per query at or above ``threshold``; lower ids win ties."""
    top_by_slice: dict[int, np.ndarray] = {}
    for query_slice, ids, scores, valid_mask in _score_tiles(batch.value, rows):
        row_idx, col_idx = np.nonzero(
            valid_mask & (scores >= threshold[query_slice, None])
        )
        matches = np.stack(
            [query_slice.start + row_idx, ids[col_idx], scores[row_idx, col_idx]]
        )
        matches = np.hstack(
            [top_by_slice.get(query_slice.start, matches[:, :0]), matches]
        )
        matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
        top_by_slice[query_slice.start] = matches[
            :, positions_in_rows(np.bincount(matches[0] - query_slice.start)) < k
        ]
    for queries, ids, scores in top_by_slice.values():
        yield queries, batch.value.ids[queries], ids, scores


def _score_tiles(batch: _QueryBatch, rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each tile's query slice, candidate ids, scores and a mask excluding self-matches."""
    block_size = batch.block_rows
    for block in (
        records[i : i + block_size]
        for records in rows
        for i in range(0, len(records), block_size)
    ):
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["vector"])
        for start in range(0, len(batch.ids), _QUERIES_PER_TILE):
            query_slice = slice(start, start + _QUERIES_PER_TILE)
            scores = _exact_inner_products(batch.vectors[query_slice], vectors)
            yield query_slice, ids, scores, batch.ids[query_slice, None] != ids


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer inner products, falling back to Python ints where doubles may be inexact."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    with np.errstate(all="ignore"):
        scores = (left @ right.T).astype(np.int64)
        norms = [np.linalg.norm(matrix, axis=1) for matrix in (left, right)]
        if norms[0].max() * norms[1].max() < _MAX_EXACT_DOUBLE:
            return scores
        inexact_indices = np.argwhere(np.outer(*norms) >= _MAX_EXACT_DOUBLE)
    for row, column in inexact_indices:
        exact = sum(int(x) * int(y) for x, y in zip(left[row], right[column]))
        scores[row, column] = min(max(exact, _INT64_INFO.min), _INT64_INFO.max)
    return scores


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
