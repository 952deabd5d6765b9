"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split, into full windows and a remainder. The pieces are
hashed evenly into pools, so each pool matches the corpus's length distribution regardless of input
order. Each pool is packed with best-fit decreasing and its sequences are assembled in the same
task, so token ids are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, pmod, xxhash64

from corate.llm.arrays import to_list_array, lengths_to_offsets, run_boundaries
from corate.llm.best_fit import best_fit_decreasing
from corate.llm.bpe import encode_texts
from corate.llm.tasks import map_groups, slice_bounds
from corate.plans.scratch import materialize

WINDOW = 4096
POOL_TOKENS = 2**22

_PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens"]
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_padding bigint, ids array<int>, "
    f"pieces array<struct<{': bigint, '.join(_PIECE_COLUMNS)}: bigint, offset: bigint>>"
)
# Approximate memory overhead per piece, measured in token ids.
_PIECE_OVERHEAD = 32
_POOLS_PER_TASK = 16


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = WINDOW,
    pad_id: int = 0,
    tokenizer_path: str | None = None,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and pack the tokens into sequences.

    Returns ``sequence_id, n_padding, ids, pieces``. A sequence is padded to ``window`` with
    ``pad_id`` unless its length is a power of two. Each piece records its ``doc_id``, its ``start``
    and ``length`` within that document's ``doc_tokens`` tokens, and its ``offset`` in the sequence.
    Every token belongs to exactly one piece.

    A null or empty text produces only ``end_id``. Duplicate rows and null ids are packed like any
    others, extra columns are ignored, and empty input returns no sequences. Pieces of equal length
    are placed in ``doc_id`` order, and the same input files produce the same sequences. A task
    holds about ``pool_tokens`` tokens at a time; each pool may end with one underfilled sequence.
    """
    if min(window, pool_tokens) < 1:
        raise ValueError("A window and a pool must hold at least one token.")
    encoded = encode_texts(
        docs.select(col("doc_id").cast("bigint"), "text"), tokenizer_path
    )
    # Materialize to freeze piece_no, so a retried task assigns pieces to the same pools.
    pieces = materialize(_split_into_pieces(encoded, end_id, window))
    (total_size,) = pieces.agg(F.sum(col("length") + _PIECE_OVERHEAD)).first()
    packer = _Packer(window, pad_id, n_pools=math.ceil((total_size or 1) / pool_tokens))
    pooled = pieces.withColumn("pool", pmod(xxhash64("piece_no"), lit(packer.n_pools)))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(min(packer.n_pools, n_partitions), packer.n_pools // _POOLS_PER_TASK)
    return map_groups(pooled, "pool", _SEQUENCE_SCHEMA, packer.pack_pools, n_tasks)


def _split_into_pieces(encoded: DataFrame, end_id: int, window: int) -> DataFrame:
    terminated = encoded.select(
        "doc_id", concat("ids", array(lit(end_id))).alias("ids")
    )
    exploded = terminated.selectExpr(
        "*", f"explode(sequence(0, size(ids) - 1, {window})) AS start"
    )
    return exploded.selectExpr(
        "monotonically_increasing_id() AS piece_no",
        "doc_id",
        "bigint(start) AS start",
        f"bigint(least(size(ids) - start, {window})) AS length",
        "bigint(size(ids)) AS doc_tokens",
        f"slice(ids, start + 1, {window}) AS ids",
    )


@dataclass(frozen=True)
class _Packer:
    window: int
    pad_id: int
    n_pools: int

    def pack_pools(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        for start, end in pairwise(run_boundaries(batch["pool"].to_numpy())):
            yield from self._pack(batch[start:end])

    def _pack(self, pool: pa.RecordBatch) -> Iterator[tuple]:
        sort_keys = [(name, "ascending") for name in ("doc_id", "start", "piece_no")]
        sorted_rows = pc.sort_indices(pool, sort_keys).to_numpy()
        lengths = pool["length"].to_numpy()[sorted_rows]
        bins, offsets = best_fit_decreasing(lengths, self.window)

        seq_lengths = np.bincount(bins, lengths).astype(np.int64)
        padded_lengths = np.where(
            np.bitwise_count(seq_lengths) == 1, seq_lengths, self.window
        )
        piece_order = np.lexsort((offsets, bins))
        bounds = lengths_to_offsets(np.bincount(bins))
        # Interleave sequence ids across pools, so no pool needs to know another's size.
        sequence_ids = (
            np.arange(len(seq_lengths)) * self.n_pools + pool["pool"][0].as_py()
        )
        for start, end in slice_bounds(padded_lengths):
            chunk = slice(start, end)
            piece_indices = piece_order[bounds[start] : bounds[end]]
            pieces = pool.take(sorted_rows[piece_indices])
            metadata = pieces.select(_PIECE_COLUMNS).append_column(
                "offset", pa.array(offsets[piece_indices])
            )
            yield (
                sequence_ids[chunk],
                padded_lengths[chunk] - seq_lengths[chunk],
                self._pad(
                    pieces["ids"].flatten().to_numpy(),
                    seq_lengths[chunk],
                    padded_lengths[chunk],
                ),
                to_list_array(
                    metadata.to_struct_array(), bounds[start : end + 1] - bounds[start]
                ),
            )

    def _pad(
        self, ids: np.ndarray, seq_lengths: np.ndarray, padded_lengths: np.ndarray
    ) -> pa.ListArray:
        pad_positions = np.repeat(np.cumsum(seq_lengths), padded_lengths - seq_lengths)
        return to_list_array(
            np.insert(ids, pad_positions, self.pad_id),
            lengths_to_offsets(padded_lengths),
        )
