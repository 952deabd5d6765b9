"""Ratings partitioned into bounded blocks, by user and by movie, for fitting factor models.

Each block is packed into a single row once and is not reshuffled. A step sends it only the vectors
its ratings reference, so at most one vector is shuffled per rating, and each id's once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, lit, nvl, pmod, when, xxhash64

from corate.functions.kernels import (
    PACKED_ARRAY_DTYPES,
    unpack_factor_payloads,
    pack_block,
    pack_parcels,
)
from corate.operators.cleaning import PAIR_KEY
from corate.operators.profiles import KINDS, compute_degrees, select_kind
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize
from corate.plans.tiling import get_tile_rows

OTHER_KIND = dict(zip(KINDS, reversed(KINDS)))

# Block size in tiles, counting one cell per vector component per rating: 16 MB.
# A worker holds several copies of the vectors: incoming messages, a matrix and outgoing messages.
_TILES_PER_BLOCK = 8
# A slice adds to a block's even share of the ratings, so keep it small relative to that share.
_SLICES_PER_TILE = 4

MESSAGE_SCHEMA = "block int, ids binary, vectors binary, is_share boolean"

_PACKED_BLOCK_SCHEMA = (
    "block int, n_ratings bigint, other_ids array<bigint>, "
    + ", ".join(f"{name} binary" for name in PACKED_ARRAY_DTYPES)
)


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings partitioned into blocks; ``packed`` has one ``pack_block`` row per block.

    All ratings of an id are in the same block, except for hot keys, which are salted into slices.
    """

    packed: DataFrame
    n_tasks: int
    n_blocks: int
    has_slices: bool

    def meet(
        self,
        vectors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the packed blocks with ``vectors`` on ``block`` and apply ``func`` to each group."""
        # A multi-step plan references the blocks repeatedly, so re-alias the columns for each use.
        grouped_blocks = self.packed.toDF(*self.packed.columns).groupBy("block")
        grouped_vectors = vectors.repartitionById(self.n_tasks, "block").groupBy(
            "block"
        )
        return grouped_blocks.cogroup(grouped_vectors).applyInArrow(func, schema)

    def needed_ids(self) -> DataFrame:
        """Return ``id, readers``: each id of the other kind, once per block that references it."""
        return self.packed.selectExpr(
            "explode(other_ids) AS id", "array(block) AS readers"
        )

    def apply(
        self,
        vectors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the ``id, features`` rows that list it in ``readers``."""
        return self.receive(pack_vector_messages(vectors), func, schema)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, but for vectors that are already packed into messages."""

        def unpack_and_apply(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return (
                func(block, unpack_factor_payloads(block_messages))
                if block.num_rows
                else pa.table({})
            )

        return self.meet(messages, unpack_and_apply, schema)


def pack_vector_messages(vectors: DataFrame) -> DataFrame:
    """Batch vectors into messages for their ``readers``, as per-row overhead dominates shuffle cost."""
    return vectors.select("id", "readers", "features").mapInArrow(
        pack_parcels, MESSAGE_SCHEMA
    )


def estimate_num_blocks(spark: SparkSession, n_ratings: float, rank: int) -> int:
    """Estimate the number of blocks needed for ``n_ratings`` with vectors of length ``rank``."""
    return math.ceil(n_ratings * rank / (_TILES_PER_BLOCK * get_tile_rows(spark) ** 2))


@contextmanager
def rating_blocks(train: DataFrame, rank: int) -> Iterator[dict[str, RatingBlocks]]:
    """Yield the blocks of each kind, sized for vectors of length ``rank``. Rows with nulls are dropped.

    Blocks are cached until the context exits; partitions lost with an executor are recomputed.
    """
    spark, ratings = train.sparkSession, train.select(*PAIR_KEY, "rating").dropna()
    slice_rows = math.ceil(get_tile_rows(spark) ** 2 / _SLICES_PER_TILE)
    degrees = materialize(
        compute_degrees(ratings).withColumn("slices", ceil(col("n") / slice_rows))
    )
    is_hot_key = col("slices") > 1
    totals = degrees.agg(F.sum("n"), collect_set(when(is_hot_key, col("kind"))))
    total_degree, sliced_kinds = totals.first()

    min_blocks = estimate_num_blocks(spark, (total_degree or 1) / len(KINDS), rank)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, min(min_blocks, shuffle_partitions)
    )
    n_blocks = n_tasks * math.ceil(min_blocks / n_tasks)

    for kind, other in OTHER_KIND.items():
        by, slices = f"{kind}_id", lit(1)
        if kind in sliced_kinds:
            hot_keys = materialize(
                select_kind(degrees.filter(is_hot_key), kind, slices="slices")
            )
            ratings, slices = lookup_join(
                ratings, hot_keys, by, f"{other}_id", "left"
            ), nvl("slices", slices)
        salted_hash = pmod(xxhash64(by), lit(n_blocks)) + pmod(
            xxhash64(f"{other}_id"), slices
        )
        block_cols = {
            f"{kind}_block": (salted_hash % n_blocks).cast("int"),
            f"{kind}_sliced": slices > 1,
        }
        ratings = ratings.withColumns(block_cols).drop("slices")

    blocks_by_kind = {
        kind: RatingBlocks(
            _partition_blocks(ratings, kind, n_tasks).persist(),
            n_tasks,
            n_blocks,
            kind in sliced_kinds,
        )
        for kind in KINDS
    }
    try:
        yield blocks_by_kind
    finally:
        for blocks in blocks_by_kind.values():
            blocks.packed.unpersist()


def _partition_blocks(
    assigned_ratings: DataFrame, kind: str, n_tasks: int
) -> DataFrame:
    other = OTHER_KIND[kind]
    ratings = assigned_ratings.selectExpr(
        f"{kind}_block AS block",
        f"bigint({kind}_id) AS id",
        f"{kind}_sliced AS is_sliced",
        f"bigint({other}_id) AS other_id",
        f"{other}_block AS other_block",
        "double(rating) AS rating",
    )
    grouped = ratings.repartitionById(n_tasks, "block").groupBy("block")
    packed = grouped.applyInArrow(lambda block: pack_block(block), _PACKED_BLOCK_SCHEMA)
    return packed.repartitionById(n_tasks, "block").sortWithinPartitions("block")
