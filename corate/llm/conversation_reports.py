"""Flat conversation reports that represent each list of ids or turns by its hash."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    every,
    isnotnull,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
)

from corate.llm.prefix_trie import build_prefix_trie
from corate.llm.structure_repair import repair_conversations
from corate.llm.tasks import map_batches

_BLOCK_BITS = 16
_HASHES_PER_BATCH = 8192
_EMPTY_HASH = hashlib.sha256().hexdigest()
_REPAIR_SUM_COLUMNS = ("blank", "duplicate", "truncated", "illegal", "cost")


def trie_report(
    turns: DataFrame, conv_ids: DataFrame | None = None, **options: int
) -> DataFrame:
    """Return the ``build_prefix_trie`` nodes, each with a hash of the conversation ids ending there."""
    nodes, ends = build_prefix_trie(turns, conv_ids, **options)
    hashed = nodes.join(_hash_ending_conv_ids(ends), "node_id", "left").drop(
        "node_id", "parent_id"
    )
    return hashed.fillna({"ends_sha256": _EMPTY_HASH})


def repair_report(
    turns: DataFrame, conv_ids: DataFrame | None = None, **options: int
) -> DataFrame:
    """Summarize ``repair_conversations`` per conversation, hashing the repaired ``role:text`` lines."""
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    repairs = repair_conversations(turns, conv_ids, **options)
    repairs = repairs.withColumn("lines", array_join(lines, "\n"))
    single_part = repairs.filter("n_parts = 1").withColumn(
        "repaired_sha256", sha2("lines", 256)
    )

    multi_part = repairs.filter("n_parts > 1")
    audits = sort_array(collect_list(struct("part", "audit")))["audit"]
    totals = multi_part.groupBy("conv_id").agg(
        when(every(isnotnull("gaps")), try_sum("gaps")).alias("gaps"),
        *(F.sum(name).alias(name) for name in _REPAIR_SUM_COLUMNS),
        array_join(audits, "").alias("audit"),
    )
    blocks = multi_part.filter(col("audit").rlike("[^D]")).select(
        "conv_id", "part", "lines"
    )
    hashes = _hash_in_order(blocks, b"\n", "conv_id bigint, repaired_sha256 string")
    joined = totals.join(hashes, "conv_id", "left").fillna(
        {"repaired_sha256": _EMPTY_HASH}
    )
    return single_part.select(joined.columns).union(joined)


def _hash_ending_conv_ids(ends: DataFrame) -> DataFrame:
    """Return ``node_id, ends_sha256``, the SHA-256 of each node's sorted, comma-separated ids.

    Conversations can be heavily skewed towards one node, so ids are serialized in bounded blocks.
    """
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy("node_id", shiftright("conv_id", _BLOCK_BITS)).agg(ids)
    return _hash_in_order(blocks, b",", "node_id binary, ends_sha256 string")


def _hash_in_order(blocks: DataFrame, separator: bytes, schema: str) -> DataFrame:
    """Return each key with the SHA-256 of its texts joined by ``separator``.

    Each input row has a key, a sequence number and a text of bounded size. Texts are hashed
    incrementally in sequence order, so they are never all in memory at once.
    """

    def hash_group(group: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(group)[1])
        for _, text in group:
            hasher.update(separator + text)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        hashes = (
            (key, hash_group(group)) for key, group in groupby(rows, itemgetter(0))
        )
        while output_batch := list(islice(hashes, _HASHES_PER_BATCH)):
            yield tuple(zip(*output_batch))

    partitioned = blocks.toDF("key", "number", "text").repartition("key")
    ordered = partitioned.sortWithinPartitions("key", "number").selectExpr(
        "key", "binary(text) AS text"
    )
    return map_batches(ordered, schema, hash_partition)
