"""Read and write a corpus as compressed token ids, ordered by ``doc_id``.

A token folder contains two Parquet tables, so it works on any file system Spark can write to.
``blocks`` has one file per shard (a ``doc_id`` range). Each row holds consecutive whole documents:
``shard``, ``offset`` (token offset within the shard), ``doc_ids``, ``lengths`` and ``payload`` (a
``range_coder`` block). ``shards`` holds each shard's ``shard_start``, its global token offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, xxhash64

from corate.llm.arrays import as_bytes, to_list_array, lengths_to_offsets
from corate.llm.columns import utf8_bytes
from corate.llm.range_coder import checksum, decode_block, encode_block
from corate.llm.tasks import map_batches, get_value_lengths, slice_bounds
from corate.llm.tokenizer import Codec, broadcast_codec
from corate.plans.lookup import lookup_join
from corate.sources.filesystem import overwrite_output

TOKENS_PER_BLOCK = 2**22

_BLOCK_SCHEMA = "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"
_SHARD_SCHEMA = "shard int, shard_start bigint"
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
# Payloads are large and already compressed. Small row groups let readers split a shard's file.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Write each full ``text`` as token ids followed by ``end_id``, overwriting existing output.

    Null text is written as just ``end_id``. Rows are ordered by ``doc_id`` (nulls last), then by
    text hash, and duplicate rows are all written. A block ends with the document that brings it to
    at least ``block_ids`` tokens. Empty input produces a folder that reads back as empty.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard, offset = TaskContext.get().partitionId(), 0
        for doc_ids, lengths, token_ids in _pack_blocks(
            _tokenize(batches, get_codec(), end_id), block_ids
        ):
            payload = encode_block(token_ids, max(get_codec().n_ids, end_id + 1))
            yield [shard], [offset], [doc_ids], [lengths], [payload]
            offset += len(token_ids)

    texts_df = docs.select(
        col("doc_id").cast("bigint"), utf8_bytes("text").alias("data")
    )
    sorted_df = texts_df.orderBy(asc_nulls_last("doc_id"), xxhash64("data"))
    blocks_df = map_batches(sorted_df, _BLOCK_SCHEMA, encode_shard)
    overwrite_output(blocks_df, f"{folder}/blocks", "parquet", **_PARQUET_OPTIONS)

    lengths_df = _load_blocks(docs.sparkSession, folder).select(
        "shard", explode("lengths").alias("n")
    )
    totals_df = lengths_df.groupBy("shard").agg(F.sum("n").alias("n"))
    # An unpartitioned window is safe here: it sees only one row per encoding task.
    shard_start = F.sum("n").over(Window.orderBy("shard")) - col("n")
    overwrite_output(
        totals_df.select("shard", shard_start.alias("shard_start")),
        f"{folder}/shards",
        "parquet",
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a token folder into ``doc_id, start, n_tokens, ids_crc32, ids``, one row per document.

    ``start`` is the document's global token offset. A block checksum mismatch fails the job. To
    verify a folder, set ``with_ids=False``: every block is still decoded, but the token ids are not
    returned to Spark.
    """
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    blocks_df = lookup_join(_load_blocks(spark, folder), shards_df, "shard", "offset")
    start = col("shard_start") + col("offset")
    positioned_df = blocks_df.select(
        start.alias("start"), "doc_ids", "lengths", "payload"
    )
    schema = f"{_INDEX_SCHEMA}, ids array<int>" if with_ids else _INDEX_SCHEMA
    return map_batches(
        positioned_df, schema, partial(_decode_blocks, with_ids=with_ids)
    )


def _load_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _tokenize(
    batches: Iterator[pa.RecordBatch], codec: Codec, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    id_dtype = np.min_scalar_type(max(codec.n_ids, end_id))
    for batch in batches:
        for start, end in slice_bounds(get_value_lengths(batch["data"]) + 1):
            token_ids, offsets = codec.encode(as_bytes(batch["data"][start:end]))
            terminated_ids = np.insert(
                token_ids.astype(id_dtype, copy=False), offsets[1:], end_id
            )
            boundaries = offsets[1:-1] + np.arange(1, end - start)
            yield from zip(
                batch["doc_id"][start:end].to_pylist(),
                np.split(terminated_ids, boundaries),
            )


def _pack_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], block_ids: int
) -> Iterator[tuple[list, list[int], np.ndarray]]:
    while True:
        doc_ids, token_arrays, n_tokens = [], [], 0
        for doc_id, token_ids in documents:
            doc_ids.append(doc_id)
            token_arrays.append(token_ids)
            n_tokens += len(token_ids)
            if n_tokens >= block_ids:
                break
        if not token_arrays:
            return
        yield doc_ids, [len(token_ids) for token_ids in token_arrays], np.concatenate(
            token_arrays
        )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[tuple]:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns):
            token_ids, lengths = (
                decode_block(payload.as_py()),
                lengths.values.to_numpy(),
            )
            offsets = lengths_to_offsets(lengths)
            for first, last in slice_bounds(lengths):
                doc_offsets = offsets[first : last + 1]
                checksums = [
                    checksum(token_ids[begin:end])
                    for begin, end in pairwise(doc_offsets.tolist())
                ]
                index_columns = (
                    doc_ids.values[first:last],
                    start.as_py() + doc_offsets[:-1],
                    np.diff(doc_offsets),
                    checksums,
                )
                yield (
                    (
                        *index_columns,
                        to_list_array(
                            token_ids[doc_offsets[0] : doc_offsets[-1]],
                            doc_offsets - doc_offsets[0],
                        ),
                    )
                    if with_ids
                    else index_columns
                )
