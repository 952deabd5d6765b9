"""BPE encoding and decoding, with long texts encoded in parallel and combined by a tree merge.

A long text is split recursively at its midpoint, so it does not need to contain whitespace. The
leaves are encoded in separate tasks. Adjacent chunks are then merged bottom-up: a window around the
boundary is re-encoded, doubling in size until its token ids match those on both sides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from corate.llm.arrays import (
    as_bytes,
    to_list_array,
    from_list_array,
    common_prefix_length,
)
from corate.llm.columns import utf8_bytes
from corate.llm.tasks import map_groups, with_arrow_columns
from corate.llm.tokenizer import Codec, broadcast_codec
from corate.plans.scratch import materialize

LEAF_BYTES = 32_768

_INITIAL_WINDOW = 128
# One matching id is enough to determine the BPE merges. More are required because pre-tokenization
# and special-token matching depend on several characters of context.
_MIN_MATCHING_IDS = 24


class EncodedChunk(NamedTuple):
    """A text chunk and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, without adding special tokens.

    Null or empty text yields no ids, and empty input yields no rows. ``leaf_bytes`` limits the size
    of the chunks that tasks encode and never affects the result. ``decode`` also adds the output of
    ``decode_ids``, avoiding the second Python worker per task that a separate call would need.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)
    df = docs.drop("ids")
    is_long = length(utf8_bytes("text")) > leaf_bytes
    # Materialize the long rows to stabilize their generated ids, which distinguish duplicate rows.
    long_docs = materialize(
        df.filter(is_long)
        .toDF(*map(str, range(len(df.columns))))
        .withColumn("text_no", monotonically_increasing_id())
    )
    original_cols = (col(str(i)).alias(name) for i, name in enumerate(df.columns))
    long_docs = long_docs.select("text_no", struct(*original_cols).alias("row"))
    joined = long_docs.join(
        _encode_by_tree(long_docs, codec, leaf_bytes).hint("merge"), "text_no"
    )
    long_docs = joined.select("row.*", "ids")
    short_docs = _with_token_ids(df.filter(~is_long), utf8_bytes("text"), codec, decode)
    return short_docs.union(_with_decoded(long_docs, codec) if decode else long_docs)


def decode_ids(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``ids`` including special tokens. Null decodes to empty."""
    return _with_decoded(df, broadcast_codec(df.sparkSession, tokenizer_path))


def split_into_leaves(text: str, leaf_bytes: int) -> list[bytes]:
    """Bisect text, keeping combining marks with their base, since normalization may compose them."""
    data, middle = text.encode(), len(text) // 2
    if len(data) <= leaf_bytes:
        return [data]
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle in (0, len(text)):
        return [data]
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def merge_chunks(chunks: Sequence[EncodedChunk], codec: Codec) -> EncodedChunk:
    """Recursively merge consecutive encoded chunks into one."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    return _merge_pair(
        merge_chunks(chunks[:middle], codec),
        merge_chunks(chunks[middle:], codec),
        codec,
    )


def _merge_pair(left: EncodedChunk, right: EncodedChunk, codec: Codec) -> EncodedChunk:
    """Concatenate two chunks, re-encoding the tokens affected by the boundary.

    Each half of the window is also encoded separately. Its ids align with the window from the outer
    end and with its chunk from the boundary. Where both match, the window and the chunk have the
    same tokens for the same text.
    """
    width = _INITIAL_WINDOW
    while True:
        tail = left.text[-width:].encode()
        head = right.text[:width].encode()
        ids, offsets = codec.encode([tail, head, tail + head])
        tail_ids, head_ids, window_ids = np.split(ids, offsets[1:-1])
        prefix_len = common_prefix_length(tail_ids, window_ids)
        suffix_len = common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
        n_drop_left = len(tail_ids) - prefix_len
        n_drop_right = len(head_ids) - suffix_len
        left_matches = (
            common_prefix_length(tail_ids[::-1], left.ids[::-1])
            >= n_drop_left + _MIN_MATCHING_IDS
        )
        right_matches = (
            common_prefix_length(head_ids, right.ids)
            >= n_drop_right + _MIN_MATCHING_IDS
        )
        if (left_matches or width >= len(left.text)) and (
            right_matches or width >= len(right.text)
        ):
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            parts = (
                left.ids[: len(left.ids) - n_drop_left],
                boundary_ids,
                right.ids[n_drop_right:],
            )
            return EncodedChunk(left.text + right.text, np.concatenate(parts))
        width *= 2


def _with_token_ids(
    df: DataFrame,
    input_col: Column | str,
    codec: Callable[[], Codec],
    decode: bool = False,
) -> DataFrame:
    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = to_list_array(*codec().encode(as_bytes(texts)))
        return [ids, codec().decode(ids)] if decode else [ids]

    return with_arrow_columns(
        df, "ids array<int>" + ", decoded string" * decode, encode_batch, input_col
    )


def _with_decoded(df: DataFrame, codec: Callable[[], Codec]) -> DataFrame:
    return with_arrow_columns(
        df, "decoded string", lambda ids: [codec().decode(ids)], "ids"
    )


def _encode_by_tree(
    long_docs: DataFrame, codec: Callable[[], Codec], leaf_bytes: int
) -> DataFrame:
    def split_texts(texts: pa.Array) -> list[list[list[bytes]]]:
        return [
            [
                split_into_leaves(text.decode(errors="replace"), leaf_bytes)
                for text in as_bytes(texts)
            ]
        ]

    def merge_leaves(batch: pa.RecordBatch) -> Iterator[tuple]:
        batch = batch.sort_by([("text_no", "ascending"), ("leaf_no", "ascending")])
        ids, offsets = from_list_array(batch["ids"])
        texts = (leaf.as_py().decode() for leaf in batch["leaf"])
        leaves = zip(
            batch["text_no"].to_pylist(),
            map(EncodedChunk, texts, np.split(ids, offsets[1:-1])),
        )
        for text_no, group in groupby(leaves, itemgetter(0)):
            merged = merge_chunks([leaf for _, leaf in group], codec())
            yield [text_no], to_list_array(merged.ids, np.array([0, len(merged.ids)]))

    leaves = with_arrow_columns(
        long_docs, "leaves array<binary>", split_texts, utf8_bytes("row.text")
    )
    leaves = leaves.select("text_no", posexplode("leaves").alias("leaf_no", "leaf"))
    encoded = _with_token_ids(leaves.repartition("text_no", "leaf_no"), "leaf", codec)
    return map_groups(
        encoded, "text_no", "text_no bigint, ids array<int>", merge_leaves
    )
