"""Find long byte strings that occur more than once in a corpus.

No global suffix array is built. Texts are split into ``segments``, keyed so that identical windows
share a key, and a suffix array is built per shard (all segments with the same key). A key that
occurs only once in the corpus cannot be part of a repeat, so its segment is never shuffled.
Identical texts and segments are deduplicated into one string with a copy count. A shard that is
still skewed, such as one at the boundary of a widely quoted passage, is split recursively with a
narrower anchor range, down to single windows.

A hit is a ``start`` and a ``length`` within a string. It applies to all copies of the string if
``counts_first`` is set, and otherwise to all but the copy with the lowest corpus ``address``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    first,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from corate.llm.arrays import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    run_boundaries,
)
from corate.llm.columns import digest, deduplicate_by_key, utf8_bytes
from corate.llm.segments import cut_segments
from corate.llm.suffix_array import (
    Repeat,
    SuffixArray,
    build_suffix_array,
    maximal_repeats,
)
from corate.llm.tasks import (
    map_groups,
    get_value_lengths,
    slice_bounds,
    with_arrow_columns,
)
from corate.plans.lookup import lookup_join, salt
from corate.plans.scratch import materialize, stores_result

SHARD_SEGMENTS = 512

_HIT_FIELDS = ["start", "length", "counts_first"]
_HITS_TYPE = "array<struct<start: bigint, length: bigint, counts_first: boolean>>"
# Factor by which the anchor range shrinks each time a skewed shard is split.
_NARROWING_FACTOR = 17

# Converts the repeats in a batch of shards to hits: an array of string indices, then one per field.
HitReporter = Callable[[pa.RecordBatch, SuffixArray, Iterator[Repeat]], tuple]


@dataclass(frozen=True)
class Search:
    """Search settings for repeats of at least ``window`` bytes, anchored in the first ``width``."""

    window: int
    width: int
    shard_segments: int
    report: HitReporter

    @classmethod
    def of(cls, min_bytes: int, shard_segments: int, report: HitReporter) -> Search:
        if min(min_bytes, shard_segments) < 1:
            raise ValueError(
                "The least length of a repeat and a shard's size must be positive."
            )
        return cls(min_bytes, max(1, 2 * min_bytes // 3), shard_segments, report)


def with_hits(
    docs: DataFrame, search: Search, address: Column | None = None
) -> DataFrame:
    """Return each ``row`` with the ``hits`` in its text, salting the join for duplicate texts.

    ``address`` is the corpus position of a row's text, for reporters that distinguish copies.
    """
    rows = docs.select(
        struct("*").alias("row"),
        digest(utf8_bytes("text")).alias("digest"),
        salt(docs.sparkSession, "doc_id").alias("salt"),
        (lit(0) if address is None else address).alias("address"),
    )
    texts = rows.withColumns({"data": utf8_bytes("row.text"), "copies": lit(1)}).drop(
        "row"
    )
    text_hits = _find_hits(texts.filter(length("data") >= search.window), search)
    salted_hits = text_hits.withColumn("salt", explode("salts")).drop("salts")
    applicable_hits = F.filter("hits", _should_count_hit).alias("hits")
    return rows.join(salted_hits, ["digest", "salt"], "left").select(
        "row", applicable_hits
    )


def _should_count_hit(hit: Column) -> Column:
    return hit["counts_first"] | (col("address") > col("first_address"))


@stores_result
def _find_hits(texts: DataFrame, search: Search) -> DataFrame:
    """Return ``digest, first_address, salts, hits`` for each distinct text that has hits.

    ``texts`` must have the columns ``digest, salt, address, data, copies``.
    """

    def rebase_hit(hit: Column) -> Column:
        start = hit["start"] + col("start")
        return hit.withField("start", start).withField(
            "counts_first", _should_count_hit(hit)
        )

    candidates = _find_candidate_texts(texts, search)
    segments = materialize(_find_shared_segments(texts, candidates, search))
    locations = segments.select("digest", "text_no", "start", "address")
    segment_hits = lookup_join(
        locations, _find_segment_hits(segments, search), "digest", "text_no"
    )
    hits = flatten(collect_list(transform("hits", rebase_hit))).alias("hits")
    text_hits = segment_hits.groupBy("text_no").agg(hits).join(candidates, "text_no")
    return text_hits.select(
        "digest", col("address").alias("first_address"), "salts", "hits"
    )


@stores_result
def _find_candidate_texts(texts: DataFrame, search: Search) -> DataFrame:
    """Return distinct texts with ``shared``, the indices of segments whose key is not unique.

    Unique keys and their locations are found in a single aggregation, which avoids a skewed join
    on frequent keys.
    """

    def compute_keys(column: pa.Array) -> list[pa.Array]:
        splits = (
            cut_segments(text, search.window, search.width) for text in as_bytes(column)
        )
        keys = [np.append(split.keys, split.keys[split.periodic]) for split in splits]
        return [
            to_list_array(
                np.concatenate(keys),
                lengths_to_offsets([len(text_keys) for text_keys in keys]),
            )
        ]

    keyed_texts = materialize(
        with_arrow_columns(texts, "keys array<bigint>", compute_keys, "data")
        .groupBy("digest")
        .agg(
            first("keys").alias("keys"),
            F.sum("copies").alias("copies"),
            F.min("address").alias("address"),
            collect_set("salt").alias("salts"),
        )
        .withColumn("text_no", monotonically_increasing_id())
    )
    unique_segments = (
        keyed_texts.select(
            "text_no", "copies", posexplode("keys").alias("number", "key")
        )
        .groupBy("key")
        .agg(
            F.sum("copies").alias("n"),
            *(F.min(c).alias(c) for c in ("text_no", "number")),
        )
        .filter(col("n") == 1)
        .repartition("text_no")
        .groupBy("text_no")
        .agg(collect_list("number").alias("unique"))
    )
    all_indices = sequence(lit(0), size("keys") - 1)
    shared_indices = coalesce(array_except(all_indices, "unique"), all_indices)
    with_shared = keyed_texts.join(unique_segments, "text_no", "left").withColumn(
        "shared", shared_indices
    )
    return with_shared.drop("keys", "unique").filter("size(shared) > 0")


def _find_shared_segments(
    texts: DataFrame, candidates: DataFrame, search: Search
) -> DataFrame:
    """Return ``text_no, copies, address, start, key, data, digest`` for segments that may repeat."""

    def extract_segments(
        text: bytes, shared_indices: list[int]
    ) -> list[tuple[int, int, bytes]]:
        split = cut_segments(text, search.window, search.width)
        starts = split.starts.tolist()
        ends = split.ends.tolist()
        keys = split.keys.tolist()
        return [
            (starts[i], keys[i], text[starts[i] : ends[i]])
            for i in shared_indices
            if i < len(keys)
        ]

    def extract_batch(column: pa.Array, shared_indices: pa.Array) -> list[list]:
        return [
            list(map(extract_segments, as_bytes(column), shared_indices.to_pylist()))
        ]

    candidate_texts = deduplicate_by_key(texts.select("digest", "data"), "digest").join(
        candidates, "digest"
    )
    schema = "segments array<struct<start: bigint, key: bigint, data: binary>>"
    segmented = with_arrow_columns(
        candidate_texts, schema, extract_batch, "data", "shared"
    )
    segments = segmented.select("text_no", "copies", "address", inline("segments"))
    return segments.withColumns(
        {"address": expr("address + start"), "digest": digest("data")}
    )


@stores_result
def _find_segment_hits(segments: DataFrame, search: Search) -> DataFrame:
    """Return ``digest, first_address, hits`` for each distinct segment that has hits."""

    def scan_shards(shards: DataFrame) -> DataFrame:
        schema = f"digest binary, first_address {dict(shards.dtypes)['address']}, hits {_HITS_TYPE}"
        return map_groups(shards, "key", schema, lambda batch: _scan(batch, search))

    def deduplicate(df: DataFrame) -> DataFrame:
        aggregates = F.sum("copies").alias("copies"), F.min("address").alias("address")
        return df.groupBy("key", "digest", "data").agg(*aggregates)

    if search.width == 1:
        return scan_shards(deduplicate(segments))
    shard_sizes = segments.groupBy("key").agg(count_distinct("digest").alias("size"))
    skewed_keys = materialize(shard_sizes.filter(col("size") > search.shard_segments))
    if skewed_keys.isEmpty():
        return scan_shards(deduplicate(segments))
    skewed_segments, regular_segments = (
        deduplicate(
            lookup_join(segments, skewed_keys, "key", struct("text_no", "start"), how)
        )
        for how in ("left_semi", "left_anti")
    )
    narrower_search = replace(search, width=max(1, search.width // _NARROWING_FACTOR))
    skewed_hits = _find_hits(
        materialize(skewed_segments).withColumn("salt", lit(0)), narrower_search
    )
    return scan_shards(regular_segments).unionByName(skewed_hits.drop("salts"))


def _scan(batch: pa.RecordBatch, search: Search) -> Iterator[tuple]:
    shard_bounds = run_boundaries(batch["key"].to_numpy())
    for start, stop in slice_bounds(
        np.add.reduceat(get_value_lengths(batch["data"]), shard_bounds[:-1])
    ):
        shards = batch[shard_bounds[start] : shard_bounds[stop]]
        strings = as_bytes(shards["data"])
        has_duplicates = shards["copies"].to_numpy() > 1
        suffixes = build_suffix_array(
            strings, shards["key"].to_numpy(), has_duplicates, search.window
        )
        string_indices, *fields = search.report(
            shards, suffixes, maximal_repeats(suffixes, search.window)
        )
        matched_rows, counts = np.unique(string_indices, return_counts=True)
        hits = pa.StructArray.from_arrays(fields, _HIT_FIELDS).take(
            np.argsort(string_indices)
        )
        identifiers = shards.select(["digest", "address"]).take(matched_rows)
        yield *identifiers.columns, to_list_array(hits, lengths_to_offsets(counts))
