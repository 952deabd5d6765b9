"""Detect near-duplicate documents using SimHash fingerprints of word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from corate.llm.arrays import as_bytes, iter_word_chunks
from corate.llm.columns import deduplicate_by_key, utf8_bytes
from corate.llm.pigeonring import BITS, find_spanning_edges
from corate.llm.tasks import with_arrow_columns
from corate.operators.graph import connected_components
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize, stores_result

_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints match if their Hamming distance is at most ``max_distance``.

    ``bucket_rows`` is the number of fingerprints compared at once and does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bucket_rows) < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(
                f"Sizes must be positive and the distance below {BITS}: {self}."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer.

        ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
        ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
        """
        words = chain.from_iterable(iter_word_chunks(text.lower()))
        first_words = list(islice(words, self.shingle_words))
        word_iters = enumerate(tee(chain(first_words, words), len(first_words)))
        shingles = map(
            b" ".join,
            zip(*(islice(word_iter, offset, None) for offset, word_iter in word_iters)),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(self.seed))
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        while packed := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        majority = np.packbits(2 * bit_counts > n_shingles)
        return int.from_bytes(majority.tobytes(), "big", signed=True)


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row, dropping other columns.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and is null only
    if all its ids are null. Null and empty texts have fingerprint 0 and are matched like any other.
    Long texts are not truncated, and empty input produces empty output.
    """
    prints = _compute_fingerprints(docs, settings)
    clusters_df = _cluster_fingerprints(prints, settings).select(
        "fingerprint", "leader.doc_id"
    )
    doc_fingerprints_df = prints.select("identity.doc_id", "fingerprint")
    joined_df = lookup_join(
        doc_fingerprints_df,
        clusters_df.toDF("fingerprint", "component_id"),
        "fingerprint",
        "doc_id",
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ``doc_id``, with all columns.

    Null ids sort last. Ties on id are broken by row content, so the result is deterministic.
    Empty input produces empty output.
    """
    clusters_df = _cluster_fingerprints(_compute_fingerprints(docs, settings), settings)
    # Cast the join keys to strings: structs would differ in nullability and shuffle the texts twice.
    representatives_df = clusters_df.filter("leads").select(
        col("leader").cast("string").alias("identity")
    )
    keyed_df = docs.select(
        struct("*").alias("row"), _row_key().cast("string").alias("identity")
    )
    deduplicated_df = deduplicate_by_key(
        keyed_df, "identity", col("row").dropFields("text").cast("string")
    )
    return deduplicated_df.join(representatives_df, "identity").select("row.*")


def _row_key() -> Column:
    """Build a key that sorts rows by id (nulls last) and breaks ties by text hash."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHash) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[settings.fingerprint(text) for text in as_bytes(texts)]]

    keyed_df = docs.select(
        _row_key().alias("identity"), utf8_bytes("text").alias("data")
    )
    return materialize(
        with_arrow_columns(
            keyed_df, "fingerprint bigint", fingerprint_batch, "data"
        ).drop("data")
    )


@stores_result
def _cluster_fingerprints(prints: DataFrame, settings: SimHash) -> DataFrame:
    """Return ``fingerprint, leader, leads`` for each distinct fingerprint.

    ``leader`` is the cluster's smallest row key, and ``leads`` is true for that row's fingerprint.
    """
    distinct_df = materialize(
        prints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    edges_df = find_spanning_edges(
        distinct_df, settings.max_distance, settings.bucket_rows
    )
    labels_df = connected_components(edges_df).toDF("fingerprint", "label")
    labeled_df = materialize(distinct_df.join(labels_df, "fingerprint"))
    representatives_df = labeled_df.groupBy("label").agg(F.min("first").alias("leader"))
    assignments_df = lookup_join(
        labeled_df.drop("first"), representatives_df, "label", "fingerprint"
    )
    representative = coalesce("leader", "first")
    return distinct_df.join(assignments_df, "fingerprint", "left").select(
        "fingerprint",
        representative.alias("leader"),
        (representative == col("first")).alias("leads"),
    )
