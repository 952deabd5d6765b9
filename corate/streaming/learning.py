"""Incremental updates to similar movies and factor vectors from a rating stream."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corate.jobs import refresh
from corate.jobs.models import FACTORS, adjust_vectors, save_model
from corate.operators.als import AlsSettings, fit_als
from corate.operators.changes import rows_for
from corate.operators.jaccard import DEFAULT_THRESHOLD
from corate.operators.lsh import (
    MinHash,
    lsh_similar_sets,
    merge_signatures,
    minhash_signatures,
)
from corate.operators.overlap import as_sets
from corate.sources.store import Store, Table
from corate.streaming.runner import start_stream

SIGNATURES = Table(
    "signatures",
    "id bigint, n bigint, fingerprint array<bigint>, signature array<bigint>",
    ("id",),
    layout=("id",),
)


def start_similar_movies(
    store: Store,
    history: DataFrame,
    feed: DataFrame,
    interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    lsh: MinHash = MinHash(),
) -> StreamingQuery:
    """Maintain signatures and similar pairs that match a MinHash search over all ratings so far.

    Only new raters are hashed, since their signatures can be merged with the stored ones by taking
    the element-wise minimum.
    """
    if lsh.family != "mixed":
        raise ValueError(
            "Cyclic hashes change with every new user, so they cannot be updated."
        )
    settings = {"threshold": threshold, **asdict(lsh)}
    if store.notes.get("search", settings) != settings:
        raise ValueError(
            f"The store was built with other settings: {store.notes['search']}."
        )

    def find_similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
        signatures = rows_for(store.read(SIGNATURES, near=sets), sets, SIGNATURES.key)
        return lsh_similar_sets(sets, min_similarity, lsh, signatures=signatures)

    if not store.has(SIGNATURES):
        with store.transaction():
            refresh.build_audiences(store, history)
            rater_sets = as_sets(store.read(refresh.AUDIENCES), "movie_id")
            store.replace(SIGNATURES, minhash_signatures(rater_sets, lsh))
            refresh.build_similar(store, find_similar_sets, threshold)
            store.notes["search"] = settings

    def apply_batch(events: DataFrame) -> None:
        new_pairs = refresh.update_audiences(store, events)
        new_raters = as_sets(new_pairs, "movie_id")
        stored = rows_for(
            store.read(SIGNATURES, near=new_raters), new_raters, SIGNATURES.key
        )
        store.upsert(
            SIGNATURES, merge_signatures(stored, minhash_signatures(new_raters, lsh))
        )
        refresh.update_similar(store, new_pairs, find_similar_sets, threshold)

    return start_stream(feed, store, apply_batch, interval)


def start_factor_updates(
    store: Store,
    history: DataFrame,
    feed: DataFrame,
    interval: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> StreamingQuery:
    """Fit ALS on ``history`` on the first run, then refit the vectors affected by each batch."""
    if not store.has(FACTORS):
        with store.transaction():
            refresh.build_ratings(store, history)
            save_model(store, fit_als(store.read(refresh.RATINGS), settings))

    def apply_batch(events: DataFrame) -> None:
        adjust_vectors(store, refresh.update_ratings(store, events))

    return start_stream(feed, store, apply_batch, interval)
