"""A snapshot of the training ratings, bucketed so that small request batches read little data.

The ratings are stored twice, bucketed by user and by movie, along with their counts and means.
Similarity weights are not precomputed, because there can be one for every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from corate.operators.changes import rows_for
from corate.operators.profiles import unpivot_by_kind, other_id, rating_means
from corate.operators.routing import flag_smaller_sets
from corate.plans.scratch import materialize
from corate.plans.tiling import get_tile_rows
from corate.sources.store import Store, Table
from corate.streaming.ratings import MEANS

TRAINING = Table(
    "training", "user_id bigint, movie_id bigint, rating double", layout=("user_id",)
)
TRAINING_BY_MOVIE = Table("training_by_movie", TRAINING.schema, layout=("movie_id",))

_TRAINING_TABLE_BY_LAYOUT = {"user_id": TRAINING, "movie_id": TRAINING_BY_MOVIE}

# Tables up to this multiple of the tile row count (65,536 rows in all by default) are cheap to copy.
_MAX_BROADCAST_TILES = 128


def save_training_snapshot(
    store: Store, train: DataFrame, by_movie_too: bool = True
) -> None:
    """Save ``train`` and its means. Training data already in the store is not overwritten."""
    if store.has(TRAINING_BY_MOVIE if by_movie_too else TRAINING):
        return
    with store.transaction():
        if not store.has(TRAINING):
            store.replace(TRAINING, train)
            store.replace(MEANS, rating_means(store.read(TRAINING)))
            store.notes[TRAINING.name] = {"n_ratings": store.read(TRAINING).count()}
        if by_movie_too:
            store.replace(TRAINING_BY_MOVIE, store.read(TRAINING))


def lookup_means(store: Store, pairs: DataFrame) -> DataFrame:
    """Look up the stored ``rating_means`` for the users and movies in ``pairs``."""
    return _lookup_materialized(store, MEANS, unpivot_by_kind(pairs))


def select_required_ratings(
    store: Store, requests: DataFrame, id_col: str
) -> DataFrame:
    """Return a subset of the ratings that gives the requests the same ``id_col`` neighbours.

    A similarity weight depends on the intersection of two sets, so the smaller set of each pair is
    read in full and the larger one only where they overlap. The cost of a request for a rarely
    rated movie is then independent of the popularity of the other movies its user rated.

    If the batch's own ratings cover most of a large table, return the full table to avoid a copy.
    """
    member_col = other_id(id_col)
    n_stored = store.notes.get(TRAINING.name, {}).get("n_ratings", 0)
    if n_stored > _MAX_BROADCAST_TILES * get_tile_rows(store.spark):
        (n_batch_ratings,) = (
            _lookup_rating_counts(store, requests, member_col).agg(F.sum("n")).first()
        )
        if 2 * (n_batch_ratings or 0) > n_stored:
            return store.read(_TRAINING_TABLE_BY_LAYOUT[member_col])
    batch_ratings = _lookup_materialized(
        store, _TRAINING_TABLE_BY_LAYOUT[member_col], requests
    )
    set_sizes = _lookup_rating_counts(
        store, batch_ratings.select(id_col).union(requests.select(id_col)), id_col
    )
    flagged_sets = materialize(
        flag_smaller_sets(batch_ratings, requests, set_sizes, id_col)
    )
    n_ratings = dict(flagged_sets.groupBy("is_smaller").sum("n").collect())
    n_larger = n_ratings.get(False, 0)
    if n_larger <= n_ratings.get(True, 0):
        # Reading the larger sets in full at most doubles the result and avoids a second lookup.
        return materialize(
            batch_ratings.union(
                _read_matching_rows(
                    store, _TRAINING_TABLE_BY_LAYOUT[id_col], flagged_sets
                )
            ).distinct()
        )

    smaller_ratings = _lookup_materialized(
        store, _TRAINING_TABLE_BY_LAYOUT[id_col], flagged_sets.filter("is_smaller")
    )
    larger_sets = flagged_sets.filter("NOT is_smaller")
    (n_member_ratings,) = (
        _lookup_rating_counts(store, smaller_ratings, member_col)
        .agg(F.sum("n"))
        .first()
    )
    bucket_col, lookup_keys = (
        (member_col, smaller_ratings)
        if (n_member_ratings or 0) < n_larger
        else (id_col, larger_sets)
    )
    member_ratings = rows_for(
        store.read(_TRAINING_TABLE_BY_LAYOUT[bucket_col], near=lookup_keys),
        smaller_ratings,
        [member_col],
    )
    return materialize(
        batch_ratings.union(smaller_ratings)
        .union(rows_for(member_ratings, larger_sets, [id_col]))
        .distinct()
    )


def _lookup_rating_counts(store: Store, df: DataFrame, id_col: str) -> DataFrame:
    ids = df.select(
        lit(id_col.removesuffix("_id")).alias("kind"), col(id_col).alias("id")
    )
    return _lookup_materialized(store, MEANS, ids).select("id", "n")


def _lookup_materialized(store: Store, table: Table, batch: DataFrame) -> DataFrame:
    return materialize(_read_matching_rows(store, table, batch))


def _read_matching_rows(store: Store, table: Table, batch: DataFrame) -> DataFrame:
    return rows_for(store.read(table, near=batch), batch, table.key or table.layout)
