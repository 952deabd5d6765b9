"""Item-based collaborative filtering in two jobs: precompute similar pairs, then predict."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corate.operators.jaccard import DEFAULT_THRESHOLD, find_similar_sets
from corate.operators.overlap import as_sets, rename_pair_ids
from corate.operators.predictors import predict_item_cf_from_pairs
from corate.sources.tables import save_table

_SCHEMA = "movie_a bigint, movie_b bigint, n_a bigint, n_b bigint, n_common bigint, jaccard double"


def store_similar_pairs(
    train: DataFrame, path: str, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Write all movie pairs whose user sets in ``train`` meet the Jaccard similarity threshold."""
    save_table(
        rename_pair_ids(
            find_similar_sets(as_sets(train, "movie_id"), threshold), "movie"
        ),
        path,
    )


def predict_from_stored_pairs(
    train: DataFrame, requests: DataFrame, path: str
) -> DataFrame:
    """Predict ratings for ``requests`` using pairs precomputed from the same training ratings."""
    stored_pairs = train.sparkSession.read.schema(_SCHEMA).parquet(path)
    similar_pairs = stored_pairs.withColumnsRenamed(
        {"movie_a": "id_a", "movie_b": "id_b"}
    )
    return predict_item_cf_from_pairs(train, requests, similar_pairs)
