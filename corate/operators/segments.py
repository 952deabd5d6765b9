"""Clustering of vectors into a small number of segments with k-means (Lloyd's algorithm).

Centres are initialized from a bounded sample. Each iteration then scans all vectors and collects
only one row per segment to the driver. The result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from corate.functions.hashing import deterministic_uniform
from corate.functions.vectors import squared_distance
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize

DEFAULT_SEGMENTS = 10

# Round centres between iterations so that floating-point summation order cannot change assignments.
_DECIMALS = 9
# Vectors within this squared distance are treated as identical when splitting a segment.
_DISTANCE_EPSILON = 1e-15
_SAMPLE_ITERATIONS = 50


class Segments(NamedTuple):
    """Clustering result. ``members`` has the vectors with ``segment_id, segment_size, distance``.

    ``centres`` has ``segment_id, segment_size, centre``. A segment's id is its smallest member id,
    its centre is the mean of its vectors, and ``distance`` is the Euclidean distance to that centre.
    """

    members: DataFrame
    centres: DataFrame


def segment_vectors(
    vectors: DataFrame,
    rank: int,
    k: int = DEFAULT_SEGMENTS,
    tolerance: float = 0.01,
    sample_rows: int = 10_000,
    seed: int = 42,
) -> Segments:
    """Cluster ``id, features`` into ``k`` segments, or fewer if there are too few distinct vectors.

    At most a fraction ``tolerance`` of the vectors end up closer to another centre than to their
    own. Identical vectors share a segment. ``sample_rows`` limits the sample used for initialization.
    """
    if min(k, sample_rows) < 1 or tolerance <= 0:
        raise ValueError(
            "The number of segments, the sample and the tolerance must be positive."
        )
    sample = (
        vectors.orderBy(deterministic_uniform(seed, "id"), "id")
        .limit(sample_rows)
        .select("features")
    )
    points = np.array([row.features for row in sample.collect()] or [[0.0] * rank])
    centres = _run_kmeans(vectors, _init_centres(points, k, seed), k, tolerance)

    assigned = vectors.withColumn("number", _nearest_centre(centres)["number"])
    summaries = materialize(
        assigned.groupBy("number").agg(
            F.min("id").alias("segment_id"),
            count("*").alias("segment_size"),
            _mean_vector(rank).alias("centre"),
        )
    )
    distance = expr(f"sqrt({squared_distance('features', 'centre', rank)}) AS distance")
    members = lookup_join(assigned, summaries, "number", "id")
    members = members.select(*vectors.columns, "segment_id", "segment_size", distance)
    return Segments(members, summaries.drop("number"))


def _run_kmeans(
    vectors: DataFrame, centres: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Return centres for which one more iteration reassigns at most ``tolerance`` of the vectors."""
    prev_centres = None
    while True:
        prev_label = (
            lit(-1) if prev_centres is None else _nearest_centre(prev_centres)["number"]
        )
        segments = (
            vectors.select(
                "features",
                prev_label.alias("before"),
                inline(array(_nearest_centre(centres))),
            )
            .groupBy("number")
            .agg(
                count("*").alias("size"),
                count_if(col("before") != col("number")).alias("arrivals"),
                _mean_vector(centres.shape[1]).alias("mean"),
                F.max(struct("gap", "features")).alias("outermost"),
            )
            .collect()
        )
        if sum(row.arrivals for row in segments) <= tolerance * sum(
            row.size for row in segments
        ):
            return centres if prev_centres is None else prev_centres
        means = [row.mean for row in sorted(segments)]
        # Reseed empty segments with the vectors farthest from their assigned centres.
        outliers = sorted((row.outermost for row in segments), reverse=True)[
            : k - len(means)
        ]
        reseeded = [
            outlier.features for outlier in outliers if outlier.gap > _DISTANCE_EPSILON
        ]
        prev_centres = centres if len(means) == len(centres) and not reseeded else None
        centres = np.round(means + reseeded, _DECIMALS)


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return the nearest centre's squared distance (``gap``) and index (``number``); ties go to the first."""
    literals = (
        f"array({', '.join(f'{x!r}D' for x in centre)})" for centre in centres.tolist()
    )
    distances = (
        squared_distance("features", literal, centres.shape[1]) for literal in literals
    )
    candidates = (
        f"named_struct('gap', {dist}, 'number', {i})"
        for i, dist in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _mean_vector(rank: int) -> Column:
    return array(*(avg(col("features")[i]) for i in range(rank)))


def _init_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit initial centres to the sample, using k-means++ seeding (Arthur and Vassilvitskii, 2007)."""

    def sq_distances_to(centres: np.ndarray) -> np.ndarray:
        return np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres])

    rng, centres = np.random.default_rng(seed), points[:1]
    while (
        len(centres) < k
        and (sq_distances := sq_distances_to(centres).min(axis=0)).max()
        > _DISTANCE_EPSILON
    ):
        centres = np.vstack(
            [centres, rng.choice(points, p=sq_distances / sq_distances.sum())]
        )
    for _ in range(_SAMPLE_ITERATIONS):
        labels = sq_distances_to(centres).argmin(axis=0)
        centres = np.stack(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres.round(_DECIMALS)
