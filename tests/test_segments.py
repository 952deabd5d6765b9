"""Tests for clustering factor vectors into segments, checked against NumPy."""

import numpy as np
import pytest

from corate.operators.segments import segment_vectors
from tests.support import assert_same_rows

VECTOR_SCHEMA = "id long, features array<double>"


def validate_centroids(rows):
    """Check segment assignments against centroids recomputed with NumPy.

    Return ``(segment_id, segment_size, *centroid)`` rows and the fraction of variance unexplained.
    """
    points = np.array([row.features for row in rows])
    segment_ids, labels, sizes = np.unique(
        [row.segment_id for row in rows], False, True, True
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(segment_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert [row.segment_size for row in rows] == sizes[labels].tolist()
    assert all(
        seg_id == min(row.id for row in rows if row.segment_id == seg_id)
        for seg_id in segment_ids
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    summary = [
        (*head, *centroid)
        for *head, centroid in zip(segment_ids.tolist(), sizes.tolist(), centroids)
    ]
    return (
        summary,
        (assigned_distances**2).sum() / ((points - points.mean(axis=0)) ** 2).sum(),
    )


def test_single_point_sample_yields_k_segments_for_any_partitioning(spark):
    points = [[0.0, 0.0]] * 900 + np.random.default_rng(0).normal(
        0, 1, (100, 2)
    ).tolist()
    vectors = spark.createDataFrame(list(enumerate(points)), VECTOR_SCHEMA)
    single_partition, multi_partition = (
        segment_vectors(
            vectors.repartition(n), rank=2, k=3, sample_rows=1
        ).members.collect()
        for n in (1, 4)
    )
    assert len(validate_centroids(single_partition)[0]) == 3
    assert len({row.segment_id for row in single_partition if row.id < 900}) == 1
    assert_same_rows(single_partition, multi_partition)


def test_fewer_distinct_vectors_than_segments(spark):
    vectors = spark.createDataFrame(
        [(5, [0.1]), (-3, [0.1]), (9, [-7.0])], VECTOR_SCHEMA
    )
    members = segment_vectors(vectors, rank=1).members.drop("features")
    assert_same_rows(members, [(5, -3, 2, 0.0), (-3, -3, 2, 0.0), (9, 9, 1, 0.0)])
    with pytest.raises(ValueError):
        segment_vectors(vectors, rank=1, k=0)
