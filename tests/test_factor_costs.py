"""Tests for the resource usage of the ALS factor model."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from corate.functions import kernels
from corate.operators import als
from corate.operators.rating_blocks import rating_blocks
from corate.plans.tiling import TILE_ROWS_SETTING
from tests.support import make_clustered_ratings, settings


@pytest.fixture
def crowded(spark):
    """Yield clustered ratings plus a hot movie and a hot user, each spanning multiple blocks."""
    hot_movie_ratings = spark.range(200).selectExpr("id", "-1L", "id % 5 + 1D")
    hot_user_ratings = spark.range(200).selectExpr("-1L", "id", "id % 4 + 1D")
    with settings(spark, {TILE_ROWS_SETTING: "10"}):
        yield make_clustered_ratings(spark, 40, 5, 5).union(hot_movie_ratings).union(
            hot_user_ratings
        )


def test_sliced_ids_do_not_force_materializing_every_step(spark, crowded, monkeypatch):
    als_settings = als.AlsSettings(iterations=2)
    calls = []
    original = als._unite_slices
    monkeypatch.setattr(
        als, "_unite_slices", lambda *args: calls.append(1) or original(*args)
    )
    sliced = als.fit_als(crowded, als_settings).vectors.orderBy("kind", "id").collect()
    assert len(calls) == 2
    with settings(spark, {TILE_ROWS_SETTING: "512"}):
        unsliced = (
            als.fit_als(crowded, als_settings).vectors.orderBy("kind", "id").collect()
        )
    for actual, expected in zip(sliced, unsliced, strict=True):
        assert actual.features == pytest.approx(expected.features, abs=1e-9)


def test_input_vectors_per_block_stay_under_20_mb(spark):
    train = spark.range(1_800_000).selectExpr(
        "id div 6 AS user_id", "if(id % 6 = 0, -1, id) AS movie_id", "3D AS rating"
    )
    with rating_blocks(train, rank=5) as blocks_by_kind:
        for blocks in blocks_by_kind.values():
            total, largest = blocks.packed.agg(
                F.sum("n_ratings"), F.max("n_ratings")
            ).first()
            assert total == 1_800_000 and largest * 5 * 8 < 20e6


def test_als_step_fits_and_packs_vectors_in_one_python_worker(spark, monkeypatch):
    plans, original_materialize = [], als.materialize

    def record_plan(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_materialize(df)

    monkeypatch.setattr(als, "materialize", record_plan)
    als.fit_als(make_clustered_ratings(spark, 4, 5, 5), als.AlsSettings(iterations=2))
    # Of the three steps in the first plan, only initialisation needs a separate worker for packing.
    assert plans[0].count("MapInArrow") == 1


def test_factor_payloads_are_lossless_and_smaller_than_raw_vectors():
    ids = [2**63 - 1, -(2**63), *range(0, 30_000, 3)]
    vectors = np.random.default_rng(1).normal(size=(len(ids), 5))
    vectors[0] = [-0.0, np.nan, np.inf, 5e-324, -1e308]
    batch = pa.record_batch(
        {"id": ids, "readers": [[0]] * len(ids), "features": vectors.tolist()}
    )
    payloads = pa.Table.from_batches(kernels.pack_parcels([batch[:1], batch[1:]]))
    unpacked = kernels.unpack_factor_payloads(payloads)
    assert unpacked["id"].to_pylist() == ids
    assert kernels.as_matrix(unpacked["features"]).tobytes() == vectors.tobytes()
    assert payloads.nbytes < 0.95 * vectors.nbytes
