"""Tests for the ALS factor model: normal equations, block layout and cold-start behaviour."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import posexplode
from corate.functions import kernels
from corate.operators import als
from corate.operators.rating_blocks import rating_blocks
from corate.plans.tiling import TILE_ROWS_SETTING
from corate.queries.inputs import load_test_holdout
from corate.sources.tables import read_table
from tests.support import (
    PAIR_SCHEMA,
    RATINGS,
    assert_same_rows,
    make_clustered_ratings,
    settings,
    measure_shuffle_writes,
    to_tuples,
)


def vectors_by_kind(vectors):
    rows = vectors.collect()
    return [
        {r.id: np.array(r.features) for r in rows if r.kind == k}
        for k in ("user", "movie")
    ]


def assert_users_are_least_squares_fits(user_vectors, movie_vectors, ratings):
    assert set(user_vectors) == {row[0] for row in ratings}
    for user, vector in user_vectors.items():
        x = np.array(
            [movie_vectors[movie] for rater, movie, _ in ratings if rater == user]
        )
        y = np.array([rating for rater, _, rating in ratings if rater == user])
        expected = np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(5), x.T @ y)
        assert vector == pytest.approx(expected, abs=1e-4)


def test_vectors_are_independent_of_partitioning_slicing_and_longer_runs(
    spark, awkward_dir
):
    train = load_test_holdout(spark, awkward_dir).train
    short_run = als.AlsSettings(iterations=2)
    with settings(
        spark, {TILE_ROWS_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        _, sliced = als.fit_als_models(
            train.repartition(5), [als.AlsSettings(iterations=3), short_run]
        )
    unsliced = als.fit_als(train, short_run)
    columns = ["kind", "id", posexplode("features")]
    assert_same_rows(sliced.vectors.select(columns), unsliced.vectors.select(columns))


@pytest.mark.parametrize("cells", [1, 40, kernels.EQUATION_CELLS])
def test_fit_block_solves_unsliced_ids_and_returns_normal_equations_for_sliced(
    monkeypatch, cells
):
    monkeypatch.setattr(kernels, "EQUATION_CELLS", cells)
    rng = np.random.default_rng(1)
    ids = rng.integers(-5, 6, 90)
    other_ids = rng.integers(0, 20, 90)
    rating_values = rng.integers(1, 11, 90) / 2
    vectors = rng.normal(size=(20, 3))
    ratings = {
        "id": ids,
        "is_sliced": ids % 4 == 1,
        "other_id": other_ids,
        "rating": rating_values,
    }
    ratings["other_block"] = (other_ids % 7).astype(np.int32)
    received_ids = rng.permutation(40) % 20
    fixed_factors = pa.table(
        {"id": received_ids, "features": vectors[received_ids].tolist()}
    )

    block = kernels.pack_block(pa.table({"block": [0] * 90, **ratings}))
    fits = kernels.fit_block(block, fixed_factors, 0.1).to_pylist()
    assert [fit["id"] for fit in fits] == sorted(set(ids))
    for fit in fits:
        mask = ids == fit["id"]
        x = vectors[other_ids[mask]]
        lhs = x.T @ x + 0.1 * mask.sum() * np.eye(3)
        rhs = x.T @ rating_values[mask]
        assert (fit["n_ratings"], fit["readers"]) == (
            mask.sum(),
            sorted(set(other_ids[mask] % 7)),
        )
        if fit["id"] % 4 == 1:
            assert fit["features"] is None and fit["right_side"] == pytest.approx(rhs)
            assert fit["upper_triangle"] == pytest.approx(lhs[np.triu_indices(3)])
        else:
            assert fit["features"] == pytest.approx(np.linalg.solve(lhs, rhs))


def test_fit_block_peak_memory_is_below_one_vector_per_rating():
    ids, other_ids = np.divmod(np.arange(1_000_000), 100)
    zeros = np.zeros(len(ids), np.int32)
    vectors = np.random.default_rng(1).normal(size=(100, 5))
    ratings = {
        "id": ids,
        "is_sliced": zeros > 0,
        "other_id": other_ids,
        "rating": zeros + 3.0,
    }
    block = kernels.pack_block(
        pa.table({"block": zeros, "other_block": zeros, **ratings})
    )
    tracemalloc.start()
    kernels.fit_block(
        block, pa.table({"id": range(100), "features": vectors.tolist()}), 0.1
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(ids) * vectors[0].nbytes


def test_hot_movie_is_split_across_blocks_and_step_shuffles_only_vectors(
    spark, small_tiles
):
    train = spark.range(6000).selectExpr(
        "id div 3 AS user_id",
        "if(id % 3 = 0, -1, id % 1000) AS movie_id",
        "3D AS rating",
    )
    with rating_blocks(train, rank=5) as blocks_by_kind:
        movie_blocks = blocks_by_kind["movie"]
        sizes = [row.n_ratings for row in movie_blocks.packed.collect()]
        assert movie_blocks.has_slices and not blocks_by_kind["user"].has_slices
        assert sum(sizes) == 6000 and max(sizes) < 300

        vectors = spark.range(9).selectExpr("int(id) AS block")
        step = movie_blocks.meet(
            vectors, lambda _, block_vectors: block_vectors, "block int"
        )
        cogroup = step._jdf.queryExecution().executedPlan().initialPlan()
        assert (
            "Exchange"
            not in cogroup.left().toString().partition("InMemoryTableScan")[0]
        )
        assert cogroup.right().toString().count("Exchange") == 1


def test_als_step_shuffles_packed_payloads_instead_of_one_row_per_vector(spark):
    train = make_clustered_ratings(spark, 100, 20, 4)
    one_iter_rows, two_iter_rows = (
        measure_shuffle_writes(
            spark, lambda n=n: als.fit_als(train, als.AlsSettings(iterations=n))
        )[0]
        for n in (1, 2)
    )
    assert 0 < two_iter_rows - one_iter_rows < 100


def test_solve_vectors_does_not_shuffle_normal_equations_per_rating(spark):
    ratings = make_clustered_ratings(spark, 200, 8, 8)
    rank = 10
    model = als.fit_als(ratings, als.AlsSettings(rank=rank, iterations=1))
    repartitioned = ratings.repartition(16, "movie_id")
    _, n_bytes = measure_shuffle_writes(
        spark, als.solve_vectors(repartitioned, model, "user").collect
    )
    assert n_bytes < ratings.count() * 8 * rank * 3


def test_empty_training_set_falls_back_to_cold_user(spark):
    train = spark.createDataFrame([], RATINGS)
    requests = spark.createDataFrame([(1, 2)], PAIR_SCHEMA)
    predictions = als.predict_als_with_fallback(als.fit_als(train), train, requests)
    assert_same_rows(predictions, [(1, 2, None, "cold_user")])
