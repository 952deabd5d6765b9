"""Tests for request batches that need most of the training snapshot."""

from corate.operators.predictors import predict_user_cf
from corate.plans.tiling import TILE_ROWS_SETTING
from corate.sources.store import Store
from corate.streaming import frozen, serving
from tests.support import (
    PAIR_SCHEMA,
    assert_same_rows,
    make_clustered_ratings,
    settings,
)


def test_large_batch_reads_snapshot_without_copying(spark, tmp_path):
    ratings = make_clustered_ratings(spark, 60, 8, 6)
    is_requested = "hash(movie_id, user_id) % 3 = 0"
    train = ratings.filter(f"NOT {is_requested}")
    requests = ratings.filter(is_requested).drop("rating")
    requests.write.parquet(f"{tmp_path}/requests")
    stream = spark.readStream.schema(PAIR_SCHEMA).parquet(f"{tmp_path}/requests")
    with settings(spark, {TILE_ROWS_SETTING: "8"}):
        store = Store(spark, f"{tmp_path}/store")
        serving.start_user_cf_scoring(store, train, stream).awaitTermination()
        store = Store(spark, store.path)
        required = frozen.select_required_ratings(store, requests, "user_id")
        assert set(required.inputFiles()) == set(
            store.read(frozen.TRAINING_BY_MOVIE).inputFiles()
        )
        assert (
            frozen.select_required_ratings(
                store, requests.filter("user_id < 8"), "user_id"
            ).count()
            < 48
        )
    assert_same_rows(store.read(serving.PREDICTIONS), predict_user_cf(train, requests))
