"""Apply a stream's micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corate.operators.cleaning import is_valid_rating
from corate.plans.scratch import new_scratch_path
from corate.sources.store import Store

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` in one transaction per micro-batch. A store supports only one stream.

    Without a trigger ``interval`` such as "1 minute", the query processes the available data and
    stops. The batch id is committed with the tables, so a committed batch that Spark replays after
    a restart is skipped. ``prepare`` is applied while the batch's rows are still in source order.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction():
            # Consume the batch exactly once, even if skipped, so Spark commits the stream's state.
            batch_df = prepare(batch_df) if prepare else batch_df
            path = new_scratch_path(store.spark)
            batch_df.write.parquet(path)
            if batch_id > store.notes.get("batch_no", -1):
                apply_batch(store.spark.read.schema(batch_df.schema).parquet(path))
                store.notes["batch_no"] = batch_id

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.path}/stream")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start()


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Filter out invalid events and deduplicate the rest.

    Deduplication state is kept indefinitely, so the result is independent of arrival order. If the
    feed is known to be roughly ordered, add a watermark on ``received_at`` to bound the state. A
    duplicate has the same ``received_at`` as its original, so it is dropped however late it is.
    """
    return feed.filter(is_valid_rating()).dropDuplicates(["event_id", "received_at"])


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for streams started in the block, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
