import random
from datetime import timedelta

import pytest

from corate.sources import store as store_module
from corate.sources.store import Store, Table
from tests.support import assert_same_rows

KEYED_TABLE = Table("values", "id bigint, value string", ("id",))
APPEND_TABLE = Table("log", "id bigint, value string")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), KEYED_TABLE.schema
    ).coalesce(1)


@pytest.mark.parametrize("rewrite_share", [0, 1000], ids=["rewriting", "folding"])
def test_upserts_and_deletes_survive_compaction(
    spark, rows, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(store_module, "FOLD_FOLDERS", 3)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", rewrite_share)
    rng = random.Random(0)
    store = Store(spark, str(tmp_path))
    expected = {key: "first" for key in range(10)}
    with store.transaction():
        store.replace(KEYED_TABLE, rows(*expected.items()))
    for step in range(7):
        keys = rng.sample(range(14), 6)
        upserts, deletes = {key: f"step {step}" for key in keys[:4]}, dict.fromkeys(
            keys[4:]
        )
        with store.transaction():
            store.upsert(KEYED_TABLE, rows(*upserts.items()), rows(*deletes.items()))
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert_same_rows(
            Store(spark, str(tmp_path)).read(KEYED_TABLE), expected.items()
        )


def test_failed_transaction_rolls_back_tables_and_metadata(spark, rows, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.replace(KEYED_TABLE, rows((1, "old")))
    with pytest.raises(InterruptedError), store.transaction():
        store.upsert(KEYED_TABLE, rows((1, "new")))
        store.append(APPEND_TABLE, rows((1, "new")))
        store.notes["step"] = 1
        assert_same_rows(store.read(KEYED_TABLE), [(1, "new")])
        assert_same_rows(Store(spark, str(tmp_path)).read(KEYED_TABLE), [(1, "old")])
        raise InterruptedError
    for reader in (store, Store(spark, str(tmp_path))):
        assert_same_rows(reader.read(KEYED_TABLE), [(1, "old")])
        assert (
            reader.read(APPEND_TABLE).isEmpty()
            and not reader.has(APPEND_TABLE)
            and not reader.notes
        )


def test_reads_are_snapshot_isolated(spark, rows, tmp_path):
    store = Store(spark, str(tmp_path))
    snapshots = []
    for value in ("old", "new"):
        with store.transaction():
            store.replace(KEYED_TABLE, rows((1, value)))
        snapshots.append(store.read(KEYED_TABLE))
    assert [snapshot.first().value for snapshot in snapshots] == ["old", "new"]


def test_second_concurrent_writer_fails_to_commit(spark, rows, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.transaction():
        first_writer.append(APPEND_TABLE, rows((1, "first")))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.append(APPEND_TABLE, rows((2, "second")))
    assert_same_rows(Store(spark, str(tmp_path)).read(APPEND_TABLE), [(1, "first")])


def test_appends_are_compacted_into_fewer_directories(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLD_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.replace(APPEND_TABLE, rows((0, "row")))
        for row_id in range(1, 6):
            store.append(APPEND_TABLE, rows((row_id, "row")))
    assert_same_rows(store.read(APPEND_TABLE), [(row_id, "row") for row_id in range(6)])
    assert (
        len({file.rpartition("/")[0] for file in store.read(APPEND_TABLE).inputFiles()})
        == 3
    )


def test_write_outside_transaction_raises(spark, rows, tmp_path):
    with pytest.raises(RuntimeError, match="transaction"):
        Store(spark, str(tmp_path)).append(APPEND_TABLE, rows((1, "lost")))


def test_writer_removes_only_its_own_superseded_directories(spark, rows, tmp_path):
    for values in (["earlier run"], ["superseded", "current"]):
        store = Store(spark, str(tmp_path), retention=timedelta(0))
        for value in values:
            with store.transaction():
                store.replace(KEYED_TABLE, rows((1, value)))
    on_disk_df = spark.read.parquet(f"{tmp_path}/{KEYED_TABLE.name}/*")
    assert_same_rows(on_disk_df, [(1, "earlier run"), (1, "current")])
    (superseded_dir,) = store.superseded_folders()
    assert_same_rows(spark.read.parquet(superseded_dir), [(1, "earlier run")])


def test_small_batch_lookup_prunes_bucketed_table_scan(spark, rows, tmp_path):
    table = KEYED_TABLE._replace(layout=("id",))
    store = Store(spark, str(tmp_path))
    batch_df = rows((7, "new"), (123_456, "new"))
    with store.transaction():
        store.replace(table, spark.range(1_000_000).selectExpr("id", "'old' AS value"))
    pruned_df = store.read(table, near=batch_df)
    assert {7, 123_456} <= {row.id for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000

    with store.transaction():
        store.upsert(table, rows((7, "new")), deleted=rows((123_456, None)))
    assert_same_rows(
        store.read(table, near=batch_df).join(batch_df, "id", "left_semi"), [(7, "new")]
    )


@pytest.fixture
def few_small_buckets(monkeypatch):
    monkeypatch.setattr(store_module, "BUCKETS", 4)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 4096)
    monkeypatch.setattr(store_module, "MOST_NAMED_BUCKETS", 64)


@pytest.mark.parametrize("write", [Store.replace, Store.append])
def test_bucket_count_grows_with_table_size(
    spark, rows, tmp_path, few_small_buckets, write
):
    table = APPEND_TABLE._replace(layout=("id",))
    store = Store(spark, str(tmp_path))
    with store.transaction():
        write(store, table, rows((-1, "first")))
    assert store.buckets(table) == 4
    with store.transaction():
        write(
            store,
            table,
            spark.range(20_000).selectExpr("id", "sha1(string(id)) AS value"),
        )

    reader = Store(spark, str(tmp_path))
    returned_ids = {
        row.id for row in reader.read(table, near=spark.range(50)).collect()
    }
    assert set(range(50)) <= returned_ids and len(returned_ids) < 2000
    n_rows = 20_000 + (write is Store.append)
    assert (
        reader.read(table).count()
        == reader.read(table, near=spark.range(200)).count()
        == n_rows
    )


def test_upsert_uses_committed_bucket_count_after_rollback(
    spark, rows, tmp_path, few_small_buckets
):
    table = KEYED_TABLE._replace(layout=("id",))
    store = Store(spark, str(tmp_path))
    values_df = spark.range(100_000).selectExpr("id", "sha1(string(id)) AS value")
    with store.transaction():
        store.replace(table, values_df.filter("id < 5000"))
    committed_buckets = store.buckets(table)
    with pytest.raises(InterruptedError), store.transaction():
        store.replace(table, values_df)
        assert store.buckets(table) > committed_buckets > 4
        raise InterruptedError
    with store.transaction():
        store.upsert(table, rows((7, "new")), deleted=rows((8, None)))
    batch_df = spark.range(7, 9)
    assert_same_rows(
        store.read(table, near=batch_df).join(batch_df, "id", "left_semi"), [(7, "new")]
    )
