"""Check that ``repeat_groups`` does not collect its repeat lists to the driver for a broadcast."""

from corate.llm.repeats import repeat_groups
from corate.plans import scratch
from tests.support import settings


def test_repeat_lists_are_not_auto_broadcast_based_on_file_size(spark, monkeypatch):
    original_store, plans = scratch._store, []

    def record_plan(df, path):
        if {"branch", "digest", "repeats"} <= set(df.columns):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", record_plan)
    docs = spark.createDataFrame(
        [(1, "xabcdefy"), (2, "zabcdefw")], "doc_id long, text string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        actual = repeat_groups(docs, 4).collect()
    assert sorted(row[1:] for row in actual) == [(6, 1, 1), (6, 2, 1)]
    assert plans and not any("Inner, Build" in plan for plan in plans)
