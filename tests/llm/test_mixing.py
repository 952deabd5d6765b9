import math
import random
from collections import Counter, defaultdict

import pytest

from corate.llm import MixSettings, mix_sources, with_copy_counts
from corate.llm.queries import source_mix
from corate.plans.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    load_sample_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import settings, to_tuples

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return sizes, targets


def assert_meets_targets(result_rows, input_rows):
    sizes, targets = reference_targets(input_rows)
    by_source = defaultdict(list)
    for row in result_rows:
        by_source[row.source].append(row)
    assert len(result_rows) == len(input_rows)
    for source, source_rows in by_source.items():
        assert all(
            row.source_size == sizes[source] and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_sample_corpus_meets_targets_without_python_udfs(spark, medium_dir):
    mix_df = source_mix(spark, medium_dir)
    result_rows = mix_df.collect()
    assert_meets_targets(
        result_rows,
        load_sample_rows(medium_dir, "documents", "doc_id", "text", "source"),
    )
    assert all(row.taken == row.size * row.copies for row in result_rows)
    assert "Python" not in mix_df._jdf.queryExecution().executedPlan().toString()


def test_handles_skew_capped_sources_and_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "Z", "é", "", None, "rare"], [60, 10, 10, 10, 10, 1], k=1500
    )
    rows = [(n, "w " * rng.randint(1, 99), source) for n, source in enumerate(sources)]
    rows += [(*row, "odd") for row in EDGE_CASE_ROWS] + [(7000, None, "mute")]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOC_SCHEMA), "size", "Target", "weight"
    )
    result_rows = with_copy_counts(docs_df).collect()
    assert_meets_targets(result_rows, rows)
    assert {row.copies for row in result_rows if row.source == "rare"} == {3}
    assert {row.copies for row in result_rows if not row.size} == {0}
    assert {(row.weight, row.key, row["a.b"]) for row in result_rows} == {
        ("extra",) * 3
    }

    hot_rows = [row for row in result_rows if row.source == "hot"]
    multipliers = [math.log(row.rate) / row.size for row in hot_rows]
    assert min(multipliers) == pytest.approx(max(multipliers)) and max(multipliers) < 0
    assert sum(row.rate * row.size for row in hot_rows) == pytest.approx(
        hot_rows[0].target, rel=2e-4
    )
    assert all(abs(row.copies - row.rate) < 1 for row in result_rows)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_sources(docs_df.repartition(5))
        assert mixed_df.columns == docs_df.columns
        copy_counts = Counter(row[:3] for row in to_tuples(mixed_df))
    assert copy_counts == Counter(
        row[:3] for row in result_rows for _ in range(row.copies)
    )


def test_explicit_source_weights_without_length_bias(spark):
    rows = [(n, "w " * (1 + n % 30), "abc"[n // 300]) for n in range(900)]
    mix_settings = MixSettings({"a": 1, "b": 5}, budget=1, length_tilt=0)
    result_df = with_copy_counts(
        materialize(spark.createDataFrame(rows, SOURCE_DOC_SCHEMA)), mix_settings
    )
    rates = dict(to_tuples(result_df.select("source", "rate").distinct()))
    assert rates == pytest.approx({"a": 0.5, "b": 2.5, "c": 0}, rel=1e-3)


def test_handles_empty_input(spark):
    assert mix_sources(spark.createDataFrame([], SOURCE_DOC_SCHEMA)).count() == 0
