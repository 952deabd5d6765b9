import math

import numpy as np

from corate.llm import top_inner_products, top_scores
from corate.llm.queries import nearest_embeddings
from corate.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.llm.corpus import load_sample_rows, add_conflicting_columns
from tests.support import assert_same_rows, run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    def quantize_valid(rows):
        for vec_id, vector in rows:
            if None not in (vec_id, vector, *(vector or ())) and all(
                map(math.isfinite, vector)
            ):
                yield vec_id, [math.floor(256 * x) for x in vector]

    def clamped_dot(a, b):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    for query_id, query in quantize_valid(queries):
        scores = [
            (-clamped_dot(query, v), other_id)
            for other_id, v in quantize_valid(candidates)
            if other_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def assert_matches_brute_force(spark, queries, candidates, k, **options):
    dfs = (spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries, candidates))
    dfs = (add_conflicting_columns(df, "vector", "score", "row_no") for df in dfs)
    actual = top_inner_products(*dfs, k, **options)
    assert_same_rows(actual, brute_force_top_k(queries, candidates, k))


def test_nearest_embeddings_match_sql_and_brute_force(spark, medium_dir):
    expected = run_sql(NEAREST_EMBEDDINGS, medium_dir, tables=["embeddings"])
    actual = nearest_embeddings(spark, medium_dir).collect()
    assert_same_rows(actual, expected)
    rows = load_sample_rows(medium_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        actual, brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    )


def test_shuffle_size_scales_linearly_and_broadcast_size_is_bounded(spark, monkeypatch):
    map_batches = top_scores.map_batches
    broadcast = spark.sparkContext.broadcast
    shuffle_bytes, batch_sizes = [], []

    def spy_map_batches(candidates, schema, func):
        assert (
            "Exchange" not in candidates._jdf.queryExecution().executedPlan().toString()
        )
        output_df = map_batches(candidates, schema, func)
        shuffle_bytes[-1] += output_df.toArrow().nbytes
        return output_df

    def spy_broadcast(batch):
        batch_sizes.append(len(batch.ids))
        return broadcast(batch)

    monkeypatch.setattr(top_scores, "map_batches", spy_map_batches)
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    for n_rows in (1000, 4000):
        embedding_expr = (
            "transform(sequence(1, 8), n -> hash(id, n) / 1e10) AS embedding"
        )
        vectors = spark.range(n_rows).selectExpr("id AS vec_id", embedding_expr)
        shuffle_bytes.append(0)
        queries = vectors.filter("vec_id % 50 = 0")
        top_inner_products(queries, vectors, block_rows=16, batch_bytes=335_000)
    assert batch_sizes == [20, 40, 40] and 3 < shuffle_bytes[1] / shuffle_bytes[0] < 5


def test_handles_ties_and_edge_case_vectors_across_tiles(spark):
    vectors = np.random.default_rng(0).integers(-3, 4, (150, 4)) / 8
    rows = [
        (n, [0.4] * 4 if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan] * 4,
        [-math.inf] * 4,
        [0.3],
        [0.1] * 6,
    ]
    rows += [*enumerate(edge_cases, 200), (None, [9.0] * 4), rows[7], rows[7]]
    assert_matches_brute_force(
        spark, rows[:20] + rows[-11:], rows, k=5, block_rows=16, batch_bytes=140_000
    )


def test_handles_large_components_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1e6 + 1 / 256, 3.0]),
        (2, [1e6, -1 / 256]),
        (3, [-1e30, 0.5]),
        (4, [1e30, 0.0]),
    ]
    assert_matches_brute_force(spark, rows, rows, k=9)


def test_returns_no_rows_for_empty_inputs_or_self_match(spark):
    single_row = [(1, [1.0])]
    for queries, candidates in (
        ([], single_row),
        (single_row, []),
        (single_row, single_row),
    ):
        assert_matches_brute_force(spark, queries, candidates, k=5)
