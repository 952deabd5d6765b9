import random
from collections import Counter

import pytest

from corate.operators.graph import connected_components, dense_core
from corate.queries import matrix
from corate.queries.inputs import load_clean_pairs, load_clean_ratings
from tests.support import RATINGS, assert_same_rows, group_by_key, to_tuples


def components(edges):
    node_sets = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in node_sets if nodes & edge]
        node_sets = [nodes for nodes in node_sets if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return node_sets


def reference_k_core(rows, min_degree):
    while True:
        user_degrees, movie_degrees = (
            Counter(row[col] for row in rows) for col in (0, 1)
        )
        remaining = [
            row
            for row in rows
            if min(user_degrees[row[0]], movie_degrees[row[1]]) >= min_degree
        ]
        if remaining == rows:
            return rows
        rows = remaining


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(-(2**63), leaf) for leaf in range(1000, 1200)]
    edges += [(rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(50)] + [
        (-7, -7)
    ]
    labels = connected_components(spark.createDataFrame(edges, "id_a long, id_b long"))
    nodes_by_label = group_by_key(to_tuples(labels.select("label", "id")))
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, components(edges))
    )


def test_rating_graph_components(spark, awkward_dir):
    edges = [
        (("user", u), ("movie", m))
        for u, m in to_tuples(load_clean_pairs(spark, awkward_dir))
    ]
    expected = []
    for nodes in components(edges):
        users = [node_id for kind, node_id in nodes if kind == "user"]
        n_edges = sum(user in nodes for user, _ in edges)
        expected.append((min(users), len(users), len(nodes) - len(users), n_edges))
    assert len(expected) > 2
    assert_same_rows(matrix.rating_graph_components(spark, awkward_dir), expected)


def test_dense_core_matches_reference_k_core_and_is_idempotent(spark, awkward_dir):
    expected = reference_k_core(to_tuples(load_clean_ratings(spark, awkward_dir)), 5)
    core = matrix.dense_rating_core(spark, awkward_dir)
    assert expected
    assert_same_rows(core, expected)
    assert_same_rows(dense_core(core), expected)


@pytest.mark.parametrize("square", [[], [(0, 0), (0, -1), (-1, 0), (-1, -1)]])
def test_dense_core_prunes_entire_chain(spark, square):
    chain = [(user, user + step) for user in range(1, 6) for step in (-1, 0)]
    ratings = spark.createDataFrame([(*pair, 3.0) for pair in square + chain], RATINGS)
    assert_same_rows(dense_core(ratings, 2), [(*pair, 3.0) for pair in square])
