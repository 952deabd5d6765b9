import random
from collections import Counter

import pytest

from corate.llm import build_prefix_trie
from corate.llm.conversation_reports import trie_report
from tests.llm.corpus import prose, load_sample_rows, add_conflicting_columns
from tests.llm.dialogues import (
    TURN_SCHEMA,
    reference_trie_report,
    group_by_conversation,
    sha256,
)
from tests.support import assert_same_rows, to_tuples

# All chat turns in this file are synthetic test data.
GREETING_ROWS = [
    (7, 0, "user", "hello there"),
    (7, 1, "assistant", "hi"),
    (3, 0, "user", "hello there"),
    (3, 1, "assistant", "good day to you"),
    (10, 5, "user", "hello there"),
    (9, 0, "user", "hello there"),
]


def make_branching_rows(n_conversations: int, seed: int) -> list[tuple]:
    """Generate low-cardinality turns so duplicates, shared prefixes and early endings are common."""
    rng = random.Random(seed)
    return [
        (
            conv_id * 40_000,
            turn,
            "user",
            rng.choices(["a", "b c", "d e f"], [6, 2, 1])[0],
        )
        for conv_id in range(-n_conversations // 2, n_conversations // 2)
        for turn in range(rng.randint(1, 6))
    ]


def test_matches_hand_computed_trie(spark):
    conv_ids_df = spark.createDataFrame([(12,), (3,)], "conv_id long")
    expected = [
        (3, 0, None, 5, 1, 2, 6, sha256("12")),
        (3, 1, 3, 4, 2, 2, 6, sha256("9,10")),
        (3, 2, 3, 1, 0, 1, 0, sha256("3")),
        (7, 2, 3, 1, 0, 1, 0, sha256("7")),
    ]
    assert_same_rows(
        trie_report(spark.createDataFrame(GREETING_ROWS, TURN_SCHEMA), conv_ids_df),
        expected,
    )


def test_sample_conversations_match_reference(spark, medium_dir):
    rows = load_sample_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    report_df = trie_report(spark.read.parquet(f"{medium_dir}/conversations.parquet"))
    assert_same_rows(report_df, reference_trie_report(group_by_conversation(rows)))


def test_handles_nodes_and_duplicates_spanning_partitions(spark, many_partitions):
    rows = make_branching_rows(400, seed=1)
    report_df = trie_report(spark.createDataFrame(rows, TURN_SCHEMA))
    assert_same_rows(report_df, reference_trie_report(group_by_conversation(rows)))


def test_multi_pass_merge_with_snapshots_of_growing_conversation(
    spark, many_partitions
):
    rows = make_branching_rows(120, seed=2)
    rows += [
        (n, turn, "user", f"step {turn}") for n in range(1, 60) for turn in range(n)
    ]
    nodes_df, terminals_df = build_prefix_trie(
        spark.createDataFrame(rows, TURN_SCHEMA), fan_in=2
    )
    conversations = group_by_conversation(rows)
    expected = [node[:-1] for node in reference_trie_report(conversations)]
    assert_same_rows(nodes_df.drop("node_id", "parent_id"), expected)
    depths_df = terminals_df.join(
        nodes_df.select("node_id", "depth"), "node_id"
    ).select("conv_id", "depth")
    assert dict(to_tuples(depths_df)) == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize("part_turns", [1, 3])
def test_processes_skewed_conversation_in_chunks(spark, many_partitions, part_turns):
    rows = make_branching_rows(200, seed=3)
    hot_turns = [
        (turn, "user", "a" if turn % 7 else "b c") for turn in range(len(rows))
    ]
    # Other conversations share its prefix, then end or diverge at or next to chunk boundaries.
    for conv_id, length in (
        (5, len(hot_turns)),
        (1, 90),
        (2, 91),
        (7, 90),
        (8, 119),
        (3, 120),
    ):
        rows += [(conv_id, *turn) for turn in hot_turns[:length]]
    rows += [
        (conv_id, 1000 + turn, "user", "off we go")
        for conv_id in (3, 8)
        for turn in range(7)
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    expected = reference_trie_report(group_by_conversation(rows))
    assert_same_rows(trie_report(turns_df, part_turns=part_turns), expected)


def test_parent_ids_are_consistent_across_chunk_boundaries(spark):
    turns_df = spark.createDataFrame(make_branching_rows(100, seed=4), TURN_SCHEMA)
    rows = build_prefix_trie(turns_df, part_turns=2).nodes.collect()
    nodes_by_id = {row.node_id: row for row in rows}
    child_counts = Counter(row.parent_id for row in rows)
    assert len(nodes_by_id) == len(rows) and child_counts[None] == 1
    assert all(child_counts[row.node_id] == row.n_children for row in rows)
    assert all(
        nodes_by_id[row.parent_id].depth == row.depth - 1 for row in rows if row.depth
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(200_000, 1)
    rows = [
        (1, None, None, None),
        (2, 4, "", ""),
        (None, 0, "user", "lost"),
        *GREETING_ROWS[:1] * 3,
    ]
    rows += [
        (3, 0, "a:b", "c"),
        (4, 0, "a", "b:c"),
        (5, 0, "user", "y"),
        (5, 0, "assistant", "x"),
    ]
    rows += [
        (-(2**63), 0, "user", long_text),
        (2**63 - 1, 0, "user", long_text),
        (6, 0, "user", long_text + "!"),
    ]
    rows += [(8, 1, "user", "second"), (8, None, "user", "hello there")]
    rows += [(9, turn, "user", "again") for turn in range(300)]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "path", "depth", "turns", "words"
    )
    assert_same_rows(
        trie_report(turns_df), reference_trie_report(group_by_conversation(rows))
    )


def test_handles_empty_input_and_rejects_invalid_fan_in(spark):
    turns_df = spark.createDataFrame([], TURN_SCHEMA)
    assert trie_report(turns_df).count() == 0
    with pytest.raises(ValueError):
        build_prefix_trie(turns_df, fan_in=1)
