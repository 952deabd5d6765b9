"""Build a trie of shared conversation prefixes to measure what a prefix cache would save.

Only each turn's digest and word count are shuffled. A range sort puts the conversations in trie
order and partitions them into even runs, even when many share a first turn or are duplicates. Each
task aggregates its run bottom-up with ``peel``. Nodes it cannot finalize lie on the run's two
boundary paths, which are merged with those of neighbouring runs in passes until one run remains.

Long conversations are split into parts so that they also spread across tasks. Each part after the
first is rooted at a stub, a placeholder for all preceding turns. Stubs are aggregated first, and
their sums are propagated to the last nodes of the preceding parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    isnull,
    octet_length,
    sort_array,
    struct,
)

from corate.llm.columns import digest, word_count
from corate.llm.conversations import (
    collect_ordered_turns,
    split_by_length,
    normalize_turns,
    with_turn_position,
)
from corate.llm.peeling import SUM_COLUMNS, peel, prefix_ids
from corate.llm.tasks import map_batches, map_groups, with_arrow_columns
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize

PART_TURNS = 128

_PART_KEYS = ["conv_id", "part"]
_BRANCH_COLUMNS = ["path", "words", "part", "tallies"]
_SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_NUMERIC_COLUMNS = ["conv_id", "depth", "parent_conv_id", *SUM_COLUMNS, "part"]
_PEEL_RESULT_SCHEMA = (
    "node struct<node_id: binary, parent_id: binary, is_awaited: boolean, "
    f"{': bigint, '.join(_NUMERIC_COLUMNS)}: bigint>, "
    "border struct<path: binary, words: array<bigint>, part: bigint, tallies: array<bigint>>, "
    "run bigint"
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns.

    ``ends`` maps each ``conv_id`` to its terminal ``node_id``. A node's members are the
    conversations that start with its prefix. ``nodes`` has ``node_id, parent_id`` and:

    * ``conv_id``: the smallest id among its members;
    * ``depth``: its number of turns;
    * ``parent_conv_id``: its parent's ``conv_id``, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: counts of members, children and subtree leaves;
    * ``saved_tokens``: the words in its subtree that members after the first need not repeat.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    fan_in: int = 1024,
    part_turns: int = PART_TURNS,
) -> PrefixTrie:
    """Build the trie from ``conv_id, turn, role, text`` rows, matching turns on role and full text.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by text hash.
    Duplicate rows count as separate turns. A null role or text is treated as empty, rows with a
    null ``conv_id`` and extra columns are ignored, and empty input produces no nodes. Ids in
    ``conv_ids`` that have no turns end at the root. A row holds up to ``part_turns`` turns, at 24
    bytes each regardless of text length, and a task merges ``fan_in`` runs. Neither setting affects
    the result, except for the ids of deep nodes.
    """
    if fan_in < 2 or part_turns < 1:
        raise ValueError(
            "A task must join at least two runs, and a part hold at least one turn."
        )
    digests = materialize(_hash_turns(normalize_turns(turns, conv_ids)))
    short_convs, long_convs = split_by_length(digests, part_turns - 1)
    paths = _build_paths(short_convs.selectExpr("*", "0L AS part", "false AS goes_on"))
    if long_convs is not None:
        paths = paths.unionByName(_split_into_parts(long_convs, part_turns))
    paths = materialize(
        paths.withColumns({name: expr("0L") for name in _SUBTREE_SUM_COLUMNS})
    )
    nodes = (
        _peel_all(paths, fan_in)
        if long_convs is None
        else _peel_parts(paths, fan_in, part_turns)
    )
    ends = paths.filter("NOT goes_on").select(
        "conv_id", digest("path").alias("node_id")
    )
    return PrefixTrie(nodes.drop("part"), ends)


def _hash_turns(turns: DataFrame) -> DataFrame:
    turn_digest = digest(concat_ws(":", octet_length("role"), "role", "text")).alias(
        "digest"
    )
    return turns.select(
        "conv_id", "turn", "role", turn_digest, word_count("text").alias("words")
    )


def _build_paths(digests: DataFrame) -> DataFrame:
    return (
        digests.groupBy(*_PART_KEYS, "goes_on")
        .agg(collect_ordered_turns("role", "digest", "words").alias("turns"))
        .selectExpr(
            *_PART_KEYS,
            "goes_on",
            "unhex(array_join(transform(turns, turn -> hex(turn.digest)), '')) AS path",
            "array_prepend(turns.words, 0L) AS words",
        )
    )


def _split_into_parts(digests: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts and return their paths, as built by ``_build_paths``.

    Every part after the first starts with a zero-word stub. A full part is always followed by
    another, possibly empty, so a stub has the same members as the last node of the preceding part.
    """
    positioned = with_turn_position(digests, "role", "digest")
    sentinels = positioned.filter("position = 0").selectExpr(
        "conv_id", "group_rows AS position"
    )
    sentinels = sentinels.withColumn("group_rows", col("position"))
    part_rows = positioned.unionByName(sentinels, allowMissingColumns=True).selectExpr(
        "*",
        f"position div {part_turns} AS part",
        f"position div {part_turns} < group_rows div {part_turns} AS goes_on",
    )
    parts = materialize(_build_paths(part_rows))

    part_digests = sort_array(
        collect_list(struct("part", digest("path").alias("link")))
    )["link"]
    chains = parts.filter("goes_on").groupBy("conv_id").agg(part_digests.alias("chain"))
    stubs = with_arrow_columns(
        chains, "stubs array<binary>", _compute_stub_digests, "chain"
    )
    stubs = materialize(
        stubs.selectExpr("conv_id", "posexplode(stubs) AS (part, stub)")
    )
    prefixed_cols = {
        "path": concat("stub", "path"),
        "words": expr("array_prepend(words, 0L)"),
    }
    later_parts = (
        parts.filter("part > 0")
        .join(stubs, _PART_KEYS)
        .withColumns(prefixed_cols)
        .drop("stub")
    )
    return parts.filter("part = 0").unionByName(later_parts)


def _compute_stub_digests(chains: pa.Array) -> list:
    return [[list(prefix_ids(b"".join(chain))) for chain in chains.to_pylist()]]


def _peel_parts(paths: DataFrame, fan_in: int, part_turns: int) -> DataFrame:
    """Build the trie nodes for conversations that were split into parts.

    A stub's subtree sums are attributed to its member with the smallest ``conv_id``. That
    conversation passes through every ancestor of the stub, so each counts the sums exactly once.
    """
    stubs = materialize(_peel_all(paths.filter("part > 0"), fan_in).filter("depth = 1"))
    reverse_part_window = Window.partitionBy("conv_id").orderBy(desc("part"))
    stub_sums = stubs.selectExpr("conv_id", "part - 1 AS part", *_SUBTREE_SUM_COLUMNS)
    non_final_parts = paths.filter("goes_on").drop(*_SUBTREE_SUM_COLUMNS)
    subtree_sums = (
        non_final_parts.join(stub_sums, _PART_KEYS, "left")
        .select(
            *_PART_KEYS,
            *(
                F.sum(name).over(reverse_part_window).alias(name)
                for name in _SUBTREE_SUM_COLUMNS
            ),
        )
        .fillna(0)
    )
    paths = paths.filter("NOT goes_on").unionByName(
        non_final_parts.join(materialize(subtree_sums), _PART_KEYS)
    )

    deep_nodes = _peel_all(paths.filter("part > 0"), fan_in).filter("depth > 1")
    deep_nodes = deep_nodes.withColumn(
        "depth", expr(f"part * {part_turns} + depth - 1")
    )
    nodes = _peel_all(paths.filter("part = 0"), fan_in).unionByName(deep_nodes)
    is_part_end = expr(f"depth > 0 AND depth % {part_turns} = 0")
    stub_nodes = stubs.selectExpr(
        "conv_id", f"part * {part_turns} AS depth", "node_id", "n_children"
    )
    merged_nodes = (
        nodes.filter(is_part_end)
        .drop("node_id", "n_children")
        .join(stub_nodes, ["conv_id", "depth"])
    )
    return nodes.filter(~is_part_end).unionByName(merged_nodes)


def _peel_all(paths: DataFrame, fan_in: int) -> DataFrame:
    """Build the trie nodes for ``paths``.

    A path that continues in a later part does not end in a leaf; it contributes the subtree sums of
    the later parts instead.
    """
    tally = expr(
        "array(size(words) - 1L, conv_id, 1, int(goes_on), n_leaves, saved_tokens)"
    )
    branches = (
        paths.orderBy("path", "conv_id")
        .withColumn("tallies", tally)
        .select(_BRANCH_COLUMNS)
    )
    passes = [materialize(map_batches(branches, _PEEL_RESULT_SCHEMA, _peel_partition))]

    (max_run,) = passes[0].agg(F.max("run")).first()
    while len(passes) == 1 or max_run:
        max_run = (max_run or 0) // fan_in
        boundaries = (
            passes[-1]
            .dropna(subset="run")
            .selectExpr(f"run div {fan_in} AS run", "border.*")
        )
        merge_runs = partial(_peel_boundaries, has_neighbours=max_run > 0)
        passes.append(
            materialize(map_groups(boundaries, "run", _PEEL_RESULT_SCHEMA, merge_runs))
        )
    nodes = reduce(DataFrame.union, passes).filter(isnull("run")).select("node.*")
    return _resolve_pending_parents(nodes)


def _peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Peel batches in order, prepending the two boundary branches carried over from earlier ones."""
    carryover = []
    for batch in batches:
        nodes, *carryover = peel(
            pa.concat_batches([*carryover, batch]), has_neighbours=True
        )
        yield _node_rows(nodes)
    for boundaries in carryover:
        yield _boundary_rows(boundaries, TaskContext.get().partitionId())


def _peel_boundaries(batch: pa.RecordBatch, has_neighbours: bool) -> Iterator[tuple]:
    for run in pc.unique(batch["run"]).to_pylist():
        branches = (
            batch.filter(pc.equal(batch["run"], run))
            .select(_BRANCH_COLUMNS)
            .sort_by("path")
        )
        nodes, boundaries = peel(branches, has_neighbours)
        yield from (_node_rows(nodes), _boundary_rows(boundaries, run))


def _node_rows(nodes: pa.RecordBatch) -> tuple:
    return nodes.to_struct_array(), pa.nulls(len(nodes)), pa.nulls(len(nodes))


def _boundary_rows(boundaries: pa.RecordBatch, run: int) -> tuple:
    return (
        pa.nulls(len(boundaries)),
        boundaries.to_struct_array(),
        [run] * len(boundaries),
    )


def _resolve_pending_parents(nodes: DataFrame) -> DataFrame:
    """Backfill ``parent_conv_id`` for nodes that were finalized before their parent."""
    parents = nodes.filter("is_awaited").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    unresolved = nodes.filter(isnull("parent_conv_id")).drop("parent_conv_id")
    resolved = lookup_join(
        unresolved, materialize(parents), "parent_id", "node_id", "left"
    )
    return (
        nodes.dropna(subset="parent_conv_id").unionByName(resolved).drop("is_awaited")
    )
