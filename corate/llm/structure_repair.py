"""Detect structural faults in conversations and repair them with minimum-cost edits.

Short conversations need a single shuffle. Long ones are range-sorted and split into parts that are
aligned in parallel; only a few candidate costs per part are collected in one task to combine them.
Texts stay in the JVM: the alignment receives just a role initial and a fault code per turn.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    when,
)

from corate.llm.alignment import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    align,
    align_part,
    choose_candidates,
)
from corate.llm.columns import WHITESPACE, digest
from corate.llm.conversations import (
    collect_ordered_turns,
    split_by_length,
    normalize_turns,
    with_turn_position,
)
from corate.llm.tasks import with_arrow_columns
from corate.plans.scratch import materialize

PART_TURNS = 1024

_FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_PART_KEYS = ["conv_id", "part"]
_STEPS_SCHEMA = "steps array<struct<origin: int, role: string>>"
_CANDIDATES_SCHEMA = (
    "ways array<struct<audit: string, before: string, after: string, cost: bigint>>"
)


def repair_conversations(
    turns: DataFrame, conv_ids: DataFrame | None = None, part_turns: int = PART_TURNS
) -> DataFrame:
    """Diagnose and repair conversations given as ``conv_id, turn, role, text`` rows.

    * ``gaps``: count of numbers missing between the first and last ``turn``; null on 64-bit
      overflow.
    * ``blank``, ``duplicate``, ``truncated``: counts of turns that have no words, repeat an earlier
      role and text, or do not end in one of ``.!?``. Only a turn's first fault is counted.
    * ``illegal``: count of role transitions other than system to user, user to assistant and
      assistant to user.
    * ``cost``, ``audit``: the cost and script of the minimum-cost edits that make user and
      assistant alternate after at most one system turn. Blank and duplicate turns are always
      deleted.
    * ``repaired``: the resulting ``turn, role, text``. Inserted turns have a null number and empty
      text.
    * ``part``, ``n_parts``: zero-based part index and part count. A conversation produces one row
      per ``part_turns`` turns, so it can make up any fraction of the table. Sum the metrics and
      concatenate ``audit`` and ``repaired`` across these rows to get conversation-level results,
      which do not depend on ``part_turns``.

    Roles are identified by their first letter. Turns are ordered by ``turn`` (nulls first), then by
    role and text, so a repeated row counts as a duplicate. A null role or text is treated as empty,
    and texts are not truncated. Rows without a ``conv_id`` and extra columns are ignored. Ids in
    ``conv_ids`` with no turns get zeros and empty results. Empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("A part must hold at least one turn.")
    short_df, long_df = split_by_length(normalize_turns(turns, conv_ids), part_turns)
    repairs_df = _repair_unsplit(short_df)
    return (
        repairs_df
        if long_df is None
        else repairs_df.unionByName(
            _repair_parts(_split_into_parts(long_df, part_turns))
        )
    )


def _repair_unsplit(turns_df: DataFrame) -> DataFrame:
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    outlines_df = _build_outlines(
        turns_df.repartition("conv_id").withColumn("is_copy", occurrence > 1), "conv_id"
    )
    schema = f"cost bigint, audit string, {_STEPS_SCHEMA}"
    edited_df = with_arrow_columns(outlines_df, schema, _edit, "initials", "faults")
    single_part_exprs = (
        "0L AS part",
        "1L AS n_parts",
        "bigint(NULL) AS turn_before",
        "'' AS initial_before",
    )
    return _summarize_repairs(edited_df.selectExpr("*", *single_part_exprs))


def _split_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Build an outline per part, with the number and role initial of the preceding turn."""
    positioned_df = with_turn_position(turns_df, "role", "text")
    first_occurrences_df = (
        positioned_df.groupBy("conv_id", "role", digest("text"))
        .agg(F.min("position").alias("position"))
        .selectExpr("conv_id", "position", "true AS is_first")
    )
    flagged_df = positioned_df.join(
        first_occurrences_df, ["conv_id", "position"], "left"
    ).selectExpr(
        "*",
        "is_first IS NULL AS is_copy",
        f"position div {part_turns} AS part",
        f"(group_rows - 1) div {part_turns} + 1 AS n_parts",
    )
    boundaries_df = positioned_df.filter(f"(position + 1) % {part_turns} = 0").select(
        "conv_id",
        expr(f"(position + 1) div {part_turns} AS part"),
        col("turn").alias("turn_before"),
        _role_initial(col("role")).alias("initial_before"),
    )
    return _build_outlines(
        flagged_df.repartition(*_PART_KEYS), *_PART_KEYS, "n_parts"
    ).join(boundaries_df, _PART_KEYS, "left")


def _repair_parts(parts_df: DataFrame) -> DataFrame:
    is_last = expr("part = n_parts - 1 AS is_last")
    aligned_df = materialize(
        with_arrow_columns(
            parts_df, _CANDIDATES_SCHEMA, _align_parts, "initials", "faults", is_last
        )
    )
    candidate_costs = expr(
        "transform(ways, way -> struct(way.before, way.after, way.cost)) AS prices"
    )
    costs_by_part = sort_array(collect_list(struct("part", candidate_costs)))["prices"]
    costs_df = aligned_df.groupBy("conv_id").agg(costs_by_part.alias("chain"))
    selected_df = with_arrow_columns(
        costs_df, "choices array<int>", _choose_part_candidates, "chain"
    )
    choices_df = materialize(
        selected_df.selectExpr("conv_id", "posexplode(choices) AS (part, choice)")
    )
    edited_df = aligned_df.join(choices_df, _PART_KEYS).selectExpr(
        "*", "inline(array(ways[choice]))"
    )
    return _summarize_repairs(
        with_arrow_columns(
            edited_df.drop("ways"), _STEPS_SCHEMA, _build_part_steps, "audit", "after"
        )
    )


def _build_outlines(turns_df: DataFrame, *keys: str) -> DataFrame:
    """Collect the ordered ``turns`` per key, with their ``initials`` and ``faults`` as strings."""
    ordered_turns = collect_ordered_turns(
        "role", "text", "is_copy", _first_fault().alias("fault")
    )
    grouped_df = turns_df.groupBy(*keys).agg(ordered_turns.alias("turns"))
    return grouped_df.select(
        "*",
        array_join(transform("turns.role", _role_initial), "").alias("initials"),
        array_join("turns.fault", "").alias("faults"),
    )


def _summarize_repairs(edited_df: DataFrame) -> DataFrame:
    counts = {
        name: regexp_count("faults", lit(code)) for name, code in _FAULT_CODES.items()
    }
    initials = concat_ws("", "initial_before", "initials")
    n_pairs = greatest(length(initials) - 1, lit(0))
    counts["illegal"] = n_pairs - regexp_count(initials, lit(_VALID_ROLE_PAIR_PATTERN))
    turn_numbers = array_union(array("turn_before"), "turns.turn")
    return edited_df.select(
        "conv_id",
        _count_gaps(array_compact(turn_numbers)).alias("gaps"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        "cost",
        "audit",
        transform("steps", _repaired_turn).alias("repaired"),
        "part",
        "n_parts",
    )


def _first_fault() -> Column:
    trimmed = rtrim("text", lit(WHITESPACE))
    return (
        when(trimmed == "", BLANK)
        .when(col("is_copy"), DUPLICATE)
        .when(reduce(or_, map(trimmed.endswith, _SENTENCE_ENDS)), SOUND)
        .otherwise(TRUNCATED)
    )


def _role_initial(role: Column) -> Column:
    initial = substring(role, 1, 1)
    return when(initial.isin(*"sua"), initial).otherwise("?")


def _count_gaps(turn_numbers: Column) -> Column:
    expected_min = array_max(turn_numbers) - (size(turn_numbers) - 1)
    n_missing = try_subtract(expected_min, array_min(turn_numbers))
    return when(size(turn_numbers) > 0, n_missing).otherwise(0)


def _edit(initials: pa.Array, faults: pa.Array) -> tuple:
    costs, audits = zip(*map(align, initials.to_pylist(), faults.to_pylist()))
    return costs, audits, list(map(_steps, audits))


def _align_parts(*outlines: pa.Array) -> list:
    return [list(map(align_part, *(column.to_pylist() for column in outlines)))]


def _choose_part_candidates(chains: pa.Array) -> list:
    def to_tuples(candidates: list[dict]) -> list[tuple]:
        return [tuple(candidate.values()) for candidate in candidates]

    return [
        [choose_candidates(list(map(to_tuples, chain))) for chain in chains.to_pylist()]
    ]


def _build_part_steps(audits: pa.Array, last_roles: pa.Array) -> list:
    return [list(map(_steps, audits.to_pylist(), last_roles.to_pylist()))]


def _steps(audit: str, last_role: str = "a") -> list[tuple[int | None, str | None]]:
    """Return each repaired turn's source index (None if inserted) and new role (None if kept)."""
    steps = []
    source_index = 0
    n_remaining = len(audit) - audit.count("D") + (last_role == "u")
    for edit in audit:
        if edit != "D":
            role = "assistant" if n_remaining % 2 else "user"
            steps.append(
                (None if edit == "I" else source_index, None if edit == "K" else role)
            )
            n_remaining -= 1
        source_index += edit != "I"
    return steps


def _repaired_turn(step: Column) -> Column:
    original = get("turns", step["origin"])
    return struct(
        original["turn"].alias("turn"),
        coalesce(step["role"], original["role"]).alias("role"),
        coalesce(original["text"], lit("")).alias("text"),
    )
