"""Helpers for conversation tables with schema ``conv_id, turn, role, text``, one row per turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nvl,
    sort_array,
    struct,
    when,
)

from corate.plans.lookup import lookup_join
from corate.plans.ranking import with_group_position
from corate.plans.scratch import materialize


def normalize_turns(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Cast to the turn schema, treat a null role or text as empty, and drop null ``conv_id`` rows.

    Each id in ``conv_ids`` adds a placeholder row of nulls, so conversations without turns are kept.
    """
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    string_cols = (
        nvl(col(name).cast("string"), lit("")).alias(name) for name in ("role", "text")
    )
    df = turns.select(conv_id, col("turn").cast("bigint").alias("turn"), *string_cols)
    if conv_ids is not None:
        df = df.unionByName(
            conv_ids.select(conv_id).distinct(), allowMissingColumns=True
        )
    return df.filter(col("conv_id").isNotNull())


def collect_ordered_turns(*fields: Column | str) -> Column:
    """Collect ``normalize_turns`` rows into an array sorted by turn (nulls first), then ``fields``."""
    return sort_array(collect_list(when(isnotnull("role"), struct("turn", *fields))))


def split_by_length(
    df: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``normalize_turns`` rows into conversations within ``max_turns`` and longer ones, if any.

    Only the former are safe to group by ``conv_id``: a long conversation can cause unbounded skew.
    """
    turns = df.filter(isnotnull("role"))
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(col("count") > max_turns).select("conv_id")
    )
    if long_ids.isEmpty():
        return df, None
    short_convs = lookup_join(df, long_ids, "conv_id", "turn", "left_anti")
    return short_convs, lookup_join(turns, long_ids, "conv_id", "turn")


def with_turn_position(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add each turn's zero-based ``position``, using a range sort to handle any conversation length.

    Rows are ordered by turn (nulls first), then by ``tiebreakers``. ``group_rows`` holds the
    conversation's row count.
    """
    # A unique row id lets range partitioning split even a large group of identical rows.
    materialized = materialize(df.withColumn("row_no", monotonically_increasing_id()))
    return with_group_position(
        materialized, ["conv_id"], ["turn", *tiebreakers, "row_no"]
    ).drop("row_no")
