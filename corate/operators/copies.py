"""Deduplication of identical sets, such as all movies rated only by the same single user.

Duplicate sets collide in every bucket and every prefix. Searches therefore run on one
representative per group, and duplicates are restored only where the result lists or counts them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from corate.functions.numeric import pair_count
from corate.operators.overlap import canonicalize_pairs, join_both_sides
from corate.plans.lookup import is_broadcastable, lookup_join
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize
from corate.plans.tiling import get_tile_rows, tiled_join

_FINGERPRINT_KEY = ["n", "fingerprint"]


def summarise_sets(sets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``id, n, fingerprint`` and any extra aggregates, without collecting a set's members.

    The fingerprint is an order-independent combination of a 128-bit hash of each member.
    """
    hash_parts = (bit_xor(xxhash64(lit(salt), "member")) for salt in (0, 1))
    return sets.groupBy("id").agg(
        count("*").alias("n"), array(*hash_parts).alias("fingerprint"), *extra_aggs
    )


def group_duplicate_sets(summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``group_id``, the smallest id with an identical set, and ``group_size`` to the summaries.

    Fingerprints can collide, so they only identify candidate duplicates. Each candidate is verified
    against its representative member by member, and mismatches are regrouped among themselves.
    """
    while True:
        groups = _group_by_fingerprint(materialize(summaries))
        rows = _join_candidate_groups(
            sets, groups.filter(col("group_size") > 1).select("id", "group_id")
        )
        representative_rows = rows.filter("id = group_id").drop("id")
        duplicate_rows = rows.filter("id <> group_id")
        unmatched = lookup_join(
            duplicate_rows,
            representative_rows,
            ["group_id", "member"],
            "id",
            "left_anti",
        )
        collisions = materialize(
            unmatched.selectExpr("id", "array(group_id) AS refusal").distinct()
        )
        if collisions.isEmpty():
            return groups.drop("fingerprint")
        flagged = groups.join(collisions, "id", "left")
        regrouped = flagged.withColumn(
            "fingerprint", coalesce("refusal", "fingerprint")
        )
        summaries = regrouped.select(summaries.columns)


def get_representatives(groups: DataFrame) -> DataFrame:
    """Return one row for each distinct set."""
    return groups.filter(col("id") == col("group_id"))


def build_self_pairs(groups: DataFrame, *columns: str) -> DataFrame:
    """Pair each representative that has duplicates with itself, to represent within-group pairs."""
    pair_columns = (
        col(name).alias(f"{name}_{side}") for name in ("id", *columns) for side in "ab"
    )
    return (
        get_representatives(groups).filter(col("group_size") > 1).select(*pair_columns)
    )


def expand_duplicate_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand pairs of representatives, including self pairs, into all the pairs they represent."""
    is_skewed = (
        groups.filter(col("group_size") > get_tile_rows(groups.sparkSession)).count()
        > 0
    )
    expanded = pairs.withColumn("is_self_pair", expr("id_a = id_b"))
    for id_col, other_id_col in (("id_a", "id_b"), ("id_b", "id_a")):
        members = groups.select("group_id", "id").toDF(id_col, "copy")
        if is_skewed:
            joined = tiled_join(
                materialize(expanded), members, id_col, spread=(other_id_col, "copy")
            )
        else:
            joined = expanded.join(members, id_col)
        expanded = joined.drop(id_col).withColumnRenamed("copy", id_col)
    return canonicalize_pairs(
        expanded.filter("NOT is_self_pair OR id_a < id_b")
    ).select(pairs.columns)


def count_expanded_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``n_pairs``, the number of pairs that each pair of representatives expands to."""
    size_a = col("group_size_a")
    size_b = col("group_size_b")
    n_pairs = when(col("id_a") == col("id_b"), pair_count(size_a)).otherwise(
        size_a * size_b
    )
    group_sizes = materialize(
        get_representatives(groups)
        .filter(col("group_size") > 1)
        .select("id", "group_size")
    )
    sized_pairs = join_both_sides(pairs, group_sizes, "left").fillna(
        1, ["group_size_a", "group_size_b"]
    )
    return sized_pairs.select(*pairs.columns, n_pairs.alias("n_pairs"))


def top_k_with_duplicates(
    sets: DataFrame, k: int, build_lists: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each set's top-``k`` list of other sets, keyed by ``id``, with ties to the smaller id.

    Only the ``k + 1`` smallest ids in a duplicate group can appear in a list, and all remaining
    duplicates have the same list as the last of those, so they are not passed to ``build_lists``.
    Sets count as duplicates here only if they match in all columns, such as their ratings.
    Single-member sets are not deduplicated, since they cannot share two members with any set.
    """
    contents = sets.select("id", struct(*sets.drop("id").columns).alias("member"))
    groups = group_duplicate_sets(summarise_sets(contents).filter("n > 1"), contents)
    groups = groups.filter(col("group_size") > k).select("id", "group_id")
    last_retained = top_k(groups, ["group_id"], ["id"], k + 1).filter(col("place") > k)
    last_retained = materialize(
        last_retained.select("group_id", col("id").alias("stand_in"))
    )
    if last_retained.isEmpty():
        return build_lists(sets)

    excess_duplicates = materialize(
        groups.join(last_retained, "group_id").filter("id > stand_in")
    )
    lists = materialize(
        build_lists(materialize(sets.join(excess_duplicates, "id", "left_anti")))
    )
    duplicate_lists = excess_duplicates.select("id", "stand_in").join(
        lists.withColumnRenamed("id", "stand_in"), "stand_in"
    )
    return lists.union(duplicate_lists.select(lists.columns))


def _join_candidate_groups(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate sets' rows. They are few, so materialize them if ``sets`` is large."""
    maybe_materialize = (lambda df: df) if is_broadcastable(sets) else materialize
    return maybe_materialize(
        lookup_join(
            sets.select("id", "member"), maybe_materialize(candidates), "id", "member"
        )
    )


def _group_by_fingerprint(summaries: DataFrame) -> DataFrame:
    groups = (
        summaries.groupBy(_FINGERPRINT_KEY)
        .agg(F.min("id").alias("group_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    singleton_defaults = {
        "group_id": coalesce("group_id", "id"),
        "group_size": coalesce("group_size", lit(1)),
    }
    grouped = lookup_join(
        summaries, materialize(groups), _FINGERPRINT_KEY, "id", "left"
    )
    return materialize(grouped.withColumns(singleton_defaults))
