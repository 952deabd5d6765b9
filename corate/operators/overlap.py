"""Overlap statistics for pairs of users or movies, used by all similarity measures.

Both are represented as sets of ``id, member`` rows: a movie and its raters, or a user and their
movies. Pairs are ordered as ``id_a < id_b``; the ``_a`` and ``_b`` suffixes mark each side's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from corate.operators.profiles import other_id
from corate.plans.grouping import OWNER_COLUMN, grouped_join
from corate.plans.lookup import is_broadcastable, lookup_join
from corate.plans.scratch import materialize
from corate.plans.tiling import JoinStats, measure_join, tiled_join

IDS = ["id_a", "id_b"]

# A hub is a hot join key whose cost is at least this fraction of the total for all lighter keys.
# Only the heaviest keys in the join statistics can be hubs, which bounds the hub data stored per
# row. All other keys go through the regular tiled join.
HUB_FRACTION = 0.1

# Above this magnitude, sums of squared ratings start to lose the precision needed for variances.
EXTREME_RATING_THRESHOLD = 1000.0
IS_EXTREME_RATING = (
    f"rating NOT BETWEEN -{EXTREME_RATING_THRESHOLD}D AND {EXTREME_RATING_THRESHOLD}D"
)


def as_sets(pairs: DataFrame, by: str, *extra_cols: str) -> DataFrame:
    """Convert user-movie pairs to ``id, member`` rows keyed by ``by`` (``user_id`` or ``movie_id``)."""
    return pairs.select(
        col(by).alias("id"), col(other_id(by)).alias("member"), *extra_cols
    )


def rename_pair_ids(pairs: DataFrame, kind: str) -> DataFrame:
    """Rename ``id_a, id_b`` after ``kind``, for example to ``movie_a, movie_b``."""
    return pairs.withColumnsRenamed({"id_a": f"{kind}_a", "id_b": f"{kind}_b"})


def suffix_columns(
    df: DataFrame, suffix: str, join_key: str | None = None
) -> DataFrame:
    """Append the suffix to every column name except ``join_key``."""
    return df.toDF(
        *(name if name == join_key else f"{name}_{suffix}" for name in df.columns)
    )


def swap_sides(pairs: DataFrame, condition: str) -> DataFrame:
    """Swap the ``_a`` and ``_b`` columns in rows that match the SQL condition."""
    opposites = {name: f"{name[:-1]}b" for name in pairs.columns if name.endswith("_a")}
    opposites |= {b: a for a, b in opposites.items()}
    swap_exprs = {
        name: f"if({condition}, {other}, {name}) AS {name}"
        for name, other in opposites.items()
    }
    return pairs.selectExpr(*(swap_exprs.get(name, name) for name in pairs.columns))


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that the smaller id is on side a."""
    return swap_sides(pairs, "id_a > id_b")


def symmetrize_pairs(pairs: DataFrame, condition: str = "true") -> DataFrame:
    """Emit both directions of each pair that matches the SQL condition, in a single pass.

    Unlike a filter, the condition is not pushed down, so an expensive column in it is computed once.
    """
    exploded = pairs.selectExpr(
        "*", f"explode(if({condition}, array(false, true), NULL)) AS mirror"
    )
    return swap_sides(exploded, "mirror").drop("mirror")


def compute_set_sizes(sets: DataFrame) -> DataFrame:
    """Return the size of each set as a materialized ``id, n`` table."""
    return materialize(sets.groupBy("id").agg(count("*").alias("n")))


def join_both_sides(
    pairs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a lookup table keyed by ``id`` to both sides of each pair."""
    pairs = pairs if is_broadcastable(lookup_df) else materialize(pairs)
    joined = lookup_join(pairs, suffix_columns(lookup_df, "a"), "id_a", "id_b", how)
    joined = lookup_join(
        joined, suffix_columns(lookup_df, "b"), "id_b", "id_a", how, source=pairs
    )
    return joined.select(*IDS, *(name for name in joined.columns if name not in IDS))


def intersect_lists(
    pairs: DataFrame,
    walked: DataFrame,
    probed: DataFrame,
    keys: tuple[str, str],
    entry: str,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pair and ``entry`` that appears in both of the pair's lists.

    ``keys`` holds the join keys for ``walked`` and ``probed``. The first list is scanned in full
    and each of its entries is looked up in the second, so the first should be the shorter one.
    Passing ``lengths``, the ``count`` of each list in ``walked``, avoids a scan.
    """
    scan_key, probe_key = keys
    join_stats = (
        None
        if lengths is None
        else measure_join(pairs, lengths, scan_key, right_rows="count")
    )
    candidates = tiled_join(pairs, walked, scan_key, (probe_key, entry), join_stats)
    return candidates.join(probed, [probe_key, entry])


def measure_self_join(sets: DataFrame) -> JoinStats:
    """Compute statistics for a self-join on ``member``, flagged if any rating is extreme."""
    return measure_join(sets, sets, "member", flag=IS_EXTREME_RATING)


def co_ratings(
    sets: DataFrame,
    min_common: int = 1,
    anchors: DataFrame | None = None,
    load: JoinStats | None = None,
    directed: bool = False,
) -> DataFrame:
    """Return ``id_a, id_b, n_common`` and five rating sums for pairs with ``n_common >= min_common``.

    ``sets`` must have a ``rating`` column. If ``anchors``, a table of ``id``, is given, only pairs
    that include an anchor are computed. Otherwise, passing the result of ``measure_self_join`` as
    ``load`` avoids a scan. If ``directed``, a pair is emitted once for each of its anchors, with
    that anchor on side a, and each set's rows are confined to a few tasks.

    Pairs come from a self-join on ``member``, where one very popular movie pairs up nearly all
    users. When at least two common members are required, each set's most frequent hub is therefore
    excluded from the join. A qualifying pair still matches on its rarest common member. At most
    one common member is skipped, and it is added back from the hub ratings stored on both sides.
    """
    rows = _mark_anchors(sets.select("id", "member", "rating"), anchors)
    if load is None or anchors is not None:
        load = measure_join(rows.filter("is_anchor"), rows, "member")
    hubs = pick_hubs(load) if min_common > 1 else []
    if hubs:
        rows = _fold_top_hub(rows, hubs)
        load = measure_join(rows.filter("is_anchor"), rows, "member")

    left = suffix_columns(rows.filter("is_anchor").drop("is_anchor"), "a", "member")

    def join_condition(id_a: Column, right_row: Column) -> Column:
        # Avoid matching a pair of anchors twice, once from each side.
        return (
            lit(True)
            if directed
            else (id_a < right_row["id_b"]) | ~right_row["is_anchor_b"]
        )

    def aggregate_pairs(joined: DataFrame) -> DataFrame:
        joined = (
            joined.filter("id_a <> id_b")
            if directed or anchors is None
            else canonicalize_pairs(joined)
        )
        return aggregate_co_ratings(joined, [OWNER_COLUMN, *IDS], hubs)

    right = suffix_columns(rows, "b", "member")
    sums = grouped_join(
        left, right, "member", ("id_a", "id_b"), aggregate_pairs, load, join_condition
    )
    return sums.filter(col("n_common") >= min_common)


def co_ratings_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute ``co_ratings`` for the given pairs only, keeping ``n_a, n_b``; disjoint pairs are dropped.

    ``pairs`` must have the set sizes ``n_a, n_b``. A pair's cost is proportional to its smaller set.
    """
    smaller_first = swap_sides(pairs.select(*IDS, "n_a", "n_b"), "n_a > n_b")
    rows = sets.select("id", "member", "rating")
    sides = (suffix_columns(rows, suffix, "member") for suffix in "ab")
    joined = intersect_lists(
        smaller_first, *sides, keys=("id_a", "id_b"), entry="member"
    )
    return _sum_ratings(canonicalize_pairs(joined), IDS, "n_a", "n_b")


def with_dummy_rating(sets: DataFrame) -> DataFrame:
    """Add a zero rating for ``co_ratings`` when only ``n_common`` is needed. Spark prunes unused sums."""
    return sets.select("id", "member", lit(0.0).alias("rating"))


def pick_hubs(load: JoinStats, share: float = HUB_FRACTION) -> list[int]:
    """Return the heaviest keys, through the last one costing at least ``share`` of all lighter keys."""
    costs = [member.work for member in load.heaviest]
    qualifying_ranks = (
        rank
        for rank, cost in enumerate(costs, start=1)
        if cost >= share * (load.work - sum(costs[:rank]))
    )
    return [member.key for member in load.heaviest[: max(qualifying_ranks, default=0)]]


def rating_terms(a: Column, b: Column) -> dict[str, Column]:
    """Return the contribution of a common member rated ``a`` and ``b`` to each of the five sums."""
    return {"sum_a": a, "sum_b": b, "sum_aa": a * a, "sum_bb": b * b, "sum_ab": a * b}


def aggregate_co_ratings(
    joined: DataFrame, keys: list[str], hubs: list[int]
) -> DataFrame:
    """Aggregate ``n_common`` and the five sums by ``keys``, including any hub the join skipped."""
    return _sum_with_hub(joined, keys) if hubs else _sum_ratings(joined, keys)


def _sum_ratings(joined: DataFrame, keys: list[str], *pair_cols: str) -> DataFrame:
    """Aggregate one input row per pair and common member. ``pair_cols`` are constant within a pair."""
    terms = rating_terms(col("rating_a"), col("rating_b"))
    return joined.groupBy(keys).agg(
        count("*").alias("n_common"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
        *(F.max(name).alias(name) for name in pair_cols),
    )


def _mark_anchors(rows: DataFrame, anchors: DataFrame | None) -> DataFrame:
    """Add an ``is_anchor`` flag, which is true for every set if ``anchors`` is None."""
    if anchors is None:
        return rows.withColumn("is_anchor", lit(True))
    anchor_flags = materialize(
        anchors.select("id", lit(True).alias("is_anchor")).distinct()
    )
    return materialize(
        rows.join(anchor_flags, "id", "left").fillna({"is_anchor": False})
    )


def _fold_top_hub(rows: DataFrame, hubs: list[int]) -> DataFrame:
    """Drop each set's top hub row and attach its hub ratings, keyed by rank, to the remaining rows.

    With a single hub, the join can skip no other member, so its rating is stored as ``missed``.
    """
    hub_rank = array_position(lit(hubs).cast("array<long>"), col("member"))
    hub_ratings = (
        rows.filter(col("member").isin(hubs))
        .groupBy("id")
        .agg(
            F.min(hub_rank).alias("top_hub"),
            map_from_entries(collect_list(struct(hub_rank, "rating"))).alias(
                "hub_ratings"
            ),
        )
    )
    if len(hubs) == 1:
        hub_ratings = materialize(
            hub_ratings.selectExpr("id", "hub_ratings[1] AS missed")
        )
        return materialize(
            rows.filter(col("member") != hubs[0]).join(hub_ratings, "id", "left")
        )
    enriched = rows.join(materialize(hub_ratings), "id", "left")
    return materialize(enriched.filter(~hub_rank.eqNullSafe(col("top_hub"))))


def _sum_with_hub(joined: DataFrame, keys: list[str]) -> DataFrame:
    if "missed_a" not in joined.columns:
        # No set contains a hub ranked before its top hub, so only the later of the two can be shared.
        hub_rank = greatest("top_hub_a", "top_hub_b")
        missed_ratings = {
            f"missed_{s}": try_element_at(f"hub_ratings_{s}", hub_rank) for s in "ab"
        }
        joined = joined.withColumns(missed_ratings)
    sums = _sum_ratings(joined, keys, "missed_a", "missed_b")
    is_common = col("missed_a").isNotNull() & col("missed_b").isNotNull()
    terms = {"n_common": lit(1), **rating_terms(col("missed_a"), col("missed_b"))}
    adjusted_sums = (
        (col(name) + when(is_common, term).otherwise(0)).alias(name)
        for name, term in terms.items()
    )
    return sums.select(*keys, *adjusted_sums)
