"""Exact Jaccard similarity between sets: scores, threshold search, top-k lists and profiles.

A scored pair has the columns ``id_a, id_b, n_a, n_b, n_common, jaccard``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from corate.functions.home_steps import closest_sets, level_tallies
from corate.functions.numeric import jaccard, pair_count
from corate.operators.copies import (
    group_duplicate_sets,
    expand_duplicate_pairs,
    get_representatives,
    build_self_pairs,
    summarise_sets,
    top_k_with_duplicates,
)
from corate.operators.overlap import (
    IDS,
    co_ratings,
    co_ratings_of,
    canonicalize_pairs,
    measure_self_join,
    pick_hubs,
    compute_set_sizes,
    suffix_columns,
    with_dummy_rating,
    join_both_sides,
)
from corate.operators.sweeps import sweep_pairs
from corate.plans.grouping import OWNER_COLUMN, grouped_join
from corate.plans.lookup import is_broadcastable, lookup_join
from corate.plans.parallel import run_in_parallel
from corate.plans.ranking import top_k, with_group_position
from corate.plans.reports import build_report_rows, sum_if
from corate.plans.scratch import materialize
from corate.plans.tiling import tiled_join

DEFAULT_THRESHOLD = 0.5

# Filters lower the threshold by this factor, so floating-point error cannot drop a true match.
_TOLERANCE_FACTOR = 1 - 1e-12


def compute_jaccard_scores(
    sets: DataFrame, candidates: DataFrame | None = None, min_common: int = 1
) -> DataFrame:
    """Score the ``candidates`` (default: all pairs) that share at least ``min_common`` members."""
    if candidates is None:
        return _score_overlaps(
            join_both_sides(
                co_ratings(with_dummy_rating(sets), min_common), compute_set_sizes(sets)
            )
        )
    sets = _prune_unpaired_sets(candidates, sets)
    sized_pairs = join_both_sides(candidates.select(IDS), compute_set_sizes(sets))
    return _score_overlaps(
        co_ratings_of(materialize(sized_pairs), with_dummy_rating(sets))
    ).filter(col("n_common") >= min_common)


def find_similar_sets(
    sets: DataFrame, threshold: float = DEFAULT_THRESHOLD, min_common: int = 1
) -> DataFrame:
    """Return all scored pairs that reach ``threshold`` and share at least ``min_common`` members."""
    groups = group_duplicate_sets(
        summarise_sets(sets).filter(col("n") >= min_common), sets
    )
    return expand_duplicate_pairs(
        find_similar_representatives(sets, groups, threshold, min_common), groups
    )


def find_similar_representatives(
    sets: DataFrame,
    groups: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_common: int = 1,
) -> DataFrame:
    """Like ``find_similar_sets``, but without expanding the duplicates in ``groups``."""
    candidates = find_prefix_candidates(
        sets, get_representatives(groups), threshold, min_common
    )
    return verify_candidate_pairs(candidates, sets, groups, threshold, min_common)


def find_prefix_candidates(
    sets: DataFrame, set_sizes: DataFrame, threshold: float, min_common: int = 1
) -> DataFrame:
    """Return candidate pairs as ``id_a, id_b, n_a, n_b``. The result may contain duplicates.

    ``set_sizes`` lists the sets to search as ``id, n``. There are no false negatives among them.

    Implements the prefix and positional filters of Xiao et al., "Efficient similarity joins for
    near duplicate detection" (2008). With members ordered from rare to frequent, two similar sets
    must share a member early enough for their suffixes to supply the required overlap. The
    frequent members, which would generate the most pairs, are excluded from the join.

    Each member also flips one bit of its set's sketch. The Hamming distance between two sketches
    is a lower bound on the sets' symmetric difference, which prunes most pairs that share a member
    by chance.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    t = threshold * _TOLERANCE_FACTOR
    rows = materialize(
        lookup_join(sets.select("id", "member"), set_sizes, "id", "member", "left_semi")
    )
    sketch = expr("bit_xor(shiftleft(1L, int(xxhash64(member) & 63))) AS sketch")
    sketches, frequencies, max_set_size = run_in_parallel(
        sets.sparkSession,
        lambda: materialize(rows.groupBy("id").agg(sketch)),
        lambda: materialize(rows.groupBy("member").count()),
        lambda: set_sizes.agg(F.max("n")).first()[0] or 0,
    )
    with_frequency = lookup_join(rows, frequencies, "member", "id")
    frequency_order = ["count", "member"]
    ranked = with_group_position(with_frequency, ["id"], frequency_order, max_set_size)
    n, remaining = col("n"), col("remaining")
    prefixes = (
        ranked.filter(col("count") > 1)
        .withColumnRenamed("group_rows", "n")
        .select("id", "member", "n", (n - col("position")).alias("remaining"))
        .filter((remaining >= t * n) & (remaining >= min_common))
    )
    prefixes = materialize(lookup_join(prefixes, sketches, "id", "member", source=rows))
    # Side a is the smaller set: it must share a larger fraction, so a shorter prefix suffices.
    short_prefixes = prefixes.filter(remaining >= 2 * t / (1 + t) * n)
    joined = tiled_join(
        suffix_columns(short_prefixes, "a", "member"),
        suffix_columns(prefixes, "b", "member"),
        "member",
        spread=("id_a", "id_b"),
    )
    n_a, n_b = col("n_a"), col("n_b")
    a_is_smaller = (n_a < n_b) | ((n_a == n_b) & (col("id_a") < col("id_b")))
    position_filter = least("remaining_a", "remaining_b") >= t / (1 + t) * (n_a + n_b)
    sketch_filter = expr("bit_count(sketch_a ^ sketch_b)") <= (1 - t) / (1 + t) * (
        n_a + n_b
    )
    return canonicalize_pairs(
        joined.filter(a_is_smaller & position_filter & sketch_filter).select(
            *IDS, "n_a", "n_b"
        )
    )


def verify_candidate_pairs(
    candidates: DataFrame,
    sets: DataFrame,
    groups: DataFrame,
    threshold: float,
    min_common: int,
) -> DataFrame:
    """Score candidate pairs of representatives and self pairs, and keep the similar ones."""
    size_filter = least("n_a", "n_b") / greatest("n_a", "n_b") >= threshold
    pairs = materialize(candidates.filter(size_filter).distinct())
    overlaps = co_ratings_of(
        pairs, with_dummy_rating(_prune_unpaired_sets(pairs, sets))
    )
    scored = _score_overlaps(overlaps).union(_score_self_pairs(groups))
    return scored.filter(
        (col("jaccard") >= threshold) & (col("n_common") >= min_common)
    )


def find_top_similar(sets: DataFrame, k: int) -> DataFrame:
    """Return each set's ``k`` most similar overlapping sets: ``id, neighbour_id, jaccard, place``."""

    def build_lists(rows: DataFrame) -> DataFrame:
        hubs = pick_hubs(measure_self_join(with_dummy_rating(rows)))
        lists = sweep_pairs(
            rows,
            hubs,
            partial(closest_sets, hubs=hubs, k=k),
            "id bigint, neighbour_id bigint, jaccard double, place int",
            lambda pairs: _top_k_by_jaccard(_score_overlaps(pairs), k),
            n=count("*"),
        )
        if not hubs:
            return lists
        hub_rows = materialize(
            rows.filter(col("member").isin(hubs)).join(compute_set_sizes(rows), "id")
        )
        candidates = lists.union(_top_k_by_size(hub_rows, k)).toDF(
            *IDS, "jaccard", "place"
        )
        return _top_k_by_jaccard(
            candidates.groupBy(IDS).agg(F.max("jaccard").alias("jaccard")), k
        )

    return top_k_with_duplicates(sets.select("id", "member"), k, build_lists)


def build_threshold_profile(sets: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Count the overlapping pairs, and their sets, that reach each threshold.

    Returns ``threshold_pct, n_pairs, n_sets``. Pairs are counted in the task that generates them;
    see ``sweeps``. Pairs that share only a hub are never enumerated: every co-occurrence in a hub
    is counted as such a pair, and those that share more are then subtracted.
    """
    groups = group_duplicate_sets(summarise_sets(sets), sets)
    sized_sets = lookup_join(
        sets.select("id", "member"),
        get_representatives(groups).drop("group_id"),
        "id",
        "member",
    )
    sized_sets = materialize(sized_sets)
    hubs = pick_hubs(measure_self_join(with_dummy_rating(sized_sets)))
    zero = lit(0)

    def count_pairs(pairs: DataFrame) -> DataFrame:
        n_pairs = expr("if(id_a < id_b, n_copies_a * n_copies_b, 0)")
        score = jaccard(col("n_common"), col("n_a"), col("n_b"))
        counts = (score, n_pairs), (_single_overlap_jaccard(), -n_pairs * col("n_hubs"))
        structs = (
            struct(value.alias("jaccard"), n.alias("n_pairs")) for value, n in counts
        )
        return pairs.select(col("id_a").alias("id"), inline(array(*structs)))

    thresholds = sorted({0.0, *(percent / 100 for percent in percents)})
    scores = sweep_pairs(
        sized_sets.drop("n"),
        hubs,
        partial(level_tallies, hubs=hubs, levels=thresholds),
        "id bigint, jaccard double, n_pairs bigint",
        count_pairs,
        n=count("*"),
        n_copies=F.max("group_size"),
    )
    has_duplicates = col("group_size") > 1
    n_group_pairs = pair_count(col("group_size"))
    scores = scores.union(
        get_representatives(groups)
        .filter(has_duplicates)
        .select("id", lit(1.0), n_group_pairs)
    )
    if hubs:
        hub_rows = sized_sets.filter(col("member").isin(hubs))
        max_size = 100 // min(
            (percent for percent in percents if percent > 0), default=100
        )
        hub_pair_counts = _count_pairs_by_size(hub_rows, max_size)
        single_overlap_score = jaccard(lit(1), col("n"), col("n"))
        scores = (
            scores.union(
                hub_pair_counts.select(lit(None), _single_overlap_jaccard(), "n_pairs")
            )
            .union(
                hub_rows.filter(has_duplicates).select(
                    "id", single_overlap_score, -n_group_pairs
                )
            )
            .union(_top_k_by_size(hub_rows, 1).select("id", "jaccard", zero))
        )
    scores = materialize(scores)
    max_scores = (
        scores.groupBy("id").agg(F.max("jaccard").alias("jaccard")).join(groups, "id")
    )
    score_counts = scores.select("jaccard", "n_pairs", zero.alias("n_sets"))
    score_counts = score_counts.union(max_scores.select("jaccard", zero, "group_size"))
    return build_report_rows(
        score_counts,
        (
            {
                "threshold_pct": percent,
                "n_pairs": sum_if(col("jaccard") >= percent / 100, "n_pairs"),
                "n_sets": sum_if(col("jaccard") >= percent / 100, "n_sets"),
            }
            for percent in percents
        ),
    )


def find_affected_set_ids(
    rows: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``id`` of each set whose score with another may have risen to ``threshold`` or more.

    ``rows`` has ``id, member, is_new`` and the set size ``n`` for every set that contains a newly
    added member. An affected pair shares a member that is new to one of its sets, and neither set
    is more than ``1 / threshold`` times the size of the other. Overlapping size buckets detect
    this without generating pairs. The result may contain duplicate ids.
    """
    size_bucket = floor(log(1.01 / threshold, "n")) if threshold > 0 else lit(0)
    bucketed = rows.withColumn(
        "size_class", explode(array(size_bucket, size_bucket + 1))
    )
    bucket_key = ["member", "size_class"]
    buckets = bucketed.groupBy(bucket_key).agg(
        expr("count(*) > 1 AND any(is_new) AS has_met")
    )
    return bucketed.join(
        materialize(buckets.filter("has_met")), bucket_key, "left_semi"
    ).select("id")


def _prune_unpaired_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop the sets that appear in no pair, unless the table is small enough to broadcast."""
    if is_broadcastable(sets):
        return sets
    paired_ids = materialize(pairs.select(explode(array(*IDS)).alias("id")).distinct())
    return materialize(
        lookup_join(
            sets.select("id", "member"), paired_ids, "id", "member", "left_semi"
        )
    )


def _score_overlaps(overlaps: DataFrame) -> DataFrame:
    score = jaccard(col("n_common"), col("n_a"), col("n_b"))
    return overlaps.select(*IDS, "n_a", "n_b", "n_common", score.alias("jaccard"))


def _score_self_pairs(groups: DataFrame) -> DataFrame:
    return _score_overlaps(
        build_self_pairs(groups, "n").withColumn("n_common", col("n_a"))
    )


def _single_overlap_jaccard() -> Column:
    return jaccard(lit(1), col("n_a"), col("n_b"))


def _top_k_by_jaccard(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs per ``id_a`` as ``id, neighbour_id, jaccard, place``."""
    scores = pairs.select(*IDS, "jaccard").toDF("id", "neighbour_id", "jaccard")
    return top_k(scores, ["id"], [desc("jaccard"), "neighbour_id"], k)


def _top_k_by_size(sized_sets: DataFrame, k: int) -> DataFrame:
    """Like ``_top_k_by_jaccard``, but assume each pair shares one member, which is a lower bound.

    Among the sets that share just one given member with a set, the smallest score highest, so only
    that member's ``k`` smallest other sets can be in the top ``k``.
    """
    smallest_sets = materialize(
        top_k(sized_sets, ["member"], ["n", "id"], k + 1).drop("place")
    )
    lower_bounds = grouped_join(
        suffix_columns(sized_sets.select("id", "member", "n"), "a", "member"),
        suffix_columns(smallest_sets.select("id", "member", "n"), "b", "member"),
        "member",
        ("id_a", "id_b"),
        lambda joined: joined.groupBy(OWNER_COLUMN, *IDS).agg(
            F.max(_single_overlap_jaccard()).alias("jaccard")
        ),
    )
    return _top_k_by_jaccard(lower_bounds.filter("id_a <> id_b"), k)


def _count_pairs_by_size(sized_sets: DataFrame, max_size: int) -> DataFrame:
    """Return ``n_a, n_b, n_pairs`` per member. All sizes above ``max_size`` share one bucket."""
    size_buckets = (
        sized_sets.groupBy("member", least("n", lit(max_size + 1)).alias("n"))
        .agg(F.sum("group_size").alias("count"))
        .groupBy("member")
        .agg(collect_list(struct("n", "count")).alias("classes"))
    )
    count_a = col("a.count")
    count_b = col("b.count")
    n_pairs = when(expr("a.n = b.n"), pair_count(count_a)).otherwise(count_a * count_b)
    return (
        size_buckets.withColumn("a", explode("classes"))
        .withColumn("b", explode("classes"))
        .filter(col("a.n") <= col("b.n"))
        .select(
            col("a.n").alias("n_a"), col("b.n").alias("n_b"), n_pairs.alias("n_pairs")
        )
    )
