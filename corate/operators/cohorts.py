"""Pearson weights for skewed data where a few hubs (hot keys) connect nearly every pair of sets.

Sets with identical hub ratings form a cohort. Weights are computed individually only for pairs
that also share a non-hub member. All other pairs overlap only on hubs, so their weight is
determined by their two cohorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from corate.functions.numeric import jaccard
from corate.operators.overlap import (
    IDS,
    symmetrize_pairs,
    co_ratings,
    pick_hubs,
    rating_terms,
    suffix_columns,
    join_both_sides,
)
from corate.operators.pearson import centre_sets, weights_from_sums
from corate.plans.parallel import materialize_all
from corate.plans.ranking import with_group_position
from corate.plans.scratch import materialize
from corate.plans.tiling import JoinStats, tiled_join

# A cohort needs at least two hub ratings to have a weight with another cohort.
HAS_MULTIPLE_HUBS = "size(array_compact(cohort.ratings)) > 1"

_SHARED_HUB_RATINGS = """
filter(zip_with(cohort_a.ratings, cohort_b.ratings, (a, b) -> named_struct('a', a, 'b', b)),
       hub -> hub.a IS NOT NULL AND hub.b IS NOT NULL)
"""


def dominant_hubs(load: JoinStats) -> list[int]:
    """Return the members that each add more to the self-join than all smaller members combined.

    ``load`` is the result of ``measure_self_join``.
    """
    return pick_hubs(load, share=1.0)


def build_hub_cohorts(
    sets: DataFrame,
    hubs: list[int],
    anchors: DataFrame | None = None,
    by_size: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``id, cohort``, and the weights of pairs that share a non-hub member.

    The weights are limited to the pairs of ``anchors``, if given. They have ``cohort_a, cohort_b``
    columns, and zero weights are kept. With ``by_size``, set size is also part of the cohort key,
    so every weight comes with its ``jaccard`` score.
    """
    sets, origins = centre_sets(sets)
    hub_ratings = array(
        *(F.max(when(col("member") == hub, col("rating"))) for hub in hubs)
    )
    set_size = count("*") if by_size else lit(None).cast("bigint")
    per_set = sets.groupBy("id").agg(hub_ratings.alias("ratings"), set_size.alias("n"))
    per_set = (
        per_set.withColumn("origin", lit(0.0))
        if origins is None
        else per_set.join(origins, "id")
    )
    cohorts = materialize(
        per_set.select("id", struct("ratings", "origin", "n").alias("cohort"))
    )

    non_hub_sums = co_ratings(sets.filter(~col("member").isin(hubs)), anchors=anchors)
    combined_sums = {
        name: col(name) + hub_sum for name, hub_sum in _hub_sum_columns().items()
    }
    return cohorts, _compute_similarities(
        join_both_sides(non_hub_sums, cohorts).withColumns(combined_sums)
    )


def compute_cohort_weights(pairs: DataFrame) -> DataFrame:
    """Add ``weight`` and ``mean_b`` for each ``cohort_a, cohort_b`` pair, dropping zero weights."""
    sums = pairs.withColumns(_hub_sum_columns()).filter(col("n_common") > 1)
    return _compute_similarities(materialize(sums)).filter(col("weight") != 0)


def find_top_candidates(sets: DataFrame, hubs: list[int], k: int) -> DataFrame:
    """Return ``id_a, id_b, weight, mean_b`` rows including each set's top ``k`` positive weights.

    Each cohort ranks all sets by hub-only weight, with ties going to the smaller id. Each set takes
    enough of its cohort's ranking to have ``k`` candidates left after excluding itself and the
    sets it shares a non-hub member with.
    """
    cohorts, weights = build_hub_cohorts(sets, hubs)
    columns = [*IDS, "weight", "mean_b"]
    members = cohorts.filter(HAS_MULTIPLE_HUBS)
    non_hub_pairs = materialize(
        symmetrize_pairs(weights, "n_common > 1").select(columns)
    )
    depth = (k + 1 + coalesce("count", lit(0))).alias("depth")
    set_depths = suffix_columns(members, "a").join(
        non_hub_pairs.groupBy("id_a").count(), "id_a", "left"
    )
    set_depths = materialize(set_depths.select("id_a", "cohort_a", depth))
    cohort_depths = set_depths.groupBy("cohort_a").agg(F.max("depth").alias("depth"))
    hub_only_pairs = (
        set_depths.withColumn("position", expr("explode(sequence(0, depth - 1))"))
        .join(_rank_members(cohort_depths, members), ["cohort_a", "position"])
        .filter(col("id_a") != col("id_b"))
        .join(non_hub_pairs, IDS, "left_anti")
    )
    return non_hub_pairs.filter("weight > 0").union(
        materialize(hub_only_pairs.select(columns))
    )


def _rank_members(cohort_depths: DataFrame, members: DataFrame) -> DataFrame:
    """Rank members by weight for each ``cohort_a``. ``position`` is exact only up to ``depth``."""

    def explode_hubs(df: DataFrame, cohort_col: str) -> DataFrame:
        exploded = df.select(
            "*", posexplode(f"{cohort_col}.ratings").alias("hub", "rating")
        )
        return exploded.dropna(subset="rating").drop("rating")

    indexed_members = with_group_position(
        suffix_columns(members, "b"), ["cohort_b"], ["id_b"]
    )
    cohort_sizes = suffix_columns(members, "b").groupBy("cohort_b").count()
    join_inputs = materialize_all(
        explode_hubs(cohort_depths, "cohort_a"), explode_hubs(cohort_sizes, "cohort_b")
    )
    pairs = (
        tiled_join(*join_inputs, "hub", spread=("cohort_a", "cohort_b"))
        .drop("hub")
        .distinct()
    )
    candidates = materialize(
        compute_cohort_weights(pairs)
        .filter("weight > 0")
        .withColumn("position", expr("explode(sequence(0, least(depth, count) - 1))"))
        .join(indexed_members, ["cohort_b", "position"])
        .select("cohort_a", "id_b", "weight", "mean_b")
    )
    return with_group_position(candidates, ["cohort_a"], [desc("weight"), "id_b"])


def _hub_sum_columns() -> dict[str, Column]:
    shared_ratings = expr(_SHARED_HUB_RATINGS)

    def sum_term(name: str) -> Column:
        return aggregate(
            shared_ratings,
            lit(0.0),
            lambda acc, hub: acc + rating_terms(hub.a, hub.b)[name],
        )

    term_names = rating_terms(lit(0), lit(0))
    return {
        "n_common": size(shared_ratings),
        **{name: sum_term(name) for name in term_names},
    }


def _compute_similarities(sums: DataFrame) -> DataFrame:
    means = {
        f"mean_{side}": col(f"mean_{side}") + col(f"cohort_{side}.origin")
        for side in "ab"
    }
    jaccard_score = jaccard(col("n_common"), col("cohort_a.n"), col("cohort_b.n"))
    return weights_from_sums(sums).withColumns({**means, "jaccard": jaccard_score})
