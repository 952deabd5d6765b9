"""Graph algorithms over ratings and similar pairs: connected components and the k-core."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
    xxhash64,
)

from corate.operators.copies import group_duplicate_sets, summarise_sets
from corate.operators.jaccard import DEFAULT_THRESHOLD, find_similar_representatives
from corate.operators.overlap import (
    IDS,
    symmetrize_pairs,
    canonicalize_pairs,
    join_both_sides,
)
from corate.operators.profiles import KINDS, compute_degrees, select_kind
from corate.plans.lookup import lookup_join
from corate.plans.scratch import materialize, stores_result, replace_materialized

# Reusing one hash order for several passes lets a hub propagate its label to all its neighbours.
_PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, label`` for each node in ``id_a, id_b``; the label is a node of its component.

    Each pass contracts the nodes whose neighbourhoods have the same minimum in a random order,
    which shrinks even a long chain by a constant factor (Bögeholz et al., "In-database connected
    component analysis", 2020). Adjacency lists are never collected.
    """
    edges = materialize(edges.select(IDS))
    label_maps = []
    while not label_maps or not edges.isEmpty():
        label_maps.append(
            _label_by_min_hash(edges, seed=len(label_maps) // _PASSES_PER_SEED)
        )
        contracted = (
            join_both_sides(edges, label_maps[-1])
            .select("label_a", "label_b")
            .toDF(*IDS)
        )
        edges = replace_materialized(
            edges, canonicalize_pairs(contracted.filter("id_a <> id_b")).distinct()
        )

    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        joined = lookup_join(
            previous_labels, labels.toDF("label", "final"), "label", "id", "left"
        )
        labels = replace_materialized(
            labels, joined.select("id", coalesce("final", "label").alias("label"))
        )
    return labels


def cluster_similar_sets(
    sets: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``id, group_id, group_size`` for the connected components of the similarity graph."""
    duplicate_groups = group_duplicate_sets(summarise_sets(sets), sets)
    labels = connected_components(
        find_similar_representatives(sets, duplicate_groups, threshold)
    )
    members = duplicate_groups.join(
        labels.toDF("group_id", "label"), "group_id"
    ).select("id", "label")
    clusters = members.groupBy("label").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, materialize(clusters), "label", "id").drop("label")


def summarize_rating_components(pairs: DataFrame) -> DataFrame:
    """Return ``component_id, n_users, n_movies, n_pairs`` per component of the user-movie graph.

    Each user is first contracted into one of their movies, which leaves a graph of movies only.
    """
    users = materialize(
        pairs.groupBy("user_id").agg(
            F.min("movie_id").alias("id"), count("*").alias("n_pairs")
        )
    )
    edges = pairs.join(users, "user_id").select("id", "movie_id").toDF(*IDS)
    contracted_users = users.groupBy("id").agg(
        F.min("user_id").alias("first_user"),
        count("*").alias("n_users"),
        F.sum("n_pairs").alias("n_pairs"),
    )
    return (
        connected_components(edges.distinct())
        .join(contracted_users, "id", "left")
        .groupBy("label")
        .agg(
            F.min("first_user").alias("component_id"),
            F.sum("n_users").alias("n_users"),
            count("*").alias("n_movies"),
            F.sum("n_pairs").alias("n_pairs"),
        )
        .drop("label")
    )


@stores_result
def dense_core(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Return the k-core: the largest subset where each user and movie has at least ``min_ratings``.

    Users and movies below the minimum are removed iteratively until none remain. Each pass
    aggregates only the ratings of the nodes just removed and updates the degrees. The ratings are
    rematerialized whenever a third of them have been removed, so later passes scan little more
    than the remaining rows.
    """
    degrees = materialize(compute_degrees(ratings))
    is_below_min = col("n") < min_ratings
    stored_degree_sum = None
    while True:
        n_below_min, degree_sum = degrees.agg(
            count_if(is_below_min), F.sum("n")
        ).first()
        if not n_below_min:
            return _filter_ratings_by_ids(ratings, degrees)
        stored_degree_sum = stored_degree_sum or degree_sum
        if 3 * degree_sum <= 2 * stored_degree_sum:
            ratings, stored_degree_sum = (
                materialize(_filter_ratings_by_ids(ratings, degrees)),
                degree_sum,
            )
        removed_by_user, removed_by_movie = (
            ratings.join(
                select_kind(degrees.filter(is_below_min), kind),
                f"{kind}_id",
                "left_semi",
            )
            for kind in KINDS
        )
        # A rating is counted twice only if both endpoints are removed, so neither degree matters.
        decrements = compute_degrees(
            removed_by_user.unionByName(removed_by_movie)
        ).withColumnRenamed("n", "lost")
        new_degree = col("n") - coalesce("lost", lit(0))
        retained = degrees.filter(~is_below_min).join(
            decrements, ["kind", "id"], "left"
        )
        degrees = replace_materialized(
            degrees, retained.select("kind", "id", new_degree.alias("n"))
        )


def _filter_ratings_by_ids(ratings: DataFrame, degrees: DataFrame) -> DataFrame:
    filtered = ratings
    for kind in KINDS:
        filtered = filtered.join(select_kind(degrees, kind), f"{kind}_id", "left_semi")
    return filtered.select(ratings.columns)


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``id, label``, where the label has the lowest hash of a node and its neighbours."""

    def hash_node(id_col: str) -> Column:
        return xxhash64(lit(seed), id_col)

    min_neighbours = (
        symmetrize_pairs(edges)
        .groupBy("id_a")
        .agg(min_by("id_b", hash_node("id_b")).alias("id_b"))
    )
    label = when(hash_node("id_b") < hash_node("id_a"), col("id_b")).otherwise(
        col("id_a")
    )
    return materialize(
        min_neighbours.select(col("id_a").alias("id"), label.alias("label"))
    )
