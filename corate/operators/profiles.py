"""Profiling of the rating matrix: its ids, rows, columns, means, size and skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from corate.functions.dates import utc_month
from corate.functions.numeric import pair_count, floor_power_of_two
from corate.operators.cleaning import PAIR_KEY, has_ids
from corate.plans.lookup import lookup_join
from corate.plans.ranking import with_group_position
from corate.plans.reports import build_report_rows, sum_if

KINDS = ("user", "movie")


def other_id(column: str) -> str:
    """Return ``movie_id`` for ``user_id``, and vice versa."""
    if column not in PAIR_KEY:
        raise ValueError(f"Expected one of {PAIR_KEY}, not {column!r}.")
    return PAIR_KEY[1 - PAIR_KEY.index(column)]


def unpivot_by_kind(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each pair into two ``kind, id`` rows, one for its user and one for its movie."""
    id_cols = [col(f"{kind}_id").alias(kind) for kind in KINDS]
    return pairs.unpivot(list(extra_cols), id_cols, "kind", "id")


def select_kind(table: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Select the users or movies from a ``kind, id`` table, keyed by ``user_id`` or ``movie_id``.

    ``columns`` maps each additional output column to its source column.
    """
    aliased_cols = (col(source).alias(name) for name, source in columns.items())
    return table.filter(col("kind") == kind).select(
        col("id").alias(f"{kind}_id"), *aliased_cols
    )


def join_users_and_movies(
    pairs: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Left join the user and movie lookup tables to the pairs; unmatched ids get nulls."""
    with_users = lookup_join(pairs, users, "user_id", "movie_id", "left")
    return lookup_join(with_users, movies, "movie_id", "user_id", "left", source=pairs)


def compute_degrees(pairs: DataFrame) -> DataFrame:
    """Return ``kind, id, n``: the row count of each user and movie."""
    return unpivot_by_kind(pairs).groupBy("kind", "id").agg(count("*").alias("n"))


def build_id_index(pairs: DataFrame) -> DataFrame:
    """Return ``kind, id, idx, n``: the degrees, with a zero-based index per kind in id order."""
    indexed = with_group_position(compute_degrees(pairs), ["kind"], ["id"])
    return indexed.select("kind", "id", col("position").alias("idx"), "n")


def rating_means(ratings: DataFrame) -> DataFrame:
    """Return ``kind, id, n, total, mean`` for each user and movie."""
    return (
        unpivot_by_kind(ratings, "rating")
        .groupBy("kind", "id")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
        .withColumn("mean", col("total") / col("n"))
    )


def build_adjacency_lists(
    pairs: DataFrame, by: str, block_size: int = 1000
) -> DataFrame:
    """Return ``by, block_no, members, n``: each user's movies or movie's raters, in sorted blocks.

    A list never has to fit in one row or one task; ``n`` is its total length across all blocks.
    """
    member_col = other_id(by)
    block_no = floor(col("position") / block_size).cast("int")
    return (
        with_group_position(pairs.select(PAIR_KEY), [by], [member_col])
        .groupBy(by, block_no.alias("block_no"))
        .agg(
            sort_array(collect_list(member_col)).alias("members"),
            F.max("group_rows").alias("n"),
        )
    )


def build_rating_vectors(ratings: DataFrame, by: str) -> DataFrame:
    """Return ``by, members, ratings``: each sparse rating vector as two aligned arrays.

    Each vector is a single row. Its length is bounded by the number of movies for a user, but by
    the number of users for a movie. Use ``build_adjacency_lists`` if that is too large.
    """
    entry = struct(col(other_id(by)).alias("member"), "rating")
    vectors = ratings.groupBy(by).agg(sort_array(collect_list(entry)).alias("entries"))
    return vectors.select(
        by,
        col("entries.member").alias("members"),
        col("entries.rating").alias("ratings"),
    )


def matrix_stats(pairs: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Return ``subset, n_pairs, n_users, n_movies, density`` for each named filter on the pairs."""
    counts_per_id = (
        unpivot_by_kind(pairs.withColumns(dict(subsets)), *subsets)
        .groupBy("kind", "id")
        .agg(*(count_if(name).alias(name) for name in subsets))
    )
    is_user = col("kind") == "user"
    subset_sizes = build_report_rows(
        counts_per_id,
        (
            {
                "subset": name,
                "n_pairs": sum_if(is_user, name),
                "n_users": count_if(is_user & (col(name) > 0)),
                "n_movies": count_if(~is_user & (col(name) > 0)),
            }
            for name in subsets
        ),
    )
    n_cells = col("n_users").cast("double") * col("n_movies")
    return subset_sizes.withColumn("density", try_divide("n_pairs", n_cells))


def activity_histogram(pairs: DataFrame) -> DataFrame:
    """Count users and movies, and the co-rating pairs they generate, by power-of-two degree bucket."""
    return (
        compute_degrees(pairs)
        .groupBy("kind", floor_power_of_two(col("n")).alias("min_degree"))
        .agg(
            count("*").alias("n_ids"),
            F.sum("n").alias("n_ratings"),
            F.max("n").alias("max_degree"),
            F.sum(pair_count(col("n"))).alias("n_co_ratings"),
        )
    )


def matrix_growth(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return cumulative row counts and approximate distinct users, movies and pairs by UTC month.

    Each month is reduced to HyperLogLog sketches before the shuffle, so the running totals work
    on one small row per month. The default sketch size has a standard error of 0.8%.
    """
    distinct_keys = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_pairs": xxhash64(*PAIR_KEY),
    }
    monthly_sketches = (
        df.filter(has_ids() & col("rated_at").isNotNull())
        .groupBy(utc_month("rated_at").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(key, sketch_bits).alias(name)
                for name, key in distinct_keys.items()
            ),
        )
    )
    window = Window.orderBy("month_start")
    totals = {
        name: hll_sketch_estimate(hll_union_agg(name).over(window))
        for name in distinct_keys
    }
    return monthly_sketches.withColumns(
        {"n_rows": F.sum("n_rows").over(window), **totals}
    )
