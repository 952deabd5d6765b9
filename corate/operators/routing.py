"""Cost-based routing of requests between two strategies for computing Pearson weights.

A request consists of a set (its anchor) and a member. It needs the anchor's weight with every set
containing that member: a user's with the movie's raters, or a movie's with the user's movies.

* The pairwise strategy generates only those pairs and intersects each pair's two sets. Its cost is
  proportional to the smaller set of each pair, regardless of the rest of the table.
* The sweep strategy joins the anchor to all sets on all of its members. Its cost is proportional
  to the popularity of those members, but is paid once for any number of requests.

With a long tail of popular members, the total sweep cost is quadratic in the table size, while most
requests need few pairs. The opposite holds for a request for a very popular movie. Both strategies
produce the same weights.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    expr,
    least,
    lit,
    struct,
)

from corate.operators.cleaning import PAIR_KEY
from corate.operators.overlap import as_sets, compute_set_sizes
from corate.operators.profiles import other_id
from corate.plans.lookup import lookup_join
from corate.plans.reports import sum_if
from corate.plans.scratch import materialize

# Approximate join rows per candidate pair under the pairwise strategy, even for small sets.
_ROWS_PER_PAIR = 8


class RequestRoutes(NamedTuple):
    """The requests for each strategy (None if empty) and the result of ``compute_set_sizes``."""

    paired: DataFrame | None
    swept: DataFrame | None
    sizes: DataFrame


def sweeping_all_pays(
    train: DataFrame, requests: DataFrame, by: str, hubs: list[int]
) -> bool:
    """Return whether the requests need so many pairs that sweeping all sets is at least as cheap.

    This is the case for a 20% holdout, and lets the caller skip ``route_requests``.
    ``hubs`` are the members excluded from the sweep's join.
    """
    member_counts = (
        _union_train_and_requests(train, requests, by)
        .filter(~col("member").isin(hubs))
        .groupBy("member")
        .agg(
            expr("double(count_if(is_held)) AS held"),
            expr("count_if(NOT is_held) AS asked"),
        )
    )
    sweep_cost, n_pairs = member_counts.selectExpr(
        "sum(held * held)", "sum(held * asked)"
    ).first()
    return not sweep_cost or sweep_cost <= _ROWS_PER_PAIR * n_pairs


def route_requests(
    train: DataFrame, requests: DataFrame, by: str, hubs: list[int]
) -> RequestRoutes:
    """Route all requests of each anchor to the strategy with fewer estimated join rows.

    Anchors that cannot have a neighbour are dropped: those with fewer than two members, and those
    whose requested members do not appear in any set.
    """
    sets = as_sets(train, by)
    sizes = compute_set_sizes(sets)
    member_stats = materialize(
        lookup_join(sets, sizes, "id", "member")
        .groupBy("member")
        .agg(expr("double(count(*)) AS length"), expr("double(sum(n)) AS volume"))
    )
    is_train = col("is_held")
    is_hub = col("member").isin(hubs)
    set_size = count_if(is_train)
    n_pairs = sum_if(~is_train, "length")
    pairwise_cost = n_pairs + least(n_pairs * set_size, sum_if(~is_train, "volume"))
    anchor_routes = materialize(
        lookup_join(
            _union_train_and_requests(train, requests, by), member_stats, "member", "id"
        )
        .groupBy(col("id").alias(by))
        .agg(
            (pairwise_cost < sum_if(is_train & ~is_hub, "length")).alias("is_paired"),
            ((set_size > 1) & (n_pairs > 0)).alias("has_pairs"),
        )
        .filter("has_pairs")
    )
    (used_routes,) = anchor_routes.agg(collect_set("is_paired")).first()
    routed = lookup_join(requests.select(PAIR_KEY), anchor_routes, by, other_id(by))
    paired, swept = (
        (
            materialize(routed.filter(col("is_paired") == route).select(PAIR_KEY))
            if route in used_routes
            else None
        )
        for route in (True, False)
    )
    return RequestRoutes(paired, swept, sizes)


def flag_smaller_sets(
    ratings: DataFrame, requests: DataFrame, sizes: DataFrame, by: str
) -> DataFrame:
    """Return ``by, n, is_smaller`` for each set in a pair the requests need, without generating pairs.

    ``ratings`` has all ratings of the requested members, and ``sizes`` is ``id, n``. ``is_smaller``
    is true if the set is the smaller side of at least one pair, with ties going to the smaller id.
    For any other set, only the members it shares with a flagged set can affect a weight.
    """
    entries = materialize(
        lookup_join(
            _union_train_and_requests(ratings, requests, by), sizes, "id", "member"
        )
    )
    sort_key = struct("n", "id")
    opposite_side = (~col("is_held")).alias("is_held")
    max_partners = materialize(
        entries.groupBy("member", opposite_side).agg(F.max(sort_key).alias("largest"))
    )
    return (
        lookup_join(entries, max_partners, ["member", "is_held"], "id")
        .withColumn("is_smaller", sort_key < col("largest"))
        .groupBy(col("id").alias(by), "n")
        .agg(bool_or("is_smaller").alias("is_smaller"))
    )


def _union_train_and_requests(
    train: DataFrame, requests: DataFrame, by: str
) -> DataFrame:
    train_sets = as_sets(train, by).withColumn("is_held", lit(True))
    return train_sets.union(as_sets(requests, by).withColumn("is_held", lit(False)))
