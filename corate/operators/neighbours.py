"""Neighbour search: find the neighbours that contribute to each requested prediction.

A result has one row per request and neighbour: ``user_id, movie_id, neighbour_id, weight,
neighbour_rating``. A neighbouring movie is one the user rated, and a neighbouring user is one who
rated the movie. Neighbours with weight 0 do not affect predictions and are omitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from corate.functions.home_steps import asked_co_ratings
from corate.functions.numeric import jaccard
from corate.operators.cleaning import PAIR_KEY
from corate.operators.cohorts import (
    HAS_MULTIPLE_HUBS,
    dominant_hubs,
    build_hub_cohorts,
    compute_cohort_weights,
)
from corate.operators.overlap import (
    IDS,
    as_sets,
    canonicalize_pairs,
    intersect_lists,
    measure_self_join,
    pick_hubs,
    compute_set_sizes,
    join_both_sides,
)
from corate.operators.pearson import (
    SUM_COLUMNS,
    build_neighbour_lists,
    build_directed_neighbour_lists,
    pearson_weights,
    pearson_weights_for_pairs,
    compute_centred_weights,
)
from corate.operators.profiles import other_id
from corate.operators.routing import route_requests, sweeping_all_pays
from corate.operators.sweeps import sweep_pairs
from corate.plans.lookup import lookup_join
from corate.plans.parallel import run_in_parallel, materialize_all
from corate.plans.ranking import top_k, with_group_position
from corate.plans.scratch import materialize
from corate.plans.tiling import JoinStats, tiled_join

DEFAULT_NEIGHBOURS = 20

# Weights are small enough to materialize if the self-join output fits in this many tiles.
_MATERIALIZE_TILES = 16


def user_neighbours(
    train: DataFrame, requests: DataFrame, k: int | None = None
) -> DataFrame:
    """Return the movie's raters, with their mean over co-rated movies as ``neighbour_mean``.

    With ``k``, raters who cannot be among the ``k`` nearest may be omitted. Without it, raters with
    equal weight and mean may be merged into one row with a null id, their summed weight and their
    mean rating.
    """
    return _NeighbourSearch(train, "user_id", {"neighbour_mean": "mean_b"}).neighbours(
        requests, k
    )


def movie_neighbours(
    train: DataFrame, requests: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return the user's movies. Those that cannot be among the ``k`` nearest may be omitted."""
    return _NeighbourSearch(train, "movie_id", {}).neighbours(requests, k)


def similar_neighbours(
    train: DataFrame, requests: DataFrame, similar: DataFrame
) -> DataFrame:
    """Return the user's movies that are paired with the movie in ``similar``, with ``jaccard``.

    ``similar`` holds pairs scored over the training raters. Weights are computed only for these.
    """
    weights = pearson_weights_for_pairs(
        similar.filter(col("n_common") > 1), train, "movie_id"
    )
    neighbour_lists = build_neighbour_lists(
        _with_jaccard(weights), "movie_id", jaccard="jaccard"
    )
    return join_neighbour_ratings(
        train, requests, materialize(neighbour_lists), "movie_id"
    )


def find_jaccard_neighbours(
    train: DataFrame, requests: DataFrame, threshold: float
) -> DataFrame:
    """Return all the user's movies whose exact ``jaccard`` with the movie reaches the threshold.

    Movies with equal weight and score may be merged into one row, as in ``user_neighbours``.
    """
    search = _NeighbourSearch(
        train, "movie_id", {"jaccard": "jaccard"}, f"jaccard >= {float(threshold)}D"
    )
    return search.neighbours(requests, None)


def top_k_neighbours(neighbours: DataFrame, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Keep each request's top ``k`` by signed weight and add ``place``. Ties go to the smaller id."""
    return top_k(neighbours, PAIR_KEY, [desc("weight"), "neighbour_id"], k)


def join_neighbour_ratings(
    train: DataFrame, requests: DataFrame, neighbour_lists: DataFrame, by: str
) -> DataFrame:
    """Join the materialized ``neighbour_lists`` of ``by`` to the ratings their weights apply to.

    A request's neighbours are the intersection of a list of weights and a list of ratings. Either
    can be huge, for a very popular movie or a very active user, so each request scans the shorter
    list and looks up its entries in the other.
    """
    other_col = other_id(by)
    ratings = _select_neighbour_ratings(train, by)
    weight_counts, rating_counts = materialize_all(
        neighbour_lists.groupBy(by).count(), ratings.groupBy(other_col).count()
    )
    routed = materialize(
        requests.join(weight_counts.toDF(by, "n_weights"), by)
        .join(rating_counts.toDF(other_col, "n_ratings"), other_col)
        .select(*PAIR_KEY, (col("n_weights") < col("n_ratings")).alias("fewer_weights"))
    )
    weight_scan_requests = routed.filter(col("fewer_weights")).select(PAIR_KEY)
    rating_scan_requests = routed.filter(~col("fewer_weights")).select(PAIR_KEY)
    intersect = partial(intersect_lists, entry="neighbour_id")
    scan_weights = partial(
        intersect,
        weight_scan_requests,
        neighbour_lists,
        ratings,
        (by, other_col),
        lengths=weight_counts,
    )
    scan_ratings = partial(
        intersect,
        rating_scan_requests,
        ratings,
        neighbour_lists,
        (other_col, by),
        lengths=rating_counts,
    )
    # Each branch shuffles all ratings even if it has no requests, so skip an empty one.
    if rating_scan_requests.isEmpty():
        return scan_weights()
    if weight_scan_requests.isEmpty():
        return scan_ratings()
    return DataFrame.unionByName(
        *run_in_parallel(train.sparkSession, scan_weights, scan_ratings)
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Strategies for finding neighbours among the sets keyed by ``by``.

    ``extras`` maps additional output columns to columns of the weights, and ``condition`` is a SQL
    predicate that each weight must satisfy.
    """

    train: DataFrame
    by: str
    extras: dict[str, str]
    condition: str = "true"

    def neighbours(self, requests: DataFrame, k: int | None) -> DataFrame:
        """Find each request's neighbours using the cheaper strategy; see ``routing``."""
        load = measure_self_join(as_sets(self.train, self.by, "rating"))
        hubs = dominant_hubs(load)
        if len(hubs) > 1:
            sweep_all = sweep_anchors = partial(self._by_cohort, hubs=hubs, k=k)
        else:
            hubs = pick_hubs(load)[:1]
            sweep_all = partial(self._swept, load=load, only_anchors=False)
            sweep_anchors = partial(self._swept, load=load, only_anchors=True)
        if sweeping_all_pays(self.train, requests, self.by, hubs):
            return sweep_all(requests)

        pairwise_requests, sweep_requests, set_sizes = route_requests(
            self.train, requests, self.by, hubs
        )
        if sweep_requests is None:
            return self._paired(
                requests.limit(0) if pairwise_requests is None else pairwise_requests,
                set_sizes,
            )
        strategies = [partial(sweep_anchors, sweep_requests)]
        if pairwise_requests is not None:
            strategies.append(partial(self._paired, pairwise_requests, set_sizes))
        return reduce(
            DataFrame.unionByName, run_in_parallel(self.train.sparkSession, *strategies)
        )

    def _paired(self, requests: DataFrame, set_sizes: DataFrame) -> DataFrame:
        """Generate candidate pairs from the requests and compute one weight per distinct pair."""
        join_keys = [self.by, "neighbour_id"]
        ratings = _select_neighbour_ratings(self.train, self.by)
        candidates = tiled_join(
            requests.select(PAIR_KEY), ratings, other_id(self.by), tuple(join_keys)
        )
        candidates = materialize(candidates.filter(col(self.by) != col("neighbour_id")))
        pairs = canonicalize_pairs(candidates.select(join_keys).toDF(*IDS)).distinct()
        sized_pairs = materialize(join_both_sides(pairs, set_sizes.filter("n > 1")))
        return candidates.join(
            self._lists(pearson_weights_for_pairs(sized_pairs, self.train, self.by)),
            join_keys,
        )

    def _swept(
        self, requests: DataFrame, load: JoinStats, only_anchors: bool
    ) -> DataFrame:
        """Compute weights for all overlapping pairs, or only for those of the requests' anchors."""
        top_hub_work = load.heaviest[0].work if pick_hubs(load) else 0
        # The join stats cover all sets, so they cannot predict how many weights a few anchors have.
        if (
            not only_anchors
            and load.work - top_hub_work > _MATERIALIZE_TILES * load.size**2
        ):
            return self._swept_at_home(requests, load)
        weights = pearson_weights(
            self.train, self.by, requests if only_anchors else None, load
        )
        if "jaccard" in self.extras:
            weights = join_both_sides(
                weights, compute_set_sizes(as_sets(self.train, self.by))
            )
        return join_neighbour_ratings(
            self.train, requests, materialize(self._lists(weights)), self.by
        )

    def _swept_at_home(self, requests: DataFrame, load: JoinStats) -> DataFrame:
        """Join each anchor's pairs to its requests within the task that generates the pairs."""
        by = self.by
        other_col = other_id(self.by)
        hubs = pick_hubs(load)
        size_aggs = {"n": count_if("is_listed")} if "jaccard" in self.extras else {}
        local_step = partial(asked_co_ratings, hubs=hubs, traits=list(size_aggs))
        fields = [
            f"{name}_{side} bigint" for name in ("id", *size_aggs) for side in "ab"
        ]
        fields += ["member bigint, rating_b double, n_common bigint"]
        schema = ", ".join([*fields, *(f"{name} double" for name in SUM_COLUMNS)])
        id_mapping = {by: "id_a", "neighbour_id": "id_b"}
        rating_mapping = {other_col: "member", "neighbour_rating": "rating_b"}

        def join_requests(sets: DataFrame, sums: DataFrame) -> DataFrame:
            neighbour_lists = sums.filter("n_common > 1").selectExpr(
                *(f"{source} AS {name}" for name, source in id_mapping.items()),
                *(
                    "n_common",
                    *SUM_COLUMNS,
                    *(f"{name}_{side}" for name in size_aggs for side in "ab"),
                ),
            )
            ratings = sets.toDF(by, other_col, "rating")
            joined = join_neighbour_ratings(
                ratings, requests, materialize(neighbour_lists), by
            )
            return joined.withColumnsRenamed(id_mapping | rating_mapping)

        def compute_sums(sets: DataFrame) -> DataFrame:
            request_sets = as_sets(requests, by)
            return sweep_pairs(
                sets,
                hubs,
                local_step,
                schema,
                partial(join_requests, sets),
                request_sets,
                **size_aggs,
            )

        weights = compute_centred_weights(
            as_sets(self.train, by, "rating"), compute_sums, load
        )
        # Unlike a filter, explode is not pushed down, so each weight is computed only once.
        filter_expr = (
            f"explode(if(weight <> 0 AND {self.condition}, array(true), NULL))"
        )
        scored = (_with_jaccard(weights) if size_aggs else weights).selectExpr(
            "*", filter_expr
        )
        return build_directed_neighbour_lists(
            scored, by, **rating_mapping, **self.extras
        )

    def _by_cohort(
        self, requests: DataFrame, hubs: list[int], k: int | None
    ) -> DataFrame:
        """Sweep with multiple hubs: weight hub-only neighbours per cohort and the rest per pair."""
        train = self.train
        by = self.by
        extras = self.extras
        sets = as_sets(train, by, "rating")
        anchors = requests.select(col(by).alias("id"))
        cohorts, weights = build_hub_cohorts(
            sets, hubs, anchors, by_size="jaccard" in extras
        )
        neighbour_lists = build_neighbour_lists(
            weights, by, "n_common > 1", cohort_b="cohort_b", **extras
        )
        # Add a zero-weight self pair so that a set is not counted as its own hub-only neighbour.
        self_pair_exprs = (
            f"id AS {by}",
            "id AS neighbour_id",
            "0D AS weight",
            "cohort AS cohort_b",
        )
        neighbour_lists = neighbour_lists.unionByName(
            cohorts.selectExpr(*self_pair_exprs), allowMissingColumns=True
        )
        direct_neighbours = materialize(
            join_neighbour_ratings(train, requests, materialize(neighbour_lists), by)
        )
        hub_only_neighbours = _find_hub_only_neighbours(
            train, requests, cohorts, direct_neighbours, by, k
        )
        hub_only_neighbours = hub_only_neighbours.withColumns(
            {name: col(source) for name, source in extras.items()}
        )
        columns = [*PAIR_KEY, "neighbour_id", "weight", "neighbour_rating", *extras]
        all_neighbours = (
            direct_neighbours.filter("weight <> 0")
            .select(columns)
            .union(hub_only_neighbours.select(columns))
        )
        return all_neighbours.filter(self.condition)

    def _lists(self, weights: DataFrame) -> DataFrame:
        scored = _with_jaccard(weights) if "jaccard" in self.extras else weights
        return build_neighbour_lists(
            scored, self.by, f"weight <> 0 AND {self.condition}", **self.extras
        )


def _with_jaccard(weights: DataFrame) -> DataFrame:
    return weights.withColumn(
        "jaccard", jaccard(col("n_common"), col("n_a"), col("n_b"))
    )


def _select_neighbour_ratings(train: DataFrame, by: str) -> DataFrame:
    return train.selectExpr(
        other_id(by), f"{by} AS neighbour_id", "rating AS neighbour_rating"
    )


def _find_hub_only_neighbours(
    train: DataFrame,
    requests: DataFrame,
    cohorts: DataFrame,
    direct_neighbours: DataFrame,
    by: str,
    k: int | None,
) -> DataFrame:
    """Return neighbours that share only hubs: one row per cohort, or its ``k`` smallest ids."""
    other_col = other_id(by)
    group_keys = [other_id(by), "cohort_b"]
    cohorts = cohorts.filter(HAS_MULTIPLE_HUBS)
    cohort_ratings = lookup_join(
        train.select(*PAIR_KEY, "rating"), cohorts.toDF(by, "cohort_b"), by, other_col
    )
    column_mapping = {by: "neighbour_id", "rating": "neighbour_rating"}
    cohort_ratings = materialize(cohort_ratings.withColumnsRenamed(column_mapping))
    row_count = count("*")
    rating_sum = F.sum("neighbour_rating")
    cohort_requests, cohort_totals = materialize_all(
        lookup_join(
            requests.select(PAIR_KEY), cohorts.toDF(by, "cohort_a"), by, other_col
        ),
        cohort_ratings.groupBy(group_keys).agg(
            row_count.alias("n"), rating_sum.alias("total")
        ),
    )
    direct_totals = direct_neighbours.groupBy(by, *group_keys).agg(
        row_count.alias("n_known"), rating_sum.alias("total_known")
    )
    cohort_weights = (
        compute_cohort_weights(
            tiled_join(
                cohort_requests, cohort_totals, other_col, spread=(by, "cohort_b")
            )
        )
        .join(direct_totals, [by, *group_keys], "left")
        .fillna(0, ["n_known", "total_known"])
        .filter("n > n_known")
    )
    if k is None:
        merged_columns = {
            "neighbour_id": lit(None).cast("bigint"),
            "weight": expr("weight * (n - n_known)"),
            "neighbour_rating": expr("(total - total_known) / (n - n_known)"),
        }
        return cohort_weights.withColumns(merged_columns)
    return (
        cohort_weights.withColumn(
            "position", expr(f"explode(sequence(0, least(n, {k} + n_known) - 1))")
        )
        .join(
            with_group_position(cohort_ratings, group_keys, ["neighbour_id"]),
            [*group_keys, "position"],
        )
        .join(direct_neighbours, [*PAIR_KEY, "neighbour_id"], "left_anti")
    )
