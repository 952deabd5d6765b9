"""Matrix factorisation by alternating least squares (ALS), supporting arbitrary 64-bit ids.

Each rating block builds and solves the normal equations for its own ids. The equations are
additive, so those of a hot key, such as a very popular movie, are summed across blocks.
Initialisation depends only on the seed and the ids, so the same ratings produce the same vectors
at any scale and on any cluster.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, lit, zip_with

from corate.functions.hashing import deterministic_uniform
from corate.functions.kernels import (
    fit_block,
    relay_block,
    solve_symmetric,
    squared_errors,
)
from corate.functions.vectors import dot, dot_of_any_rank
from corate.operators.baselines import (
    cold_start_source,
    mean_rating,
    overall_mean,
    with_means,
)
from corate.operators.cleaning import PAIR_KEY
from corate.operators.profiles import (
    KINDS,
    select_kind,
    rating_means,
    join_users_and_movies,
)
from corate.operators.rating_blocks import (
    OTHER_KIND,
    MESSAGE_SCHEMA,
    RatingBlocks,
    pack_vector_messages,
    rating_blocks,
)
from corate.plans.lookup import lookup_join
from corate.plans.parallel import run_in_parallel
from corate.plans.scratch import materialize, scratch_scope, replace_materialized

VECTOR_SCHEMA = "kind string, id bigint, n_ratings bigint, features array<double>"

_BLOCK_FIT_SCHEMA = (
    "id bigint, n_ratings bigint, readers array<int>, features array<double>, "
    "upper_triangle array<double>, right_side array<double>, squared_error double"
)
# Checkpoint interval, which limits retained shuffle files and the work lost on failure.
_ITERATIONS_PER_PLAN = 2


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. A vector's L2 penalty is ``reg`` times its number of ratings."""

    rank: int = 5
    iterations: int = 10
    reg: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.reg) <= 0:
            raise ValueError(
                f"Rank, iterations and regularisation must be positive: {self}."
            )


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``vectors`` has ``kind, id, n_ratings, features`` per user and movie."""

    vectors: DataFrame
    settings: AlsSettings

    def of(self, kind: str) -> DataFrame:
        """Return the user or movie factors as ``id, vector``."""
        return select_kind(self.vectors, kind, vector="features").toDF("id", "vector")

    def score(self, pairs: DataFrame, name: str = "prediction") -> DataFrame:
        """Add each pair's unclamped dot product, or null if its user or movie is unknown."""
        dot_product = dot("user_vector", "movie_vector", self.settings.rank)
        return _join_vectors(pairs, self.vectors).select(
            *pairs.columns, dot_product.alias(name)
        )


def fit_als(train: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a factor vector for every user and movie from the explicit ratings in ``train``."""
    return fit_als_models(train, [settings])[0]


def fit_als_models(
    train: DataFrame, settings_grid: Sequence[AlsSettings], with_errors: bool = False
) -> list[FactorModel]:
    """Fit a model for each of several settings in parallel, partitioning the ratings only once.

    Settings that differ only in iteration count share one run and use its intermediate results.
    ``with_errors`` adds ``squared_error`` to the vectors, summed over a user's training ratings. It
    is null for movies, and for the few users whose ratings are split across several blocks.
    """
    spark = train.sparkSession
    iterations_by_run = {}
    models = {}
    for settings in settings_grid:
        iterations_by_run.setdefault(replace(settings, iterations=1), set()).add(
            settings.iterations
        )
    max_rank = max((settings.rank for settings in settings_grid), default=1)
    with scratch_scope(spark) as keep, rating_blocks(train, max_rank) as blocks_by_kind:

        def run(settings: AlsSettings) -> None:
            for model in _run_als_iterations(
                blocks_by_kind, settings, iterations_by_run[settings], with_errors
            ):
                models[model.settings] = replace(model, vectors=keep(model.vectors))

        run_in_parallel(
            spark, *(partial(run, settings) for settings in iterations_by_run)
        )
    return [models[settings] for settings in settings_grid]


def score_models(pairs: DataFrame, models: Sequence[FactorModel]) -> DataFrame:
    """Add a ``predictions`` array with one score per model. Models must share a training set.

    The models' vectors are combined into one table first, so ``pairs`` is joined only twice.
    """
    feature_cols = [f"part_{i}" for i in range(len(models))]
    factor_dfs = (
        model.vectors.select("kind", "id", col("features").alias(feature_col))
        for model, feature_col in zip(models, feature_cols)
    )
    joined = reduce(lambda left, right: left.join(right, ["kind", "id"]), factor_dfs)
    vectors = materialize(
        joined.select("kind", "id", array(*feature_cols).alias("features"))
    )
    # Unrolling this many terms would make the generated method too large for the JIT compiler.
    predictions = zip_with("user_vector", "movie_vector", dot_of_any_rank).alias(
        "predictions"
    )
    return _join_vectors(pairs, vectors).select(*pairs.columns, predictions)


def predict_als(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Predict ratings, dropping requests whose user or movie is unknown to the model."""
    scored = model.score(requests.select(PAIR_KEY)).dropna(subset="prediction")
    return scored.withColumn("source", lit("als"))


def predict_als_with_fallback(
    model: FactorModel, train: DataFrame, requests: DataFrame
) -> DataFrame:
    """Predict every request, falling back to the user, movie or global mean, in that order."""
    scored = with_means(model.score(requests), materialize(rating_means(train)))
    prediction = coalesce(
        "prediction", mean_rating("user"), mean_rating("movie"), overall_mean(train)
    )
    return scored.select(
        *PAIR_KEY,
        prediction.alias("prediction"),
        cold_start_source("als").alias("source"),
    )


def solve_vectors(ratings: DataFrame, model: FactorModel, kind: str) -> DataFrame:
    """Solve for the least-squares vectors of one ``kind``, holding the model's other kind fixed.

    Ratings that have no matching fixed vector in the model are ignored.
    """
    other_kind = OTHER_KIND[kind]
    dims = range(model.settings.rank)
    fixed_vectors = model.of(other_kind).toDF(f"{other_kind}_id", "vector")
    joined = lookup_join(ratings, fixed_vectors, f"{other_kind}_id", f"{kind}_id")
    upper_triangle = (
        f"sum(vector[{i}] * vector[{j}])"
        + f" + {model.settings.reg}D * count(*)" * (i == j)
        for i in dims
        for j in dims[i:]
    )
    right_side = (f"sum(vector[{i}] * rating)" for i in dims)
    # Partial aggregates are several times larger than a row, so co-locate each id's rows first.
    # Range partitioning does that for typical ids while still spreading a hot key over many tasks.
    repartitioned = joined.repartitionByRange(f"{kind}_id", f"{other_kind}_id")
    by_id = repartitioned.groupBy(col(f"{kind}_id").alias("id"))
    return _to_vector_rows(
        _solve_normal_equations(by_id, "count(*)", upper_triangle, right_side), kind
    )


def _join_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    factor_dfs = (
        select_kind(vectors, kind, **{f"{kind}_vector": "features"}) for kind in KINDS
    )
    return join_users_and_movies(pairs, *factor_dfs)


def _run_als_iterations(
    blocks_by_kind: Mapping[str, RatingBlocks],
    settings: AlsSettings,
    output_iterations: Collection[int],
    with_errors: bool,
) -> Iterator[FactorModel]:
    """Yield a model at each of ``output_iterations``, valid only until the next is requested."""
    # Initialise the first component to 1 so that it captures the overall rating level.
    noise = (
        deterministic_uniform(settings.seed, lit(i), "id") - 0.5
        for i in range(1, settings.rank)
    )
    user_ids = blocks_by_kind["movie"].needed_ids()
    messages = pack_vector_messages(
        user_ids.withColumn("features", array(lit(1.0), *noise))
    )
    checkpoints = {}
    extra_cols = ["squared_error"] if with_errors else []
    for iteration in range(1, max(output_iterations) + 1):
        vectors = []
        for kind in reversed(KINDS):
            blocks = blocks_by_kind[kind]
            should_checkpoint = kind == "user" and iteration % _ITERATIONS_PER_PLAN == 0
            if not should_checkpoint and iteration not in output_iterations:
                messages = _fit_blocks_to_messages(blocks, messages, settings.reg)
                continue
            compute_errors = (
                with_errors and kind == "user" and iteration in output_iterations
            )
            fits = _fit_blocks(blocks, messages, settings.reg, compute_errors)
            fits = (
                replace_materialized(checkpoints[kind], fits)
                if kind in checkpoints
                else materialize(fits)
            )
            solved, routed = (
                _unite_slices(fits, settings.rank)
                if blocks.has_slices
                else (fits, fits)
            )
            messages, checkpoints[kind] = pack_vector_messages(routed), fits
            if iteration in output_iterations:
                vectors.append(_to_vector_rows(solved, kind, *extra_cols))
        if vectors:
            yield FactorModel(
                DataFrame.union(*vectors), replace(settings, iterations=iteration)
            )


def _fit_blocks_to_messages(
    blocks: RatingBlocks, messages: DataFrame, reg: float
) -> DataFrame:
    """Run an intermediate ALS step, emitting packed messages for the next step instead of rows."""
    return blocks.receive(
        messages,
        partial(relay_block, reg=reg, n_blocks=blocks.n_blocks),
        MESSAGE_SCHEMA,
    )


def _fit_blocks(
    blocks: RatingBlocks, messages: DataFrame, reg: float, compute_errors: bool
) -> DataFrame:
    def fit(block: pa.Table, fixed_vectors: pa.Table) -> pa.Table:
        fits = fit_block(block, fixed_vectors, reg)
        errors = (
            squared_errors(block, fixed_vectors, fits)
            if compute_errors
            else pa.nulls(len(fits), "f8")
        )
        return fits.append_column("squared_error", errors)

    return blocks.receive(messages, fit, _BLOCK_FIT_SCHEMA)


def _unite_slices(fits: DataFrame, rank: int) -> tuple[DataFrame, DataFrame]:
    """Sum and solve the partial equations of ids that are split across blocks.

    Returns all vectors in two forms: one row per id, and one row per id and ``readers`` list.
    """
    unsliced = fits.filter("features IS NOT NULL")
    slices = fits.filter("features IS NULL")
    upper_triangle = (
        f"sum(upper_triangle[{i}])" for i in range(rank * (rank + 1) // 2)
    )
    right_side = (f"sum(right_side[{i}])" for i in range(rank))
    merged = materialize(
        _solve_normal_equations(
            slices.groupBy("id"), "sum(n_ratings)", upper_triangle, right_side
        )
    )
    routed = lookup_join(slices.select("id", "readers"), merged, "id", "readers")
    solved = merged.withColumn("squared_error", lit(None).cast("double"))
    return tuple(unsliced.select(df.columns).union(df) for df in (solved, routed))


def _solve_normal_equations(
    by_id: GroupedData,
    count_expr: str,
    upper_triangle: Iterable[str],
    right_side: Iterable[str],
) -> DataFrame:
    """Solve normal equations given as SQL aggregates, returning ``id, n_ratings, features``."""
    equations = by_id.agg(
        expr(f"{count_expr} AS n_ratings"),
        expr(f"array({', '.join(upper_triangle)}) AS upper_triangle"),
        expr(f"array({', '.join(right_side)}) AS right_side"),
    )

    @arrow_udf("array<double>")
    def solve(upper_triangles: pa.Array, right_sides: pa.Array) -> pa.Array:
        return solve_symmetric(upper_triangles, right_sides)

    features = solve("upper_triangle", "right_side").alias("features")
    return equations.select("id", "n_ratings", features)


def _to_vector_rows(solved: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
    return solved.select(
        lit(kind).alias("kind"), "id", "n_ratings", "features", *extra_cols
    )
