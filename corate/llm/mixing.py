"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates that meet each source's target word count, those closest to 1 in relative
entropy are ``min(cap, exp(multiplier * size))``, with one multiplier per source (Hainmueller,
"Entropy balancing for causal effects", 2012). The multipliers minimise a convex dual whose gradient
is the sampled word count minus the target. Sources are disjoint, so the Hessian is diagonal and a
Newton iteration is one aggregation. No source or document table is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    floor,
    least,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from corate.functions.hashing import deterministic_uniform
from corate.llm.columns import word_count
from corate.plans.lookup import lookup_join
from corate.plans.ranking import with_position
from corate.plans.scratch import materialize, stores_result, replace_materialized

# Multiples of the Newton step tried in each iteration. A half step never overshoots the target.
_LINE_SEARCH_STEPS = (0.5, 0.9, 0.99, 1.0, 1.25, 2.0, 4.0, 16.0)
# Rounding is calibrated to the exact target, so it corrects any residual error in the rates.
_RELATIVE_TOLERANCE = 1e-4
_WORD_TOLERANCE = 0.01
# Low enough that exp() underflows to 0.
_MIN_MULTIPLIER = -1000.0


@dataclass(frozen=True)
class MixSettings:
    """Configuration for the target source mix.

    ``weights`` maps sources to weights, with 0 for unlisted sources. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. The sources share a total of
    ``budget`` times the corpus word count. No document is sampled more than ``max_copies`` times:
    each target is capped at that multiple of its source's size and the excess is redistributed.
    A rate's exponent scales with ``size ** length_tilt``: 1 keeps most documents near one copy,
    and 0 gives all documents in a source the same rate.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_copies: int = 3
    length_tilt: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.length_tilt, self.max_copies - 1) < 0
        ):
            raise ValueError(
                f"A mix needs weights, a copy and no negative numbers: {self}."
            )


def with_copy_counts(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``size`` (in words), per-source ``source_size`` and ``target``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down so that each source is within half a document of its
    target. A null source is treated as a separate source. Null texts and texts with no words get
    zero copies. Rows with the same ``doc_id``, ``source`` and ``text`` are rounded together, as one
    larger document. Long texts are not truncated, and empty input returns no rows.
    """
    sizing_cols = [
        struct("source").alias("key"),
        word_count("text").alias("size"),
        deterministic_uniform(settings.seed, "doc_id", "text").alias("draw"),
    ]
    plan = _build_sampling_plan(docs.select(sizing_cols), settings)
    joined = lookup_join(
        docs.select(struct("*").alias("row"), *sizing_cols), plan, "key", "draw"
    )
    rate = when(col("size") > 0, _rate(col("multiplier"), settings)).otherwise(0.0)
    rounded_up = coalesce(_rounding_priority(rate) < col("cutoff"), lit(False))
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    output_cols |= {
        "rate": rate,
        "copies": (floor(rate) + rounded_up.cast("int")).cast("int"),
    }
    row = col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return each input row unchanged, repeated by its copy count from ``with_copy_counts``."""
    rows = docs.select("doc_id", "source", "text", struct("*").alias("original"))
    repeats = explode(array_repeat(lit(0), "copies"))
    return (
        with_copy_counts(rows, settings)
        .select("original", repeats)
        .select("original.*")
    )


@stores_result
def _build_sampling_plan(sized: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per source with the parameters that determine its documents' copy counts."""
    sized = materialize(sized)
    histogram = materialize(sized.groupBy("key", "size").count())
    sources = histogram.groupBy("key").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        ceil(sqrt(F.sum("count"))).alias("n_bins"),
        _dual_derivatives(lit(0.0), settings)["slope"].alias("slope"),
    )
    targets = _with_targets(_with_weights(sources, settings.weights), settings)
    multipliers = _solve_multipliers(
        histogram.filter(col("size") > 0), targets, settings
    )
    cutoffs = _compute_rounding_cutoffs(
        sized.filter(col("size") > 0), multipliers, settings
    )
    return multipliers.join(cutoffs, "key", "left").drop("words", "slope")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = col("key.source")
    if isinstance(weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize(sources.withColumn("weight", coalesce(*cases, lit(0.0))))
    weight_array = lit([float(weight) for weight in weights])
    weight = weight_array[(col("position") % len(weights)).cast("int")]
    indexed = with_position(sources, [source.asc_nulls_last()])
    return indexed.withColumn("weight", weight).drop("position")


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    size = col("source_size")
    weight = col("weight")
    cap = settings.max_copies * size
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = settings.budget * F.sum(size) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining, _deterministic_sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _solve_multipliers(
    histogram: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``multiplier``, solved by Newton's method with a line search over the size histogram.

    Each iteration takes the longest trial step that does not overshoot the target, so the dual
    always decreases and the iterate never lands where all rates are capped and curvature is zero.
    """
    target = col("target")
    residual = col("target") - col("words")
    tolerance = _RELATIVE_TOLERANCE * target + _WORD_TOLERANCE
    unconverged = F.abs(residual) > tolerance
    saturated_multiplier = when(target <= 0, _MIN_MULTIPLIER).when(
        target >= settings.max_copies * col("source_size"),
        math.log(settings.max_copies) + 1,
    )
    initial_cols = {
        "multiplier": coalesce(saturated_multiplier, lit(0.0)),
        "words": when(saturated_multiplier.isNull(), col("source_size")).otherwise(
            target
        ),
    }
    state = materialize(targets.withColumns(initial_cols))

    def does_not_overshoot(trial: Column) -> Column:
        return signum(residual) * (trial["words"] - target) <= tolerance

    candidates = (
        col("multiplier") + step * residual / col("slope")
        for step in _LINE_SEARCH_STEPS
    )
    trials = array(
        *(_dual_derivatives(candidate, settings) for candidate in candidates)
    ).alias("trials")
    best_trial = element_at(F.filter("trials", does_not_overshoot), -1)
    updated_cols = {name: best_trial[name] for name in ("multiplier", "words", "slope")}
    while not state.filter(unconverged).isEmpty():
        grouped = lookup_join(
            histogram, state.filter(unconverged), "key", "size"
        ).groupBy(state.columns)
        updated = grouped.agg(trials).withColumns(updated_cols).drop("trials")
        state = replace_materialized(
            state, updated.unionByName(state.filter(~unconverged))
        )
    return state


def _dual_derivatives(multiplier: Column, settings: MixSettings) -> Column:
    """Aggregate a source's size histogram into the first two derivatives of the dual."""
    words = col("count") * col("size") * _rate(multiplier, settings)
    tilt = F.pow("size", settings.length_tilt)
    is_uncapped = multiplier * tilt <= math.log(settings.max_copies)
    return struct(
        multiplier.alias("multiplier"),
        _deterministic_sum(words).alias("words"),
        _deterministic_sum(when(is_uncapped, words * tilt).otherwise(0.0)).alias(
            "slope"
        ),
    )


def _compute_rounding_cutoffs(
    sized: DataFrame, multipliers: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return ``key, cutoff``: a source's documents are rounded up only below this priority value.

    Running totals are computed over priority bins, then within the bin where the target is met, so
    a window partition holds only about the square root of a source's document count.
    """
    rate = _rate(col("multiplier"), settings)
    prioritized = lookup_join(sized, multipliers, "key", "draw").withColumn(
        "turn", _rounding_priority(rate)
    )
    prioritized = prioritized.withColumn("bin", floor("turn"))
    source_window = Window.partitionBy("key")

    def preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            source_window.orderBy(asc_nulls_last(order_col))
        ) - col("words")

    bins = prioritized.groupBy("key", "target", "bin").agg(
        F.sum("size").alias("words"), F.sum(floor(rate) * col("size")).alias("certain")
    )
    remaining_words = (
        col("target") - F.sum("certain").over(source_window) - preceding_words("bin")
    )
    cutoff_bins = materialize(
        bins.withColumn("room", remaining_words)
        .filter(col("bin").isNotNull() & (col("room") > 0))
        .groupBy("key")
        .agg(F.max("bin").alias("bin"), F.min("room").alias("room"))
    )
    overshoots = preceding_words("turn") + col("words") / 2 > col("room")
    return (
        prioritized.join(cutoff_bins, ["key", "bin"])
        .groupBy("key", "bin", "room", "turn")
        .agg(F.sum("size").alias("words"))
        .withColumn("refused", when(overshoots, col("turn")).otherwise(col("bin") + 1))
        .groupBy("key")
        .agg(F.min("refused").alias("cutoff"))
    )


def _rate(multiplier: Column, settings: MixSettings) -> Column:
    uncapped_rate = exp(multiplier * F.pow("size", settings.length_tilt))
    return least(uncapped_rate, lit(float(settings.max_copies)))


def _rounding_priority(rate: Column) -> Column:
    """Return a document's priority for rounding up (lowest first), or null for an integer rate.

    Selecting in this order rounds each document up with probability close to the fractional part
    of its rate (Rosén, "On sampling with probability proportional to size", 1997).
    """
    fraction, draw = rate % 1, col("draw")
    down_weight = draw * (1 - fraction)
    up_weight = (1 - draw) * fraction
    return when(up_weight > 0, col("n_bins") * down_weight / (down_weight + up_weight))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and bit-identical across runs."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")
