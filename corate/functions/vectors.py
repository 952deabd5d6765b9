"""Vector arithmetic on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    zip_with,
)


def dot(a: str, b: str, rank: int) -> Column:
    """Compute the dot product, unrolled so that it stays in whole-stage codegen."""
    return expr(" + ".join(f"{a}[{i}] * {b}[{i}]" for i in range(rank)))


def dot_of_any_rank(a: Column, b: Column) -> Column:
    """Compute the dot product of vectors of any dimension using higher-order functions."""
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def squared_distance(a: str, b: str, rank: int) -> str:
    """Build the SQL expression for the squared Euclidean distance between two arrays."""
    return " + ".join(
        f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(rank)
    )


def length(vector: str, rank: int) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector, rank))


def l2_normalize(vector: str, rank: int) -> Column:
    """Scale the vector to unit length. A zero vector stays zero."""
    norm = length(vector, rank)
    scaled = (try_divide(col(vector)[i], norm) for i in range(rank))
    return array(*(coalesce(component, lit(0.0)) for component in scaled))
