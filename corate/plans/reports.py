"""Small reports with a fixed list of rows, computed in one pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


def build_report_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Build one row per spec, where each spec maps column names to aggregates or constants.

    All rows come from one global aggregation, so they all appear even when ``df`` is empty.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
