"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_count,
    replace,
    sha2,
    substring,
    to_json,
    unhex,
)

from corate.plans.ranking import top_k

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"
DIGEST_BYTES = 16


def utf8_bytes(col_name: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(F.col(col_name).cast("binary"), lit(b""))


def word_count(col_name: str) -> Column:
    """Count the words in a string column, delimited by ASCII whitespace; 0 for null."""
    return coalesce(regexp_count(col_name, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def join_with_spaces(col_name: str) -> Column:
    """Format an integer array as a space-separated string of decimal numbers.

    Casting to strings would hold two objects per element at once, many times the array's size.
    """
    return replace(btrim(to_json(col_name), lit("[]")), lit(","), lit(" "))


def digest(col: Column | str) -> Column:
    """Return the first half of the SHA-256 hash, used as a join key in place of the raw bytes."""
    return substring(unhex(sha2(col, 256)), 1, DIGEST_BYTES)


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row per key. Each task shuffles one row per key, however many it reads."""
    return top_k(df, [key], order_by or [key], 1).drop("place")
