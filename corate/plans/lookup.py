"""Many-to-one joins that tolerate arbitrary key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Hot keys are detected from a 1-in-N sample and must have more than N sampled rows.
_SAMPLING_INTERVAL = 16
# Maximum hot keys per shuffle partition, so any other key fills only a fraction of a partition.
_HOT_KEYS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    salt_by: Column | str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which must be unique on the join keys ``on``.

    The lookup table is broadcast if it is within the session's broadcast threshold; otherwise see
    ``salted_lookup_join``.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return salted_lookup_join(df, lookup_df, on, salt_by, how, source)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    salt_by: Column | str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join with a lookup table that is large, or may be far larger in memory than on disk.

    Rows with a hot key are salted by ``salt_by``, which should vary within a key, and the matching
    lookup row is replicated for every salt. The choice of hot keys does not affect the result.
    Detecting them needs no session setting, but scans ``on`` and ``salt_by`` again. Pass ``source``
    to scan that instead if ``df`` is derived from a table that is cheaper to read.
    """
    spark = df.sparkSession
    join_keys = [on] if isinstance(on, str) else on
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = df if source is None else source
    if is_broadcastable(source.select(join_keys)):
        # For a small batch, filter out unused lookup rows before the shuffle.
        lookup_df = lookup_df.join(
            broadcast(source.select(join_keys).distinct()), join_keys, "left_semi"
        )
    hot_keys_df = broadcast(
        source.filter(xxhash64(salt_by, *join_keys) % _SAMPLING_INTERVAL == 0)
        .groupBy(join_keys)
        .agg(count("*").alias("lookup_rows"))
        .filter(col("lookup_rows") > _SAMPLING_INTERVAL)
        .orderBy(desc("lookup_rows"), *join_keys)
        .limit(_HOT_KEYS_PER_PARTITION * n_salts)
    )

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, join_keys, "left")
            .withColumn("lookup_salt", salt_expr)
            .drop("lookup_rows")
        )

    is_hot = isnotnull("lookup_rows")
    zero = lit(0).cast("long")
    max_salt = when(is_hot, n_salts - 1).otherwise(zero)
    replicated_df = add_salt(lookup_df, explode(sequence(zero, max_salt)))
    # Without the hint, Spark would broadcast the lookup table based on its file size.
    replicated_df = (
        replicated_df.hint("merge")
        if is_broadcastable(replicated_df)
        else replicated_df
    )
    salted_df = add_salt(df, when(is_hot, salt(spark, salt_by)).otherwise(zero))
    return salted_df.join(replicated_df, [*join_keys, "lookup_salt"], how).drop(
        "lookup_salt"
    )


def salt(spark: SparkSession, salt_by: Column | str) -> Column:
    """Return a salt below the shuffle partition count. It is deterministic across task retries."""
    return pmod(
        xxhash64(salt_by), lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the files behind ``table`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
