"""Tests for joins whose output is aggregated in the partition that produces it."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every

from corate.operators.pearson import pearson_weights
from corate.plans.grouping import OWNER_COLUMN, grouped_join
from corate.plans.scratch import materialize
from corate.plans.tiling import TILE_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    make_clustered_ratings,
    settings,
    measure_shuffle_writes,
)


def test_grouped_join_matches_plain_join_with_nulls_duplicates_and_skew(
    spark, small_tiles
):
    left_rows = [(n % 9, n % 31) for n in range(60)] + [
        (key, 5) for key in range(9)
    ] * 3
    left = spark.createDataFrame(
        [*left_rows, (None, 1), (1, None), (77, 40)], "key long, a long"
    )
    right_rows = [(n % 8, n % 37, n if n % 5 else None) for n in range(160)] + [
        (None, 1, 1)
    ]
    right = spark.createDataFrame(right_rows, "key long, b long, value long")
    agg_exprs = count("*").alias("n"), F.sum("value").alias("total")

    def aggregate(joined):
        return joined.groupBy(OWNER_COLUMN, "a", "b").agg(
            *agg_exprs, every(col(OWNER_COLUMN) >= 0).alias("at_home")
        )

    actual = grouped_join(left, right, "key", ("a", "b"), aggregate).collect()
    expected = left.join(right, "key").groupBy("a", "b").agg(*agg_exprs)
    assert_same_rows([row[:-1] for row in actual], expected)
    assert {row.a for row in actual if not row.at_home} == {5, None}


def test_pearson_weights_do_not_shuffle_one_row_per_pair(spark):
    ratings = make_clustered_ratings(spark, 2, 300, 4)
    results = []
    with settings(spark, {TILE_ROWS_SETTING: "64"}):
        n_rows, _ = measure_shuffle_writes(
            spark,
            lambda: results.append(materialize(pearson_weights(ratings, "user_id"))),
        )
    assert_same_rows(results[0], pearson_weights(ratings, "user_id"))
    assert n_rows < results[0].count() / 2
