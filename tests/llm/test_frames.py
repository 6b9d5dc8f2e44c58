"""Test the DataFrame helpers shared by the text operators."""

from pyspark.sql.functions import col, expr, lit

from tablelearn.llm.frames import (
    bounded_sample,
    nest_columns,
    salted_join,
    unnest_columns,
)
from tests.support.frames import assert_same_rows, collect_sorted_rows


def test_salted_join_matches_regular_join_on_skewed_key(spark):
    skewed_df = spark.range(6_000).withColumn("key", expr("if(id % 3 = 0, 7, id)"))
    lookup_df = spark.range(3_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    for how in ("inner", "left"):
        assert_same_rows(
            salted_join(skewed_df, lookup_df, "key", "id", how),
            skewed_df.join(lookup_df, "key", how),
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    sample = collect_sorted_rows(bounded_sample(df, 50, "id"))
    assert len(sample) == 50 and sample == collect_sorted_rows(
        bounded_sample(df.repartition(5), 50, "id")
    )
    assert bounded_sample(df, 9_000, "id").count() == 5_000


def test_unnest_overwrites_matching_columns_and_preserves_others(spark):
    df = spark.range(1).select(
        lit(1).alias("row"), lit(2).alias("Size"), lit(3).alias("a.b")
    )
    result = unnest_columns(
        nest_columns(df, size=lit(9), new=lit(8), scratch=lit(7)), "size", "new"
    )
    assert result.columns == ["row", "size", "a.b", "new"] and collect_sorted_rows(
        result
    ) == [(1, 9, 3, 8)]
