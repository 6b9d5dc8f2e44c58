"""Tests for the Bloom filter used to prefilter rows before a shuffle."""

import pytest
from pyspark.sql.functions import col, expr

from tablelearn.llm.sieve import split_by_bloom_filter
from tests.support.frames import assert_same_rows
from tests.support.limits import limits


@pytest.fixture
def rows(spark):
    return spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, null, id)"))


@pytest.mark.parametrize(
    "blocks, most_strays", [(1_000_000, 200), (30, 5_000), (5, 18_000)]
)
def test_split_preserves_rows_and_has_no_false_negatives(
    spark, rows, blocks, most_strays
):
    is_member = col("key").isNull() | (col("key") < 3_000)
    with limits(spark, broadcast_rows=blocks):
        candidates_df, unmatched_df = split_by_bloom_filter(
            rows, rows.filter(is_member).select("key").distinct(), "key"
        )
    assert_same_rows(candidates_df.union(unmatched_df), rows)
    assert unmatched_df.filter(is_member).isEmpty()
    assert candidates_df.filter(~is_member).count() <= most_strays


def test_empty_key_set_returns_no_candidates(rows):
    candidates_df, unmatched_df = split_by_bloom_filter(rows, rows.limit(0), "key")
    assert candidates_df.isEmpty() and unmatched_df.count() == 30_000
