"""Tests for parsing numbers and timestamps from strings."""

from datetime import datetime

from pyspark.sql.functions import lit

from tablelearn.functions.numbers import array_argmax, parse_number
from tablelearn.functions.times import calendar_parts, format_timestamp, parse_timestamp
from tablelearn.operators.frames import create_local_df


def evaluate_expression(spark, expression, texts) -> dict:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression("text")).collect())


def test_parse_timestamp_accepts_only_valid_times_in_supported_formats(spark):
    expected = {
        "2015/7/31 0:00": datetime(2015, 7, 31),
        " 2015-07-31 23:59:58 ": datetime(2015, 7, 31, 23, 59, 58),
        "2016/2/29 1:05": datetime(2016, 2, 29, 1, 5),
        **dict.fromkeys(
            ["2015/2/29 1:05", "2015/7/31 24:00", "2015-07-31 23:59:60", "2015-07-31"]
        ),
        **dict.fromkeys(
            ["2015-7-31 00:00:00", "2015/7/31 0:00Z", "15/7/31 0:00", "", None]
        ),
    }
    assert evaluate_expression(spark, parse_timestamp, expected) == expected


def test_timestamp_in_dst_gap_is_preserved(spark):
    actual = evaluate_expression(
        spark, lambda text: format_timestamp(parse_timestamp(text)), ["2015/3/8 2:30"]
    )
    assert actual == {"2015/3/8 2:30": "2015-03-08 02:30:00"}


def test_calendar_parts_for_saturday_midnight(spark):
    parts = calendar_parts(parse_timestamp(lit("2015/8/1 0:00")))
    actual = spark.range(1).withColumns(parts).drop("id").first()
    assert tuple(actual) == (0, 8, 5, 0, "rest_day", 0.0, 1.0)


def test_parse_number_accepts_only_plain_decimals(spark):
    expected = {" 3 ": 3.0, "-2.50": -2.5, "+07": 7.0}
    expected |= dict.fromkeys(
        ["1e3", "NaN", "Infinity", "1d", "3.", ".5", "3\n", "", "?", None]
    )
    assert evaluate_expression(spark, parse_number, expected) == expected


def test_array_argmax_returns_first_index_on_ties(spark):
    assert spark.range(1).select(array_argmax(lit([0.1, 0.4, 0.4]))).first()[0] == 1
