"""Tests for reading and writing CSV files. The malformed values are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tablelearn.operators.frames import create_local_df
from tablelearn.sources.sinks import write_csv
from tablelearn.sources.tables import read_csv
from tests.support.frames import collect_sorted_rows


def write_input_csv(tmp_path, text: str) -> str:
    (tmp_path / "in.csv").write_text(text)
    return str(tmp_path / "in.csv")


def test_schema_inference_treats_question_mark_as_string(spark, tmp_path):
    df = read_csv(
        spark,
        write_input_csv(tmp_path, "Sample Code,Size, Bare Nuclei\n1,2.5,?\n2,3,4\n"),
    )
    assert df.dtypes == [
        ("sample_code", "int"),
        ("size", "double"),
        ("bare_nuclei", "string"),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_explicit_types_are_matched_by_column_name(spark, tmp_path, multiline):
    path = write_input_csv(
        tmp_path, "\N{ZERO WIDTH NO-BREAK SPACE}Class,Note,Age\n2.0,?,NA\n?,a, 3.5\n"
    )
    df = read_csv(
        spark, path, {"age": "double", "label": "int"}, {"class": "label"}, multiline
    )
    assert df.dtypes == [("label", "int"), ("note", "string"), ("age", "double")]
    assert collect_sorted_rows(df) == [(2, "?", None), (None, "a", 3.5)]


def test_cast_error_reports_column_and_value(spark, tmp_path):
    with pytest.raises(
        SparkRuntimeException, match="Column age holds a cell that is no int: 1O"
    ):
        read_csv(
            spark, write_input_csv(tmp_path, "age\n1O\n"), {"age": "int"}
        ).collect()


def test_write_preserves_precision_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (datetime(2015, 3, 8, 2, 30, 59), 0.1 + 0.2),
        (datetime(2015, 8, 1), 5e-324),
    ]
    df = create_local_df(spark, rows, "time timestamp_ntz, y double")
    write_csv(df.union(df), str(tmp_path / "out"))
    assert collect_sorted_rows(write_csv(df, str(tmp_path / "out"))) == rows


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    write_input_csv(tmp_path, "x\n1\n")
    with pytest.raises(FileExistsError, match="choose another output folder"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "in.csv").exists()
