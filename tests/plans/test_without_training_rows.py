"""Test that queries without training data log the missing model and return unscored rows."""

import pytest
from pyspark.sql.functions import lit
from tablelearn.plans.passenger.serving import passenger_upload_model_job
from tablelearn.plans.passenger.survival import passenger_forest_scores
from tablelearn.plans.wine.serving import wine_upload_grading
from tablelearn.sources.tables import (
    CSV_UPLOADS,
    LOAD_READINGS,
    PASSENGERS,
    WINE_ASSAYS,
)


@pytest.fixture(scope="module")
def unlabelled_tables(spark, small_tables, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("unlabelled"))
    null_label = lit(None).cast("int")
    transforms = [
        (PASSENGERS, lambda df: df.withColumn("survived", null_label)),
        (WINE_ASSAYS, lambda df: df.withColumn("quality", null_label)),
        (CSV_UPLOADS, lambda df: df.filter("dataset != 'passenger'")),
        (LOAD_READINGS, lambda df: df.limit(10)),
    ]
    for table, transform in transforms:
        transform(table.load(spark, small_tables)).write.parquet(table.path(output_dir))
    return output_dir


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (passenger_forest_scores, "p_survived"),
        (passenger_upload_model_job, "p_survived"),
        (wine_upload_grading, "proba"),
    ],
)
def test_returns_rows_with_null_scores(spark, unlabelled_tables, caplog, query, score):
    assert {row[score] for row in query(spark, unlabelled_tables).collect()} == {None}
    assert f"{query.__name__} has no model" in caplog.text
