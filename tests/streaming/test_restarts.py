"""Test that streaming output is unaffected by out-of-order input and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tablelearn.learners.persistence import save_model
from tablelearn.plans.biopsy.diagnosis import fit_diagnosis_model
from tablelearn.sources import tables
from tablelearn.sources.tables import LOAD_READINGS, OUTSIDE_FORECASTS, SCREENING_SCORES
from tablelearn.streaming import sql
from tablelearn.streaming.classifiers import DailyConfusion, score_biopsy_files
from tests.support.frames import assert_same_rows


def test_files_are_scored_exactly_once_after_mid_batch_failure(
    spark, usual_tables, tmp_path
):
    model_path = f"{tmp_path}/model"
    landing_dir = f"{tmp_path}/landing"
    save_model(
        spark,
        fit_diagnosis_model(tables.BIOPSIES.load(spark, usual_tables)),
        model_path,
    )
    uploads_df = tables.CSV_UPLOADS.load(spark, usual_tables).filter(
        "dataset = 'biopsy'"
    )
    uploads_df.repartition(6).write.parquet(landing_dir)
    stream = tables.CSV_UPLOADS.stream(spark, landing_dir)

    is_last = col("upload_id") == uploads_df.agg(F.max("upload_id")).first()[0]
    fail_on_last = when(is_last, raise_error("stopped")).otherwise(col("csv_text"))
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_stream = stream.withColumn("csv_text", fail_on_last)
        score_biopsy_files(
            failing_stream, f"{tmp_path}/resumed", model_path
        ).awaitTermination()
    for name in ("resumed", "unbroken"):
        score_biopsy_files(stream, f"{tmp_path}/{name}", model_path).awaitTermination()
    resumed_df = spark.read.parquet(f"{tmp_path}/resumed/scores")
    assert not resumed_df.isEmpty()
    assert_same_rows(resumed_df, spark.read.parquet(f"{tmp_path}/unbroken/scores"))
