"""Output sinks. Reruns overwrite earlier output, but never a directory that no sink created."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tablelearn.limits import BROADCAST_ROWS
from tablelearn.session import run_concurrently
from tablelearn.sources import files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# JSON keys of the published forecast error metrics.
METRIC_KEYS = ("MAE", "RMSE", "MAPE", "R2")

# Marker file for directories written by a sink. Readers skip names that start with an underscore.
OUTPUT_MARKER = "_tablelearn"

logger = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    _replace(df.sparkSession, df.write.format("parquet"), path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV with a header and no index column, and read it back."""
    _replace(df.sparkSession, df.write.format("csv").options(**CSV_OPTIONS), path)
    return df.sparkSession.read.options(**CSV_OPTIONS).csv(
        path, df.schema, mode="FAILFAST"
    )


def write_metrics_json(metrics_df: DataFrame, path: str) -> DataFrame:
    """Write a single-row DataFrame of error metrics as a JSON object and read it back."""
    spark = metrics_df.sparkSession
    columns = [key.lower() for key in METRIC_KEYS]
    files.write_json(
        spark,
        path,
        dict(zip(METRIC_KEYS, metrics_df.select(columns).first())),
        indent=None,
    )
    schema = ", ".join(f"{key} double" for key in METRIC_KEYS)
    return spark.read.json(path, schema, mode="FAILFAST").toDF(*columns)


def write_report(
    spark: SparkSession, sections: Mapping[str, Any], output_dir: str
) -> None:
    """Log a job's report sections and write them to ``report.json``.

    DataFrame sections are collected to the driver, so they may have one row per column or class,
    but never one per input row.
    """
    max_rows = BROADCAST_ROWS.of(spark)

    def collect_section(section: Any) -> Any:
        if isinstance(section, DataFrame):
            rows = section.limit(max_rows + 1).collect()
            if len(rows) > max_rows:
                raise ValueError(
                    f"A section of a report cannot have over {max_rows} rows"
                )
            return [row.asDict(recursive=True) for row in rows]
        return section

    contents = run_concurrently(
        spark, collect_section, sections.values(), len(sections)
    )
    report = dict(zip(sections, contents))
    for title, section in report.items():
        logger.info("%s: %s", title, json.dumps(section, ensure_ascii=False))
    files.write_json(spark, f"{output_dir}/report.json", report)


def _replace(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Overwrite a path that is empty, has the output marker, or holds only ``_temporary``."""
    marker_path = f"{path}/{OUTPUT_MARKER}"
    if not files.exists(spark, marker_path) and set(files.list_names(spark, path)) - {
        "_temporary"
    }:
        raise FileExistsError(
            f"{path} holds files that no job wrote; choose another output folder"
        )
    writer.save(path, mode="overwrite")
    files.write_bytes(spark, marker_path, b"")
