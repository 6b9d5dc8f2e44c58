"""Validate uploaded files and infer their schemas before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    count,
    count_if,
    lit,
    posexplode,
    size,
    trim,
    when,
)

from tablelearn.functions.numbers import is_numeric_text
from tablelearn.sources import documents
from tablelearn.sources.tables import BIOPSIES, CSV_UPLOADS, WINE_MEASUREMENT_COLUMNS

REQUIRED_COLUMNS = {
    "load": ("time", "power_load"),
    "passenger": ("survived", "pclass", "sex", "age"),
    "biopsy": tuple(BIOPSIES.types),
    "wine": (*WINE_MEASUREMENT_COLUMNS, "quality"),
}

# Cell values treated as missing after trimming spaces.
BLANK_CELLS = ("", "NaN")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's ``status`` (first failed check), missing columns and ragged record count."""
    required_columns = array()
    for dataset, columns in REQUIRED_COLUMNS.items():
        required_columns = when(
            col("dataset") == dataset, lit(list(columns))
        ).otherwise(required_columns)
    status = (
        when(col("width") == 0, "empty")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("n_records") == 0, "no_records")
        .when(col("n_ragged") > 0, "ragged")
        .otherwise("ok")
    )
    files_df = documents.with_header(uploads)
    missing_columns = array_join(
        documents.missing_columns(required_columns), ","
    ).alias("missing_columns")
    count_exprs = count("*").alias("n_records"), count_if("is_ragged").alias("n_ragged")
    record_counts_df = (
        documents.explode_records(files_df).groupBy("upload_id").agg(*count_exprs)
    )
    return (
        files_df.select("upload_id", size("header").alias("width"), missing_columns)
        .join(record_counts_df, "upload_id", "left")
        .fillna(0, ["n_records", "n_ragged"])
        .select(
            "upload_id",
            status.alias("status"),
            "missing_columns",
            "n_records",
            "n_ragged",
        )
    )


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the type and count non-missing values per file and column, ignoring ragged records.

    A column is ``integer`` if every value is an integer and ``float`` if every non-missing value
    is numeric. Otherwise, or if there are no records, it is ``text``.
    """
    files_df = documents.with_header(uploads)
    cell = col("cell")
    is_not_missing = ~trim(cell).isin(*BLANK_CELLS)
    column_stats_df = (
        documents.explode_records(files_df)
        .filter(~col("is_ragged"))
        .select("upload_id", posexplode("cells").alias("place", "cell"))
        .groupBy("upload_id", "place")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_not_missing).alias("n_filled"),
            bool_and(~is_not_missing | is_numeric_text(cell)).alias("is_numeric"),
            bool_and(is_not_missing & ~cell.contains(".")).alias("is_whole"),
        )
    )
    inferred_type = (
        when(col("is_numeric") & col("is_whole"), "integer")
        .when(col("is_numeric"), "float")
        .otherwise("text")
    )
    return (
        files_df.select("upload_id", posexplode("header").alias("place", "column_name"))
        .join(column_stats_df, ["upload_id", "place"], "left")
        .fillna(0, ["n_rows", "n_filled"])
        .withColumns({"column_no": col("place") + 1, "inferred_type": inferred_type})
        .select(
            "upload_id",
            "column_no",
            "column_name",
            "inferred_type",
            "n_rows",
            "n_filled",
        )
    )


def csv_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every uploaded file for missing required columns and ragged records."""
    return validate_uploads(CSV_UPLOADS.load(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every uploaded file."""
    return infer_schemas(CSV_UPLOADS.load(spark, data_dir))
