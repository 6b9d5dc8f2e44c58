"""Ingest uploaded files into typed tables.

Each job takes uploads from the uploads table or from ``read_folder_as_uploads``. It writes valid
rows to ``accepted``, and every skipped file and rejected record with a reason to ``quarantine``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, lit, nullif, size, trim, when

from tablelearn.functions.numbers import any_of, is_numeric_text, parse_number
from tablelearn.functions.times import parse_timestamp
from tablelearn.operators.cleaning import SENTINEL
from tablelearn.operators.groups import Transform
from tablelearn.operators.series import clean_series
from tablelearn.plans.uploads.inspection import BLANK_CELLS, REQUIRED_COLUMNS
from tablelearn.session import cached, new_temp_path
from tablelearn.sources import documents
from tablelearn.sources.sinks import write_parquet
from tablelearn.sources.tables import BIOPSY_SCORE_COLUMNS, CSV_UPLOADS


def ingest_load_files(uploads: DataFrame, output: str) -> DataFrame:
    """Ingest each power load file as one cleaned time series. Blank load values become null."""
    reject_reason = when(parse_timestamp("time").isNull(), "unreadable time").when(
        _is_malformed("power_load", BLANK_CELLS), "malformed cell"
    )

    def parse_records(records_df: DataFrame) -> DataFrame:
        timestamp = parse_timestamp("time")
        power_load = parse_number("power_load")
        parsed_df = records_df.select(
            "upload_id", timestamp.alias("ts"), power_load.alias("power_load")
        )
        series_df = clean_series(parsed_df, "ts", "power_load", ["upload_id"])
        return series_df.select("upload_id", "seq", "ts", "power_load")

    return ingest_files(uploads, "load", reject_reason, parse_records, output)


def ingest_biopsy_files(uploads: DataFrame, output: str) -> DataFrame:
    """Ingest the biopsy records that have a numeric value in every required column."""
    required_columns = REQUIRED_COLUMNS["biopsy"]
    has_malformed = any_of(
        _is_malformed(name, (*BLANK_CELLS, SENTINEL)) for name in required_columns
    )
    has_non_numeric = any_of(~is_numeric_text(name) for name in required_columns)
    reject_reason = when(
        has_non_numeric, when(has_malformed, "malformed cell").otherwise("missing cell")
    )

    def parse_records(records_df: DataFrame) -> DataFrame:
        numeric_columns = [
            col(name).try_cast("double")
            for name in (*BIOPSY_SCORE_COLUMNS, "diagnosis")
        ]
        return records_df.select(
            "upload_id", trim("sample_code").alias("sample_code"), *numeric_columns
        )

    return ingest_files(uploads, "biopsy", reject_reason, parse_records, output)


def ingest_passenger_files(uploads: DataFrame, output: str) -> DataFrame:
    """Ingest passenger names and model columns. Strings are kept verbatim; blanks become null."""
    string_columns = ("full_name", "sex")
    numeric_columns = ("survived", "pclass", "age")
    reject_reason = when(
        any_of(_is_malformed(name, BLANK_CELLS) for name in numeric_columns),
        "malformed cell",
    )

    def parse_records(records_df: DataFrame) -> DataFrame:
        return records_df.select(
            "upload_id",
            *[nullif(name, lit("")).alias(name) for name in string_columns],
            *[parse_number(name).alias(name) for name in numeric_columns],
        )

    return ingest_files(
        uploads,
        "passenger",
        reject_reason,
        parse_records,
        output,
        optional=["full_name"],
    )


INGESTION_JOBS = {
    "load": ingest_load_files,
    "biopsy": ingest_biopsy_files,
    "passenger": ingest_passenger_files,
}


def load_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, ordered time series per uploaded power load file."""
    return ingest_load_files(
        CSV_UPLOADS.load(spark, data_dir), new_temp_path(spark, "load-files")
    )


def biopsy_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records from the uploaded biopsy files, with values cast to numbers."""
    return ingest_biopsy_files(
        CSV_UPLOADS.load(spark, data_dir), new_temp_path(spark, "biopsy-files")
    )


def passenger_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and typed model columns from the uploaded passenger files."""
    uploads = CSV_UPLOADS.load(spark, data_dir)
    return ingest_passenger_files(uploads, new_temp_path(spark, "passenger-files"))


def _is_malformed(column: str, null_values: Sequence[str]) -> Column:
    return ~is_numeric_text(column) & ~trim(column).isin(*null_values)


def ingest_files(
    uploads: DataFrame,
    dataset: str,
    reject_reason: Column,
    transform: Transform,
    output: str,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Quarantine records with a non-null ``reject_reason``, then transform and write the rest."""
    required_columns = [
        name for name in REQUIRED_COLUMNS[dataset] if name not in optional
    ]
    files_df = documents.with_header(uploads.filter(col("dataset") == dataset))
    missing_columns = array_join(documents.missing_columns(lit(required_columns)), ", ")
    skip_reason = when(
        size("header") > 0, concat(lit("missing columns: "), missing_columns)
    )
    skipped_df = files_df.filter(missing_columns != "").select(
        "upload_id", "file_name", skip_reason.otherwise("empty file").alias("reason")
    )
    is_rejected = col("reason").isNotNull()
    validated_df = (
        documents.explode_records(
            files_df.filter(missing_columns == ""), [*required_columns, *optional]
        )
        .withColumn(
            "reason", when(col("is_ragged"), "ragged record").otherwise(reject_reason)
        )
        .withColumn("record", when(is_rejected, col("record")))
        .drop("cells")
    )
    with cached(validated_df) as records_df:
        rejected_df = records_df.filter(is_rejected).select(
            *skipped_df.columns, "record_no", "record"
        )
        write_parquet(
            rejected_df.unionByName(skipped_df, allowMissingColumns=True),
            f"{output}/quarantine",
        )
        return write_parquet(
            transform(records_df.filter(~is_rejected)), f"{output}/accepted"
        )
