"""Parse CSV files stored as text, one file per row, each with its own header.

Spark's CSV reader applies one schema to all files and cannot distinguish a short record from one
with empty cells, so records and cells are parsed with regular expressions inside the JVM.

Cells are comma-delimited and records end in LF or CRLF. Cells containing commas, line breaks or
escaped (doubled) quotes are enclosed in double quotes. A leading byte order mark and empty lines
are ignored. If a header has duplicate column names, the first occurrence is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tablelearn.functions.columns import BYTE_ORDER_MARK, evaluate_once, header_name

# All quantifiers are possessive to avoid backtracking and stack overflows.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

LARGE_FILE_BYTES = 1 << 20


def read_folder_as_uploads(
    spark: SparkSession, input_dir: str, dataset: str
) -> DataFrame:
    """Recursively read a directory as uploads of one dataset, using each path's hash as its ID."""
    files_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        xxhash64("path").alias("upload_id"),
        lit(dataset).alias("dataset"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        col("content").cast("string").alias("csv_text"),
    )


def with_header(uploads_df: DataFrame) -> DataFrame:
    """Add a ``header`` array of each file's column names, empty if the file has no header."""
    first_record = regexp_substr(_text_without_bom(), lit(_RECORD_PATTERN))
    column_names = transform(split_cells(col("header")), header_name)
    raw_header_df = uploads_df.withColumn("header", evaluate_once(first_record))
    return raw_header_df.withColumn(
        "header", evaluate_once(coalesce(column_names, array()))
    )


def missing_columns(required: Column) -> Column:
    """Return the required column names missing from ``header``, sorted by code point."""
    return sort_array(array_except(required, "header"))


def extract_records() -> Column:
    """Return a file's raw records, excluding the header. Files without quotes are split by line."""
    text = coalesce(_text_without_bom(), lit(""))
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    records = when(
        text.contains('"'), regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    )
    return F.filter(records.otherwise(lines), lambda _, index: index > 0)


def split_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    has_quotes = record.contains('"')
    return when(has_quotes, transform(cells, _unquote)).otherwise(split(record, ","))


def explode_records(files_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Explode the output of ``with_header`` into one row per CSV record.

    The result has ``upload_id``, ``file_name``, a 1-based ``record_no``, the raw ``record``, its
    ``cells``, an ``is_ragged`` flag, and each of ``columns`` (null if missing from the file).
    Records of large files are repartitioned before being split into cells to avoid skew.
    """
    file_cols = ("upload_id", "file_name")
    indices = [
        (array_position("header", name) - 1).cast("int").alias(name) for name in columns
    ]
    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    small_files_df, large_files_df = (
        files_df.filter(size_filter)
        .select(*file_cols, "csv_text", size("header").alias("width"), *indices)
        .select(
            *file_cols,
            "width",
            *columns,
            posexplode(extract_records()).alias("place", "record"),
        )
        for size_filter in (~is_large, is_large)
    )
    return (
        small_files_df.union(large_files_df.repartition("upload_id", "place"))
        .withColumn("cells", evaluate_once(split_cells(col("record"))))
        .select(
            *file_cols,
            (col("place") + 1).alias("record_no"),
            "record",
            "cells",
            (size("cells") != col("width")).alias("is_ragged"),
            *[get("cells", col(name)).alias(name) for name in columns],
        )
    )


def _text_without_bom() -> Column:
    text = col("csv_text")
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
