"""Cleaning and splitting for the biopsy table, which has no primary key and contains duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablelearn.functions.numbers import any_of, is_numeric_text
from tablelearn.operators import cleaning
from tablelearn.operators.frames import drop_columns, select_columns
from tablelearn.operators.splits import stratified_split
from tablelearn.session import new_temp_path
from tablelearn.sources.sinks import write_report, write_parquet
from tablelearn.sources.tables import BIOPSIES, BIOPSY_SCORE_COLUMNS

LABEL = "diagnosis"
COLUMNS = tuple(BIOPSIES.types)
KEY = (*COLUMNS, "copy_no")
TEST_SIZE = 0.2


def filter_complete_biopsies(biopsies: DataFrame) -> DataFrame:
    """Return the biopsies whose nine scores are all numeric, including unlabelled ones."""
    numeric_biopsies = cleaning.cast_numeric(
        select_columns(biopsies, COLUMNS), BIOPSY_SCORE_COLUMNS, strict=False
    )
    return cleaning.drop_missing(numeric_biopsies, BIOPSY_SCORE_COLUMNS)


def clean_biopsies(biopsies: DataFrame, output: str) -> DataFrame:
    """Write complete rows, cast to numeric, to ``clean`` and malformed rows to ``quarantine``.

    Question marks and empty strings count as missing values, and their rows are dropped.
    """
    numeric_columns = (*BIOPSY_SCORE_COLUMNS, LABEL)
    normalised = cleaning.replace_sentinel(select_columns(biopsies, COLUMNS))
    string_columns = [
        name
        for name in cleaning.get_string_columns(normalised)
        if name in numeric_columns
    ]
    is_malformed = any_of(
        col(name).isNotNull() & ~is_numeric_text(name) for name in string_columns
    )
    quarantined = write_parquet(normalised.filter(is_malformed), f"{output}/quarantine")
    complete = cleaning.cast_numeric(
        cleaning.drop_missing(normalised.filter(~is_malformed)), numeric_columns
    )
    cleaned = write_parquet(complete, f"{output}/clean")
    row_counts = {
        "before": normalised.count(),
        "quarantined": quarantined.count(),
        "after": cleaned.count(),
    }
    write_report(biopsies.sparkSession, {"rows": row_counts}, output)
    return cleaned


def biopsy_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete biopsies with all values cast to numeric."""
    return clean_biopsies(
        BIOPSIES.load(spark, data_dir), new_temp_path(spark, "clean-biopsies")
    )


def biopsy_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the labelled biopsies, with exact class proportions."""
    labelled = cleaning.drop_missing(
        filter_complete_biopsies(BIOPSIES.load(spark, data_dir)), [LABEL]
    )
    split = stratified_split(
        cleaning.number_duplicates(labelled), KEY, LABEL, TEST_SIZE
    )
    return drop_columns(split, ["copy_no"])
