"""Shapes, column types and class distributions of the training tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablelearn.operators.frames import union_all
from tablelearn.operators.profiling import count_classes, profile_table
from tablelearn.sources.tables import (
    BIOPSIES,
    FLOWER_SPECIMENS,
    LOAD_READINGS,
    PASSENGERS,
    WINE_ASSAYS,
    Table,
)

LABEL_COLUMNS = (
    (BIOPSIES, "diagnosis"),
    (PASSENGERS, "survived"),
    (WINE_ASSAYS, "quality"),
    (FLOWER_SPECIMENS, "species_code"),
)


def training_tables_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's shape, with the type and non-missing count of each column."""
    tables = (BIOPSIES, PASSENGERS, WINE_ASSAYS, LOAD_READINGS)
    return union_all(
        *[
            _with_table_name(table, profile_table(table.load(spark, data_dir)))
            for table in tables
        ]
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled table's class distribution, to check whether it can be stratified."""
    count_dfs = [
        _with_table_name(table, count_classes(table.load(spark, data_dir), label))
        for table, label in LABEL_COLUMNS
    ]
    return union_all(*count_dfs).withColumn("label", col("label").cast("bigint"))


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), "*")
