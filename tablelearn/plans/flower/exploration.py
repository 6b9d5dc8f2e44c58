"""Exploratory analysis of the flower measurements: tabular views and scatter matrix data."""

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.frames import head, expand_array_column, select_columns
from tablelearn.operators.groups import join_lookup_table
from tablelearn.operators.profiling import class_density, pair_grid
from tablelearn.sources.tables import (
    FLOWER_MEASUREMENT_COLUMNS,
    FLOWER_SPECIES,
    FLOWER_SPECIMENS,
)

KEY, LABEL = "specimen_id", "species_code"


def expand_measurements(specimens: DataFrame) -> DataFrame:
    """Expand the ``measurements`` array into one named column per measurement."""
    selected = select_columns(specimens, [KEY, "measurements", LABEL])
    expanded = expand_array_column(selected, "measurements", FLOWER_MEASUREMENT_COLUMNS)
    return expanded.select(KEY, *FLOWER_MEASUREMENT_COLUMNS, LABEL)


def flower_matrix_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every specimen with its measurement columns and species name."""
    specimens = expand_measurements(FLOWER_SPECIMENS.load(spark, data_dir))
    return join_lookup_table(
        specimens, FLOWER_SPECIES.load(spark, data_dir), [LABEL], "left"
    )


def flower_first_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five specimens with the smallest IDs."""
    return head(expand_measurements(FLOWER_SPECIMENS.load(spark, data_dir)), [KEY])


def flower_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram with 20 x 20 bins for each measurement pair and species."""
    return pair_grid(
        expand_measurements(FLOWER_SPECIMENS.load(spark, data_dir)),
        FLOWER_MEASUREMENT_COLUMNS,
        LABEL,
    )


def flower_class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate for each measurement and species."""
    specimens = expand_measurements(FLOWER_SPECIMENS.load(spark, data_dir))
    return class_density(specimens, FLOWER_MEASUREMENT_COLUMNS, LABEL)
