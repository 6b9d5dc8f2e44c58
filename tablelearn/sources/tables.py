"""Input table schemas and their Parquet and CSV readers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    trim,
    when,
)

from tablelearn.functions.columns import column, plain_name

BIOPSY_SCORE_COLUMNS = (
    "clump_thickness",
    "cell_size_uniformity",
    "cell_shape_uniformity",
    "marginal_adhesion",
    "epithelial_cell_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
)
WINE_MEASUREMENT_COLUMNS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
FLOWER_MEASUREMENT_COLUMNS = (
    "sepal_length",
    "sepal_width",
    "petal_length",
    "petal_width",
)

# Values treated as null in numeric and timestamp CSV columns.
NULL_MARKERS = ("", "?", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    renames: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header, normalizing column names and then applying ``renames``.

    For example, ``Bare Nuclei`` is normalized to ``bare_nuclei``. Without ``types``, the schema is
    inferred, which takes an extra pass. Otherwise types are matched to the header by name, other
    columns remain strings, and a value that cannot be cast and is not in ``NULL_MARKERS`` fails
    the job. ``multiline`` allows line breaks in quoted cells, but makes files unsplittable.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=multiline, mode="FAILFAST"
    )
    df = reader.csv(path, inferSchema=types is None, enforceSchema=False)
    names = [(renames or {}).get(name, name) for name in map(plain_name, df.columns)]
    casts = {
        name: _cast_or_raise(name, types[name])
        for name in names
        if name in (types or {})
    }
    return df.toDF(*names).withColumns(casts)


def _cast_or_raise(name: str, data_type: str) -> Column:
    if data_type == "string":
        return column(name)
    trimmed = trim(column(name))
    without_zero_fraction = regexp_replace(trimmed, r"\.0*\z", "")
    error_message = concat(
        lit(f"Column {name} holds a cell that is no {data_type}: "), trimmed
    )
    casts = (trimmed.try_cast(data_type), without_zero_fraction.try_cast(data_type))
    return when(
        ~trimmed.isin(*NULL_MARKERS), coalesce(*casts, raise_error(error_message))
    )


@dataclass(frozen=True)
class Table:
    """An input table's name and column types, and whether its values may contain line breaks."""

    name: str
    types: Mapping[str, str]
    multiline: bool = False

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from ``data_dir``."""
        return spark.read.parquet(self.path(data_dir))

    def read(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        renames: Mapping[str, str] | None = None,
        numeric_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table from ``path``. For CSV input, also cast ``numeric_cols`` to double.

        Each job is responsible for validating its required columns.
        """
        if file_format == "csv":
            types = {**self.types, **dict.fromkeys(numeric_cols, "double")}
            return read_csv(spark, path, types, renames, self.multiline)
        return spark.read.load(path, file_format).withColumnsRenamed(
            dict(renames or {})
        )

    def stream(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Read the table as a stream of Parquet files arriving in ``landing_dir``."""
        return spark.readStream.schema(self.schema).parquet(landing_dir)


LOAD_READINGS = Table(
    "load_readings",
    {
        "feeder_id": "bigint",
        "zone_id": "bigint",
        "reading_time": "string",
        "power_load": "double",
        "received_at": "timestamp_ntz",
    },
)
OUTSIDE_FORECASTS = Table(
    "outside_forecasts",
    {
        "feeder_id": "bigint",
        "valid_at": "timestamp_ntz",
        "forecast_load": "double",
        "issued_at": "timestamp_ntz",
    },
)
BIOPSIES = Table(
    "biopsies",
    {
        "sample_code": "bigint",
        **dict.fromkeys(BIOPSY_SCORE_COLUMNS, "int"),
        "bare_nuclei": "string",
        "diagnosis": "int",
    },
)
PASSENGERS = Table(
    "passengers",
    {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "full_name": "string",
        "sex": "string",
        "age": "double",
        "sib_sp": "int",
        "parch": "int",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
    multiline=True,
)
WINE_ASSAYS = Table(
    "wine_assays",
    {
        "assay_id": "bigint",
        **dict.fromkeys(WINE_MEASUREMENT_COLUMNS, "double"),
        "quality": "int",
    },
)
FLOWER_SPECIMENS = Table(
    "flower_specimens",
    {
        "specimen_id": "bigint",
        "measurements": "array<double>",
        "species_code": "bigint",
    },
)
FLOWER_SPECIES = Table(
    "flower_species", {"species_code": "bigint", "species_name": "string"}
)
SCREENING_SCORES = Table(
    "screening_scores",
    {
        "score_id": "bigint",
        "model_id": "bigint",
        "actual": "int",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
)
GRADING_SCORES = Table(
    "grading_scores",
    {
        "score_id": "bigint",
        "model_id": "bigint",
        "actual": "int",
        "proba": "array<double>",
        "scored_at": "timestamp_ntz",
    },
)
CSV_UPLOADS = Table(
    "csv_uploads",
    {
        "upload_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "csv_text": "string",
    },
)
