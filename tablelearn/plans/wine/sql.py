"""What preparing the wine assays returns, stated in DuckDB's SQL. The tests compare the two."""

from tablelearn.sources.tables import WINE_MEASUREMENT_COLUMNS

_IS_TRAINING_ROW = " AND ".join(
    ["quality IS NOT NULL", *map("isfinite({})".format, WINE_MEASUREMENT_COLUMNS)]
)

SUMMARY_STATS = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM (SELECT {name}::DOUBLE AS x FROM wine_assays) WHERE isfinite(x)
    """ for name in (*WINE_MEASUREMENT_COLUMNS, "quality"))

LABEL_CODES = """
SELECT assay_id, quality, (dense_rank() OVER (ORDER BY quality) - 1)::INT AS label_code,
    (count(DISTINCT quality) OVER ())::INT AS n_classes
FROM wine_assays WHERE quality IS NOT NULL
"""

_SCALED_COLUMNS = ",".join(f"""
    CASE WHEN isfinite({name}) THEN ({name} - (SELECT avg({name}) FROM training))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training)
    END AS {name}""" for name in WINE_MEASUREMENT_COLUMNS)

SCALED_ASSAYS = f"""
WITH training AS (SELECT * FROM wine_assays WHERE {_IS_TRAINING_ROW})
SELECT assay_id, coalesce({_IS_TRAINING_ROW}, false) AS is_train, {_SCALED_COLUMNS} FROM wine_assays
"""

STRATIFIED_FOLDS = f"""
WITH placed AS (
    SELECT assay_id, quality, row_number() OVER (ORDER BY quality, assay_id) - 1 AS place
    FROM wine_assays WHERE {_IS_TRAINING_ROW}),
seats AS (
    SELECT (place % 5)::INT AS fold, row_number() OVER (ORDER BY quality, place % 5) - 1 AS seat
    FROM placed)
SELECT assay_id, quality, fold FROM placed JOIN seats ON place = seat
"""
