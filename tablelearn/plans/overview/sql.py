"""What the overview queries return, stated in DuckDB's SQL. The tests compare the two."""

from tablelearn.sources.tables import BIOPSIES, LOAD_READINGS, PASSENGERS, WINE_ASSAYS

_TYPE_FAMILIES = {
    "int": "integer",
    "bigint": "integer",
    "double": "float",
    "string": "text",
    "timestamp_ntz": "timestamp",
}

TABLE_PROFILES = "UNION ALL".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, {number} AS column_no,
        '{_TYPE_FAMILIES[kind]}' AS data_type, count(*) AS n_rows, {len(table.types)} AS n_columns,
        count({name}) FILTER ({f"NOT isnan({name})" if kind == "double" else "true"}) AS n_filled
    FROM {table.name}
    """
    for table in (BIOPSIES, PASSENGERS, WINE_ASSAYS, LOAD_READINGS)
    for number, (name, kind) in enumerate(table.types.items(), start=1)
)

CLASS_BALANCE = """
WITH labelled AS (
    SELECT 'biopsies' AS table_name, diagnosis::BIGINT AS label FROM biopsies
    UNION ALL SELECT 'passengers', survived FROM passengers
    UNION ALL SELECT 'wine_assays', quality FROM wine_assays
    UNION ALL SELECT 'flower_specimens', species_code FROM flower_specimens),
sizes AS (SELECT *, count(*) AS n FROM labelled WHERE label IS NOT NULL GROUP BY ALL)
SELECT *, n / sum(n) OVER w AS share, count(*) OVER w AS n_classes
FROM sizes WINDOW w AS (PARTITION BY table_name)
"""
