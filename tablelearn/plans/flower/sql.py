"""What exploring the flowers returns, stated in DuckDB's SQL. The tests compare the two."""

from tablelearn.sources.tables import FLOWER_MEASUREMENT_COLUMNS

_MEASUREMENT_COLUMNS = ", ".join(
    f"""CASE WHEN len(measurements) = 4 AND isfinite(measurements[{place}])
    THEN measurements[{place}] END AS {name}"""
    for place, name in enumerate(FLOWER_MEASUREMENT_COLUMNS, start=1)
)

_FEATURE_VALUES_CTE = f"""
WITH used AS (
    SELECT * FROM flower_specimens
    WHERE species_code IS NOT NULL AND len(measurements) = 4
        AND len([m FOR m IN measurements IF isfinite(m)]) = 4),
cells AS (
    SELECT specimen_id, species_code, unnest(range(4)) AS place,
        unnest({list(FLOWER_MEASUREMENT_COLUMNS)}) AS feature, unnest(measurements) AS v
    FROM used)"""

NAMED_SPECIMENS = f"""
SELECT specimen_id, {_MEASUREMENT_COLUMNS}, species_code, species_name
FROM flower_specimens LEFT JOIN flower_species USING (species_code)
"""

FIRST_SPECIMENS = f"""
SELECT specimen_id, {_MEASUREMENT_COLUMNS}, species_code FROM flower_specimens ORDER BY specimen_id LIMIT 5
"""

PAIR_GRID = f"""{_FEATURE_VALUES_CTE},
spans AS (
    SELECT feature, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
        max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM cells GROUP BY ALL),
binned AS (
    SELECT *, least(floor((v - lo) * 20 / (hi - lo)), 19)::INT AS bin
    FROM cells JOIN spans USING (feature))
SELECT x.feature AS feature_x, y.feature AS feature_y, x.species_code,
    x.bin AS bin_x, y.bin AS bin_y, count(*) AS n
FROM binned x JOIN binned y ON x.specimen_id = y.specimen_id AND x.place < y.place
GROUP BY ALL
"""

CLASS_DENSITY = f"""{_FEATURE_VALUES_CTE},
curves AS (
    SELECT feature, species_code, stddev_samp(v) * pow(count(*), -0.2) AS h,
        min(v) AS lo, max(v) AS hi
    FROM cells GROUP BY ALL HAVING count(DISTINCT v) > 1),
points AS (
    SELECT *, lo - 3 * h + (hi - lo + 6 * h) * point / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM curves))
SELECT feature, species_code, point, x,
    sum(exp(-pow((x - v) / h, 2) / 2) / h) / ((SELECT count(*) FROM used) * sqrt(2 * pi()))
        AS density
FROM points JOIN cells USING (feature, species_code)
GROUP BY feature, species_code, point, x
"""
