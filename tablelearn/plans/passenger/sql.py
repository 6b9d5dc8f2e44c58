"""What preparing the passengers returns, stated in DuckDB's SQL. The tests compare the two."""

_IMPUTED_AGE = """CASE WHEN isfinite(age) THEN age
    ELSE (SELECT median(age) FROM passengers WHERE isfinite(age)) END"""

IMPUTED_AGES = f"""
SELECT passenger_id, {_IMPUTED_AGE} AS age, NOT coalesce(isfinite(age), false) AS was_missing
FROM passengers
"""

INDICATORS = """
WITH categories AS (
    SELECT DISTINCT 'sex' AS source, sex AS value FROM passengers WHERE sex <> 'female'
    UNION ALL
    SELECT DISTINCT 'embarked', embarked FROM passengers WHERE embarked IS NOT NULL),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY source DESC, value) - 1)::INT AS indicator_no
    FROM categories)
SELECT passenger_id, indicator_no, source || '_' || value AS indicator,
    coalesce(if(source = 'sex', sex, embarked) = value, false)::INT AS flag
FROM passengers, indicators
"""

DESIGN_MATRIX = f"""
WITH people AS (
    SELECT passenger_id, coalesce(survived IN (0, 1), false) AS is_train, pclass, {_IMPUTED_AGE} AS age, sex
    FROM passengers WHERE pclass IS NOT NULL),
sexes AS (
    SELECT sex AS value, (row_number() OVER (ORDER BY sex) + 1)::INT AS feature_no
    FROM (SELECT DISTINCT sex FROM passengers WHERE sex <> 'female')),
cells AS (
    SELECT passenger_id, 0 AS feature_no, 'pclass' AS feature, is_train, pclass::DOUBLE AS raw_value
    FROM people
    UNION ALL SELECT passenger_id, 1, 'age', is_train, age FROM people
    UNION ALL
    SELECT passenger_id, feature_no, 'sex_' || value, is_train, coalesce(sex = value, false)::INT
    FROM people, sexes),
scales AS (
    SELECT feature_no, avg(raw_value) AS mean,
        if(min(raw_value) = max(raw_value), 1, stddev_pop(raw_value)) AS deviation
    FROM cells WHERE is_train GROUP BY ALL)
SELECT cells.*, (raw_value - mean) / deviation AS scaled_value
FROM cells LEFT JOIN scales USING (feature_no)
"""
