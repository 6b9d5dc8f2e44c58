"""What the load queries return, stated in DuckDB's SQL. The tests compare the two."""

_PARSED_CTE = r"""
parsed AS (
    SELECT zone_id, feeder_id, received_at,
        CASE WHEN regexp_full_match(reading_time,
                ' *(\d{4}/\d\d?/\d\d? \d\d?:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *')
            AND NOT starts_with(trim(reading_time), '0000')
        THEN try_strptime(trim(reading_time), ['%Y/%m/%d %H:%M', '%Y-%m-%d %H:%M:%S']) END AS ts,
        CASE WHEN isfinite(power_load) THEN power_load END AS power_load
    FROM load_readings)"""

READINGS_CTE = f"""
WITH {_PARSED_CTE},
zoned AS (SELECT DISTINCT zone_id, feeder_id, ts, power_load FROM parsed WHERE ts IS NOT NULL),
zone_loads AS (SELECT * FROM zoned WHERE power_load IS NOT NULL),
readings AS (SELECT DISTINCT feeder_id, ts, power_load FROM zoned),
loads AS (SELECT * FROM readings WHERE power_load IS NOT NULL),
series AS (
    SELECT feeder_id,
        row_number() OVER (PARTITION BY feeder_id ORDER BY ts, power_load NULLS LAST) AS seq,
        ts, power_load
    FROM readings)"""

_CUTOFF = "TIMESTAMP '2015-08-01'"
_DAY_TYPE = "CASE WHEN isodow(ts) <= 5 THEN 'workday' ELSE 'rest_day' END"
_CALENDAR = """hour(ts)::INT AS hour, month(ts)::INT AS month, (isodow(ts) <= 5)::INT AS is_workday,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos"""
_LAGS = """lag(power_load, 1) OVER w AS lag_1, lag(power_load, 24) OVER w AS lag_24,
    lag(power_load, 48) OVER w AS lag_48"""
_FEEDER_WINDOW = "WINDOW w AS (PARTITION BY feeder_id ORDER BY seq)"
_HAS_FEATURES = "power_load + lag_1 + lag_24 + lag_48 + rolling_mean_24 IS NOT NULL"

SEASONAL_COLUMNS = f"""unnest(['month', 'hour', 'day_type']) AS section,
    unnest([month(ts)::TEXT, hour(ts)::TEXT, {_DAY_TYPE}]) AS item"""


def _build_rolling_sql(frame: str) -> str:
    over = f"OVER (w ROWS BETWEEN {frame})"
    return f"""
    CASE WHEN count(power_load) {over} = 24 THEN avg(power_load) {over} END AS rolling_mean_24,
    CASE WHEN count(power_load) {over} = 24 THEN stddev_samp(power_load) {over} END
        AS rolling_std_24"""


_ROLLING = _build_rolling_sql("23 PRECEDING AND CURRENT ROW")

CLEAN_SERIES = f"""{READINGS_CTE}
SELECT feeder_id, seq, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text, power_load FROM series
"""

TIME_ORDER = f"""{READINGS_CTE}
SELECT row_number() OVER (ORDER BY ts, zone_id, feeder_id, power_load NULLS LAST) AS grid_seq,
    row_number() OVER (PARTITION BY zone_id ORDER BY ts, feeder_id, power_load NULLS LAST)
        AS zone_seq,
    *
FROM zoned
"""

SERIES_AUDIT = f"""{READINGS_CTE},
raw AS (
    SELECT feeder_id, count(*) AS n_raw, count(*) - count(ts) AS n_unreadable
    FROM parsed GROUP BY ALL),
hours AS (
    SELECT feeder_id, ts, count(*) AS n, count(*) - count(power_load) AS n_null,
        ts - lag(ts) OVER (PARTITION BY feeder_id ORDER BY ts) AS gap
    FROM readings GROUP BY feeder_id, ts)
SELECT feeder_id, n_raw, n_unreadable, coalesce(sum(n), 0)::BIGINT AS n_readings,
    (n_raw - n_unreadable - coalesce(sum(n), 0))::BIGINT AS n_repeats,
    coalesce(sum(n_null), 0)::BIGINT AS n_null_loads,
    count(*) FILTER (n > 1) AS n_conflicts, count(*) FILTER (gap > INTERVAL 1 HOUR) AS n_gaps,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM raw LEFT JOIN hours USING (feeder_id)
GROUP BY feeder_id, n_raw, n_unreadable
"""

CALENDAR_FEATURES = f"""{READINGS_CTE}
SELECT feeder_id, ts, hour, month, (isodow(ts) - 1)::INT AS weekday, is_workday,
    {_DAY_TYPE} AS day_type, hour_sin, hour_cos
FROM (SELECT DISTINCT feeder_id, ts, {_CALENDAR} FROM readings)
"""

LAG_FEATURES = f"{READINGS_CTE} SELECT *, {_LAGS} FROM series {_FEEDER_WINDOW}"

ROLLING_STATS = f"{READINGS_CTE} SELECT *, {_ROLLING} FROM series {_FEEDER_WINDOW}"

FORECAST_FEATURES = f"""{READINGS_CTE}
SELECT *, {_CALENDAR}, {_LAGS}, {_ROLLING} FROM series {_FEEDER_WINDOW} QUALIFY {_HAS_FEATURES}
"""

LEAK_FREE_FEATURES = f"""{READINGS_CTE}
SELECT *, {_CALENDAR}, {_LAGS}, {_build_rolling_sql("24 PRECEDING AND 1 PRECEDING")}
FROM series {_FEEDER_WINDOW} QUALIFY {_HAS_FEATURES}
"""

HORIZON_FEATURES = (
    f"SELECT * EXCLUDE (seq) FROM ({FORECAST_FEATURES}) WHERE ts >= {_CUTOFF}"
)

HORIZON_COVERAGE = f"""{READINGS_CTE},
marked AS (
    SELECT *, ts >= {_CUTOFF} AS ahead,
        lag(power_load, 48) OVER w IS NOT NULL
            AND count(power_load) OVER (w ROWS 24 PRECEDING) = 25 AS whole
    FROM series {_FEEDER_WINDOW})
SELECT feeder_id, count(*) FILTER (NOT ahead) AS n_history, count(*) FILTER (ahead) AS n_horizon,
    count(*) FILTER (ahead AND seq <= 48) AS n_warm_up,
    count(*) FILTER (ahead AND whole) AS n_scored,
    count(*) FILTER (ahead AND seq > 48 AND NOT whole) AS n_incomplete,
    min(ts) FILTER (ahead AND whole) AS first_scored_ts
FROM marked GROUP BY ALL
"""

SYSTEM_FEATURES = f"""{READINGS_CTE},
means AS (SELECT feeder_id, ts, avg(power_load) AS mean FROM loads GROUP BY ALL),
totals AS (SELECT ts, count(*) AS n_feeders, sum(mean) AS power_load FROM means GROUP BY ALL)
SELECT *, {_CALENDAR}, {_LAGS}, {_ROLLING} FROM totals WINDOW w AS (ORDER BY ts) QUALIFY {_HAS_FEATURES}
"""

TIME_SERIES_FOLDS = f"""
WITH placed AS (
    SELECT feeder_id, seq, ts, row_number() OVER (ORDER BY ts, feeder_id, seq) - 1 AS row_no,
        count(*) OVER () AS n, count(*) OVER () // 6 AS m
    FROM ({FORECAST_FEATURES}) WHERE ts < {_CUTOFF})
SELECT feeder_id, seq, ts, row_no,
    CASE WHEN row_no >= n - 5 * m THEN (4 - (n - 1 - row_no) // m)::INT END AS valid_fold
FROM placed
"""

MERGED_HISTORY = f"""WITH {_PARSED_CTE}
SELECT feeder_id, ts, power_load, min(received_at) AS first_received_at, count(*) AS n_deliveries
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""

CURRENT_LOAD = f"""WITH {_PARSED_CTE}
SELECT feeder_id, ts, power_load, received_at
FROM parsed WHERE ts IS NOT NULL AND power_load IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feeder_id, ts ORDER BY received_at DESC, power_load DESC) = 1
"""

_INITIAL_FEATURES = FORECAST_FEATURES.replace(
    "FROM load_readings", f"FROM load_readings WHERE received_at < {_CUTOFF}"
)

REFRESHED_FEATURES = f"""
WITH refreshed AS MATERIALIZED ({FORECAST_FEATURES}), initial AS MATERIALIZED ({_INITIAL_FEATURES})
SELECT refreshed.* EXCLUDE (seq), initial.seq IS NULL AS is_new
FROM refreshed LEFT JOIN initial USING (feeder_id, ts, power_load)
"""

_SUMMARY = """count(*) AS n, avg(power_load) AS mean, stddev_samp(power_load) AS std,
    min(power_load) AS min, quantile_cont(power_load, 0.25) AS p25,
    quantile_cont(power_load, 0.5) AS p50, quantile_cont(power_load, 0.75) AS p75,
    max(power_load) AS max"""
_RANGE = """min(power_load) - if(min(power_load) = max(power_load), 0.5, 0) AS lo,
    max(power_load) + if(min(power_load) = max(power_load), 0.5, 0) AS hi"""
_BIN = "least(floor((power_load - lo) * 50 / (hi - lo)), 49)::INT"

EXPLORATION_REPORT = f"""{READINGS_CTE},
summary AS (SELECT {_SUMMARY} FROM loads),
span AS (SELECT {_RANGE} FROM loads),
counts AS (SELECT {_BIN} AS bin, count(*) AS n FROM loads, span GROUP BY ALL)
SELECT 'summary' AS section,
    unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS item,
    unnest([n, mean, std, min, p25, p50, p75, max]) AS value
FROM summary
UNION ALL
SELECT 'histogram', bin::TEXT, coalesce(n, 0)
FROM (SELECT unnest(range(50)) AS bin) LEFT JOIN counts USING (bin)
UNION ALL
SELECT section, item, avg(power_load) FROM (SELECT power_load, {SEASONAL_COLUMNS} FROM loads) GROUP BY ALL
"""

ZONE_SUMMARY = f"{READINGS_CTE} SELECT zone_id, {_SUMMARY} FROM zone_loads GROUP BY ALL"

ZONE_HISTOGRAM = f"""{READINGS_CTE},
spans AS (SELECT zone_id, {_RANGE} FROM zone_loads GROUP BY ALL),
counts AS (
    SELECT zone_id, {_BIN} AS bin, count(*) AS n
    FROM zone_loads JOIN spans USING (zone_id) GROUP BY ALL)
SELECT zone_id, bin, lo + bin * (hi - lo) / 50 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM spans) LEFT JOIN counts USING (zone_id, bin)
"""

ZONE_SEASONAL_MEANS = f"""{READINGS_CTE}
SELECT zone_id, section, item, count(*) AS n, avg(power_load) AS mean_load
FROM (SELECT zone_id, power_load, {SEASONAL_COLUMNS} FROM zone_loads) GROUP BY ALL
"""

PAIRS_CTE = f"""{READINGS_CTE},
forecasts AS (
    SELECT feeder_id, valid_at AS ts, forecast_load AS y_pred
    FROM outside_forecasts WHERE isfinite(forecast_load)
    QUALIFY row_number() OVER (
        PARTITION BY feeder_id, valid_at ORDER BY issued_at DESC, forecast_load DESC) = 1),
zone_pairs AS (
    SELECT zone_id, feeder_id, ts, power_load AS y_true, y_pred
    FROM zone_loads JOIN forecasts USING (feeder_id, ts)),
pairs AS (SELECT DISTINCT * EXCLUDE (zone_id) FROM zone_pairs)"""

ERROR_METRICS = """avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) ** 2)) AS rmse,
    avg(100 * abs((y_true - y_pred) / nullif(y_true, 0))) AS mape"""
_R2 = """CASE WHEN count(*) < 2 THEN NULL
    WHEN min(y_true) = max(y_true) THEN bool_and(y_true = y_pred)::DOUBLE
    ELSE 1 - avg((y_true - y_pred) ** 2) / var_pop(y_true) END AS r2"""

FORECAST_PAIRS = f"{PAIRS_CTE} SELECT * FROM pairs"

OVERALL_ERRORS = f"{PAIRS_CTE} SELECT {ERROR_METRICS}, {_R2} FROM pairs"

FEEDER_ERRORS = f"{PAIRS_CTE} SELECT feeder_id, count(*) AS n, {ERROR_METRICS}, {_R2} FROM pairs GROUP BY ALL"

ERRORS_BY_HOUR = f"""{PAIRS_CTE}
SELECT zone_id, {_DAY_TYPE} AS day_type, hour(ts)::INT AS hour, count(*) AS n, {ERROR_METRICS}
FROM zone_pairs GROUP BY ALL
"""

BASELINE_ERRORS = f"""
SELECT baseline, count(*) AS n, {ERROR_METRICS}, {_R2}
FROM (
    SELECT power_load AS y_true, unnest(['lag_1', 'lag_24', 'lag_48']) AS baseline,
        unnest([lag_1, lag_24, lag_48]) AS y_pred
    FROM ({HORIZON_FEATURES}))
GROUP BY ALL
"""
