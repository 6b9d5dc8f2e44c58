"""DuckDB reference queries that the tests compare with the final output of each stream."""

from tablelearn.plans.load.sql import (
    ERROR_METRICS,
    FORECAST_FEATURES,
    PAIRS_CTE,
    READINGS_CTE,
    SEASONAL_COLUMNS,
)
from tablelearn.plans.monitoring.sql import CONFUSION_COUNTS, SCREENING_CTE

CLEAN_READINGS = f"""{READINGS_CTE}
SELECT *, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text FROM readings
"""

WINDOW_FEATURES = f"""
SELECT feeder_id, ts, power_load, lag_1, lag_24, lag_48, rolling_mean_24, rolling_std_24
FROM ({FORECAST_FEATURES})
"""

SEASONAL_MEANS = f"""{READINGS_CTE}
SELECT section, item, count(*) AS n, avg(power_load) AS mean_load
FROM (SELECT power_load, {SEASONAL_COLUMNS} FROM loads) GROUP BY ALL
"""

DAILY_ERRORS = f"""{PAIRS_CTE}
SELECT feeder_id, ts::DATE AS day, count(*) AS n, {ERROR_METRICS} FROM pairs GROUP BY ALL
"""

DAILY_CONFUSION = f"""{SCREENING_CTE}
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT model_id, scored_at::DATE AS day, {CONFUSION_COUNTS} FROM entries GROUP BY ALL)
"""
