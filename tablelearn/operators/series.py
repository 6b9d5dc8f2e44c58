"""Calendar, lag and rolling features for time series.

Lags and windows are row-based, not time-based: gaps are not filled, and a timestamp with two values
counts as two rows. A series is ordered by time and then by value, nulls last.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tablelearn.functions.numbers import all_of
from tablelearn.functions.times import (
    calendar_parts,
    format_timestamp,
    timestamp_ntz_lit,
)
from tablelearn.operators.frames import (
    distinct_rows,
    filter_from_cutoff,
    split_at_time,
    union_all,
)
from tablelearn.operators.groups import GroupSpec, Groups, join_lookup_table
from tablelearn.operators.ordering import (
    WindowColumns,
    add_row_number,
    time_order,
    add_trailing_windows,
)
from tablelearn.operators.rolling import RollingStat
from tablelearn.session import checkpoint

LAGS = (1, 24, 48)
ROLLING_WINDOW_ROWS = 24
LOOKBACK = max(*LAGS, ROLLING_WINDOW_ROWS)

# Forecasting features, in the order the models expect.
CALENDAR_FEATURES = ("hour", "month", "is_workday", "hour_sin", "hour_cos")
WINDOW_FEATURES = ("lag_1", "lag_24", "lag_48", "rolling_mean_24", "rolling_std_24")
FEATURES = (*CALENDAR_FEATURES, *WINDOW_FEATURES)

# Time range that normally covers an hourly series' last LOOKBACK rows. Only affects performance.
RECENT_HISTORY_SPAN = timedelta(hours=2 * LOOKBACK)


def lag_columns(
    target: str, window: WindowSpec, lags: Sequence[int] = LAGS
) -> dict[str, Column]:
    """Return a ``lag_n`` expression for each lag: the target value ``n`` rows earlier."""
    return {f"lag_{n}": F.lag(target, n).over(window) for n in lags}


def rolling_columns(
    target: str, n: int = ROLLING_WINDOW_ROWS, include_current: bool = True
) -> dict[str, RollingStat]:
    """Define the mean and sample stddev of the last ``n`` target values; null if any is missing."""
    lag = 0 if include_current else 1
    return {
        f"rolling_{stat}_{n}": RollingStat(stat, target, n, lag)
        for stat in ("mean", "std")
    }


def window_features(
    target: str, window: WindowSpec, include_current: bool = True
) -> dict[str, Column | RollingStat]:
    """Return the ``WINDOW_FEATURES`` definitions shared by training, scoring and streaming."""
    rolling_stats = rolling_columns(target, include_current=include_current)
    return {**lag_columns(target, window), **rolling_stats}


def calendar_features(time: str | Column) -> dict[str, Column]:
    """Return the ``CALENDAR_FEATURES`` expressions for a timestamp column."""
    parts = calendar_parts(time)
    return {name: parts[name] for name in CALENDAR_FEATURES}


def has_features(target: str) -> Column:
    """Return a predicate for usable rows: the target and all window features are non-null."""
    return all_of(col(name).isNotNull() for name in (target, *WINDOW_FEATURES))


def can_compute_features(target: str, window: WindowSpec) -> Column:
    """Evaluate ``has_features`` from two running counts and the lags, without computing features."""
    non_null_count, non_null_count_before_window = (
        count(target).over(window.rowsBetween(Window.unboundedPreceding, end))
        for end in (0, -ROLLING_WINDOW_ROWS)
    )
    lag_checks = [lag.isNotNull() for lag in lag_columns(target, window).values()]
    return all_of(
        [
            non_null_count - non_null_count_before_window == ROLLING_WINDOW_ROWS,
            *lag_checks,
        ]
    )


def clean_series(
    df: DataFrame, time: str, target: str, by: GroupSpec = ()
) -> DataFrame:
    """Deduplicate, add a per-series row number ``seq``, and format the time as ``time_text``."""
    numbered_df = add_row_number(
        df, by, time_order(time, target), condense=distinct_rows
    )
    return numbered_df.withColumn("time_text", format_timestamp(time))


def add_series_windows(
    df: DataFrame,
    time: str,
    target: str,
    by: GroupSpec,
    build_columns: WindowColumns,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Deduplicate, then add ``seq`` and the window columns, all in one shuffle."""
    return add_trailing_windows(
        df, by, time_order(time, target), build_columns, lookback, distinct_rows
    )


def add_lag_features(
    df: DataFrame,
    time: str,
    target: str,
    by: GroupSpec = (),
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Deduplicate and add lag features."""
    return add_series_windows(
        df,
        time,
        target,
        by,
        lambda window: lag_columns(target, window, lags),
        max(lags),
    )


def add_rolling_stats(
    df: DataFrame,
    time: str,
    target: str,
    by: GroupSpec = (),
    n: int = ROLLING_WINDOW_ROWS,
    include_current: bool = True,
) -> DataFrame:
    """Deduplicate and add the rolling mean and standard deviation."""
    rolling_stats = rolling_columns(target, n, include_current)
    return add_series_windows(df, time, target, by, lambda _: rolling_stats, n)


def build_forecast_features(
    df: DataFrame,
    time: str,
    target: str,
    by: GroupSpec = (),
    include_current: bool = True,
) -> DataFrame:
    """Return the deduplicated rows that have a target and all ten ``FEATURES``.

    By default the rolling features include the current target, and this leakage inflates backtest
    scores. With ``include_current=False`` they end one row earlier and are valid for forecasting.
    """
    windowed_df = add_series_windows(
        df,
        time,
        target,
        by,
        lambda window: window_features(target, window, include_current),
    )
    return (
        windowed_df.filter(has_features(target))
        .withColumns(calendar_features(time))
        .select(*df.columns, "seq", *FEATURES)
    )


def filter_with_lookback(
    df: DataFrame, time: str, keys: Sequence[str], start: datetime
) -> DataFrame:
    """Return the rows from ``start`` onward, plus at least ``LOOKBACK`` preceding distinct rows.

    Most series have enough rows within ``RECENT_HISTORY_SPAN``, so their older rows are never
    shuffled. Only series with too few recent rows keep their full history.
    """
    older_df, recent_df = split_at_time(df, time, start - RECENT_HISTORY_SPAN)
    recent_df = checkpoint(distinct_rows(recent_df))
    is_before_start = col(time) < timestamp_ntz_lit(start)
    sparse_series_df = (
        recent_df.groupBy(*keys)
        .agg(
            count_if(is_before_start).alias("_earlier"),
            count_if(~is_before_start).alias("_later"),
        )
        .filter((col("_earlier") < LOOKBACK) & (col("_later") > 0))
    )
    if not keys:
        return (
            recent_df if sparse_series_df.isEmpty() else union_all(recent_df, older_df)
        )
    return union_all(
        recent_df,
        join_lookup_table(older_df, sparse_series_df.select(*keys), keys, "left_semi"),
    )


def build_horizon_features(
    df: DataFrame,
    time: str,
    target: str,
    cutoff: datetime,
    by: GroupSpec = (),
    include_current: bool = True,
) -> DataFrame:
    """Build features for rows from the cutoff onward, reading as far back as their windows need."""
    groups = Groups.measure(df, by)
    with_lookback_df = filter_with_lookback(df, time, groups.keys, cutoff)
    features_df = build_forecast_features(
        with_lookback_df, time, target, groups, include_current
    )
    return filter_from_cutoff(features_df, time, cutoff).drop("seq")
