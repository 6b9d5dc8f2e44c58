"""Compare each query that is expressible in SQL with its reference SQL run in DuckDB."""

import pytest
from tablelearn.plans.load import exploration, features
from tablelearn.plans.load import sql as load_sql
from tablelearn.plans.monitoring import logs
from tablelearn.plans.monitoring import sql as monitoring_sql
from tests.support.frames import assert_same_rows, run_sql, to_pandas


def test_approximate_auc_is_within_error_bound(spark, tables):
    exact = run_sql(monitoring_sql.ROC_AUC, tables)
    assert_same_rows(logs.screening_auc_approx(spark, tables), exact, tolerance=0.0012)


def test_approximate_quartiles_are_within_rank_error_bound(spark, tables):
    zone_loads = to_pandas(
        run_sql(f"{load_sql.READINGS_CTE} SELECT * FROM zone_loads", tables)
    )
    actual = to_pandas(exploration.zone_load_quartiles_approx(spark, tables)).set_index(
        "zone_id"
    )
    assert set(actual.index) == set(zone_loads.zone_id)
    for zone, loads in zone_loads.groupby("zone_id").power_load:
        n, min_load, *quartiles, max_load = actual.loc[zone]
        assert (n, min_load, max_load) == (len(loads), loads.min(), loads.max())
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (loads < value).sum() <= (quantile + 0.001) * n + 1
            assert (loads <= value).sum() >= (quantile - 0.001) * n - 1
