"""End-to-end tests for the command-line jobs."""

import json
import math

import pandas as pd
import pytest

from tablelearn.cli import JOBS, main
from tablelearn.plans.load import sql
from tablelearn.plans.load.history import CurrentLoad
from tablelearn.plans.wine import sql as wine_sql
from tablelearn.sources.tables import (
    BIOPSIES,
    CSV_UPLOADS,
    LOAD_READINGS,
    PASSENGERS,
    WINE_ASSAYS,
    Table,
)
from tests.support.frames import assert_matches_sql


def export_table_to_csv(table: Table, tables: str, path, drop_columns=()) -> str:
    """Write a table as CSV with title-case headers such as ``Bare Nuclei``."""
    pdf = pd.read_parquet(table.path(tables), dtype_backend="pyarrow").drop(
        columns=list(drop_columns)
    )
    pdf.rename(columns=lambda name: name.replace("_", " ").title()).to_csv(
        path, index=False
    )
    return str(path)


def run(job: str, *flags: str, **options: object) -> None:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([job, *flags, *option_args])


def read_report(output_dir) -> dict:
    return json.loads((output_dir / "report.json").read_text())


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_clean_load_from_csv_is_idempotent(spark, small_tables, tmp_path):
    path = export_table_to_csv(LOAD_READINGS, small_tables, tmp_path / "in.csv")
    for _ in range(2):
        run("clean-load", readings=path, format="csv", output=tmp_path)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/series"), sql.CLEAN_SERIES, small_tables
    )
    assert len(pd.read_parquet(tmp_path / "quarantine")) > 0


def test_forecasts_single_series_with_custom_target_and_missing_value(spark, tmp_path):
    hours = pd.date_range("2015-07-15", "2015-08-03 23:00", freq="h")
    loads = {time: 900 + 200 * math.sin(time.hour / 4) for time in hours} | {
        hours[100]: "NA"
    }
    lines = [
        f"2015/{time.month}/{time.day} {time.hour}:00,{load}"
        for time, load in loads.items()
    ]
    (tmp_path / "in.csv").write_text("\n".join(["time,kw", *lines]))
    options = {
        "readings": tmp_path / "in.csv",
        "format": "csv",
        "target": "kw",
        "output": tmp_path,
    }
    run(
        "train-forecaster",
        "--single-series",
        folds=3,
        grid='{"max_depth": [2, 4]}',
        **options,
    )
    assert len(read_report(tmp_path)["top_features"]) == 10
    run("backtest-forecaster", "--single-series", model=tmp_path / "model", **options)
    assert read_report(tmp_path)["rows"] == {
        "history": 408,
        "horizon": 72,
        "scored": 72,
    }
    assert read_report(tmp_path)["model"]["was_saved"]
    assert json.loads((tmp_path / "metrics.json").read_text())["R2"] > 0.99
    run("explore-load", time="time", **options)
    assert read_report(tmp_path) == {"input": {"n_rows": 480, "n_columns": 2}}
    run("walk-forward", "--single-series", folds=2, **options)
    fold_rmse = read_report(tmp_path)["fold_rmse"]
    assert read_report(tmp_path)["mean_rmse"] == pytest.approx(
        (fold_rmse["0"] + fold_rmse["1"]) / 2
    )
    with pytest.raises(SystemExit, match="at least 2"):
        run("walk-forward", "--single-series", folds=1, **options)
    with pytest.raises(SystemExit, match="lacks watts"):
        run("walk-forward", "--single-series", **options | {"target": "watts"})


def test_model_trained_on_ingested_passengers_scores_new_data(
    spark, usual_tables, tmp_path
):
    run(
        "ingest-passenger-files",
        uploads=CSV_UPLOADS.path(usual_tables),
        output=tmp_path / "lists",
    )
    run(
        "survival-tree",
        passengers=tmp_path / "lists/accepted",
        output=tmp_path / "tree",
    )
    scoring_path = PASSENGERS.path(usual_tables)
    run(
        "score-passengers",
        passengers=scoring_path,
        model=tmp_path / "tree/model",
        output=tmp_path,
    )
    scored = pd.read_parquet(tmp_path / "predictions")
    assert scored.p_survived.count() == pd.read_parquet(scoring_path).pclass.count()


@pytest.mark.parametrize(
    ("job", "name", "table", "drop"),
    [
        ("diagnose-biopsies", "biopsies", BIOPSIES, ()),
        ("survival-tree", "passengers", PASSENGERS, ()),
        ("wine-adaptive", "assays", WINE_ASSAYS, ["assay_id"]),
    ],
)
def test_classifiers_run_from_csv(
    spark, small_tables, tmp_path, job, name, table, drop
):
    path = export_table_to_csv(table, small_tables, tmp_path / "in.csv", drop)
    run(job, format="csv", output=tmp_path, **{name: path})
    report = read_report(tmp_path)
    assert report["input"][0]["n_rows"] == len(
        pd.read_parquet(table.path(small_tables))
    )
    n_test = (pd.read_parquet(tmp_path / "predictions").split == "test").sum()
    assert sum(cell["n"] for cell in report["test_confusion_matrix"]) == n_test
    assert {"best_settings", "test_report", "test_roc_auc"} < set(report)


def test_missing_column_error_lists_required_and_missing_columns(
    spark, small_tables, tmp_path
):
    with pytest.raises(
        SystemExit, match="needs the columns hour, power_load but lacks hour"
    ):
        run(
            "explore-load",
            readings=LOAD_READINGS.path(small_tables),
            output=tmp_path,
            time="hour",
        )


def test_query_job_writes_result_to_parquet(spark, small_tables, tmp_path):
    run(
        "query",
        "plans.wine.preparation.wine_describe",
        tables=small_tables,
        output=tmp_path,
    )
    result_df = spark.read.parquet(f"{tmp_path}/wine_describe")
    assert_matches_sql(result_df, wine_sql.SUMMARY_STATS, small_tables)
