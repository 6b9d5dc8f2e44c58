"""Command-line interface with one subcommand per job, each taking inputs and an output path."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from pkgutil import resolve_name
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablelearn.errors import (
    BadSetting,
    MissingColumns,
    ModelNotFound,
    NothingToLearn,
    TooManyCategories,
)
from tablelearn.plans.biopsy.diagnosis import diagnose_biopsies
from tablelearn.plans.biopsy.preparation import clean_biopsies
from tablelearn.plans.flower.identification import identify_flowers
from tablelearn.plans.load import (
    errors,
    exploration,
    forecaster,
    history,
    series,
    variants,
)
from tablelearn.plans.load.feature_table import FeatureTable
from tablelearn.plans.load.readings import to_single_feeder_readings
from tablelearn.plans.load.walk_forward import walk_forward
from tablelearn.plans.passenger import survival
from tablelearn.plans.passenger.comparison import compare_survival_models
from tablelearn.plans.passenger.preparation import encode_passengers
from tablelearn.plans.passenger.serving import score_passengers
from tablelearn.plans.uploads import ingestion
from tablelearn.plans.wine import grading
from tablelearn.plans.wine.preparation import encode_assays
from tablelearn.plans.wine.serving import grade_wine_files, train_grader
from tablelearn.session import start_session
from tablelearn.sources import tables
from tablelearn.sources.batch_table import Maintained
from tablelearn.sources.documents import read_folder_as_uploads
from tablelearn.sources.sinks import write_parquet
from tablelearn.streaming import classifiers
from tablelearn.streaming import load as streams
from tablelearn.streaming.running import maintain

USER_ERRORS = (
    BadSetting,
    FileExistsError,
    MissingColumns,
    ModelNotFound,
    NothingToLearn,
    TooManyCategories,
)

INPUTS = {
    "assays": tables.WINE_ASSAYS,
    "biopsies": tables.BIOPSIES,
    "forecasts": tables.OUTSIDE_FORECASTS,
    "log": tables.SCREENING_SCORES,
    "passengers": tables.PASSENGERS,
    "readings": tables.LOAD_READINGS,
    "species": tables.FLOWER_SPECIES,
    "specimens": tables.FLOWER_SPECIMENS,
    "uploads": tables.CSV_UPLOADS,
}

CLI_OPTIONS = {
    "batch_id": {"type": int, "required": True, "help": "rises from batch to batch"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "where history ends and the horizon begins",
    },
    "every": {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "help": "seconds between looks for input; without it, take what is there and end",
    },
    "folds": {"type": int, "help": "the number of expanding folds; 5 if not given"},
    "grid": {
        "type": json.loads,
        "help": 'settings to try, such as {"max_depth": [3, 5]}',
    },
    "model": {"required": True, "help": "the folder of a saved model"},
    "period": {
        "choices": ("day", "week", "month", "year"),
        "help": "what tables are filed by",
    },
    "target": {"help": "the name of the load column"},
    "time": {"help": "the name of the time column"},
}


class Job(NamedTuple):
    """Definition of a CLI job.

    ``run`` takes the ``inputs`` as DataFrames, then the output directory and any ``options`` as
    keyword arguments. If ``dataset`` is set, CSV input is read as whole files of that dataset.
    """

    summary: str
    run: Callable[..., object]
    inputs: Sequence[str]
    options: Sequence[str] = ()
    dataset: str | None = None
    streams: bool = False


def _make_merge_job(summary: str, table_factory: Callable[..., Maintained]) -> Job:
    def run(raw_df: DataFrame, output: str, batch_id: int, **options: str) -> None:
        table_factory(raw_df.sparkSession, output, **options).apply(raw_df, batch_id)

    return Job(summary, run, ["readings"], ["batch_id", "period"])


def _make_streaming_job(
    summary: str,
    table_factory: Callable[..., Maintained],
    inputs: Sequence[str] = ("readings",),
    options: Sequence[str] = (),
) -> Job:
    def run(
        *dfs: DataFrame, output: str, every: timedelta | None = None, **kwargs: str
    ) -> None:
        stream_df = dfs[0] if len(dfs) == 1 else streams.readings_and_forecasts(*dfs)
        table = table_factory(stream_df.sparkSession, output, **kwargs)
        maintain(stream_df, table, output, every).awaitTermination()

    return Job(summary, run, inputs, [*options, "every", "period"], streams=True)


def _score_arriving_files(uploads: DataFrame, output: str, **options: object) -> None:
    classifiers.score_biopsy_files(uploads, output, **options).awaitTermination()


JOBS = {
    "clean-load": Job(
        "store each feeder's clean series", series.clean_load, ["readings"]
    ),
    "explore-load": Job(
        "summarise the load", exploration.explore_load, ["readings"], ["time", "target"]
    ),
    "train-forecaster": Job(
        "tune and save the load forecaster",
        forecaster.train_forecaster,
        ["readings"],
        ["cutoff", "target", "folds", "grid"],
    ),
    "walk-forward": Job(
        "predict each period by a model of those before",
        walk_forward,
        ["readings"],
        ["cutoff", "target", "folds"],
    ),
    "backtest-forecaster": Job(
        "score the horizon with a saved forecaster",
        forecaster.backtest_forecaster,
        ["readings"],
        ["model", "cutoff", "target"],
    ),
    "compare-leakage": Job(
        "forecast with and without the leak",
        variants.compare_leakage,
        ["readings"],
        ["cutoff"],
    ),
    "export-forecasts": Job(
        "write forecasts beside actual load",
        errors.export_forecasts,
        ["readings", "forecasts"],
    ),
    "measure-forecasts": Job(
        "write the forecasts' errors",
        errors.publish_forecast_errors,
        ["readings", "forecasts"],
    ),
    "identify-flowers": Job(
        "tune and test nearest neighbours", identify_flowers, ["specimens", "species"]
    ),
    "clean-biopsies": Job("store the complete biopsies", clean_biopsies, ["biopsies"]),
    "diagnose-biopsies": Job(
        "tune and test the logistic model", diagnose_biopsies, ["biopsies"]
    ),
    "encode-passengers": Job(
        "store indicator columns", encode_passengers, ["passengers"]
    ),
    **{
        f"survival-{name}": Job(
            f"tune and test a {name}",
            partial(survival.predict_survival, recipe=recipe),
            ["passengers"],
        )
        for name, recipe in survival.RECIPES.items()
    },
    "search-tree": Job(
        "tune and save a tree, resuming after a stop",
        survival.train_survival_tree,
        ["passengers"],
    ),
    "score-passengers": Job(
        "score raw passengers with a saved model",
        score_passengers,
        ["passengers"],
        ["model"],
    ),
    "compare-survival": Job(
        "test the tuned tree and forest side by side",
        compare_survival_models,
        ["passengers"],
    ),
    "train-grader": Job(
        "save an untuned model of wine grades", train_grader, ["assays"]
    ),
    "grade-wine-files": Job(
        "grade wine files with a saved model",
        grade_wine_files,
        ["uploads"],
        ["model"],
        "wine",
    ),
    "encode-assays": Job(
        "store feature vectors and label codes", encode_assays, ["assays"]
    ),
    **{
        f"wine-{name}": Job(
            f"tune and test {name} boosting",
            partial(grading.grade_wine, recipe=recipe),
            ["assays"],
        )
        for name, recipe in grading.RECIPES.items()
    },
    **{
        f"ingest-{dataset}-files": Job(
            f"store {dataset} files", run, ["uploads"], dataset=dataset
        )
        for dataset, run in ingestion.INGESTION_JOBS.items()
    },
    "merge-history": _make_merge_job(
        "merge a batch into the load history", history.LoadHistory
    ),
    "upsert-load": _make_merge_job(
        "upsert a batch into the current load", history.CurrentLoad
    ),
    "refresh-features": _make_merge_job(
        "update the features with a batch", history.ForecastFeatures
    ),
    "stream-readings": _make_streaming_job(
        "keep clean readings current", streams.CleanReadings
    ),
    "stream-features": _make_streaming_job(
        "keep window features current", FeatureTable
    ),
    "stream-means": _make_streaming_job(
        "keep seasonal means current", streams.SeasonalMeans
    ),
    "stream-predictions": _make_streaming_job(
        "keep load predictions current", streams.LoadPredictions, options=["model"]
    ),
    "stream-errors": _make_streaming_job(
        "keep daily forecast errors current",
        streams.DailyForecastErrors,
        ["readings", "forecasts"],
    ),
    "stream-confusion": _make_streaming_job(
        "keep daily confusion counts current", classifiers.DailyConfusion, ["log"]
    ),
    "stream-biopsy-files": Job(
        "score arriving files",
        _score_arriving_files,
        ["uploads"],
        ["model", "every"],
        streams=True,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid input, exit with an error message instead of a traceback."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablelearn").setLevel(logging.INFO)
    spark = start_session(arguments.master)
    try:
        arguments.run(spark, arguments)
    except USER_ERRORS as exc:
        raise SystemExit(f"{arguments.job}: {exc}") from exc


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    input_dfs = [_read_input(spark, job, name, arguments) for name in job.inputs]
    options = {
        name: value for name, value in vars(arguments).items() if name in job.options
    }
    job.run(*input_dfs, output=arguments.output, **options)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = resolve_name(f"tablelearn.{arguments.name}")
    write_parquet(
        query(spark, arguments.tables), f"{arguments.output}/{query.__name__}"
    )


def _read_input(
    spark: SparkSession, job: Job, name: str, arguments: argparse.Namespace
) -> DataFrame:
    path = getattr(arguments, name)
    if job.streams:
        return INPUTS[name].stream(spark, path)
    if job.dataset and arguments.format == "csv":
        return read_folder_as_uploads(spark, path, job.dataset)
    target_cols = [arguments.target] if "target" in arguments else []
    df = INPUTS[name].read(
        spark, path, arguments.format, dict(arguments.rename), target_cols
    )
    return (
        to_single_feeder_readings(df)
        if name == "readings" and arguments.single_series
        else df
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablelearn", description="Supervised learning on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        add_arg = _add_subcommand(subparsers, job_name, job.summary, _run_job)
        for name in job.inputs:
            add_arg(
                f"--{name}",
                required=True,
                metavar="PATH",
                help=f"the {INPUTS[name].name} table",
            )
        for name in job.options:
            add_arg(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **CLI_OPTIONS[name],
            )
        if not job.streams:
            add_arg("--format", default="parquet", choices=("parquet", "csv"))
            add_arg(
                "--rename", default=[], nargs="+", type=_renaming, metavar="OLD=NEW"
            )
        if not job.streams and "readings" in job.inputs:
            add_arg(
                "--single-series",
                action="store_true",
                help="the input is time and power_load",
            )
    add_arg = _add_subcommand(
        subparsers, "query", "store the result of any query", _run_query
    )
    add_arg("name", help="such as plans.wine.preparation.wine_describe")
    add_arg("--tables", required=True, metavar="FOLDER")
    return parser


def _add_subcommand(
    subparsers: argparse.Action, name: str, summary: str, handler: Callable[..., None]
) -> Callable[..., argparse.Action]:
    """Add a subcommand with the common arguments and return its ``add_argument`` method."""
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(run=handler)
    parser.add_argument("--output", required=True, metavar="FOLDER")
    parser.add_argument("--master", help="where to run, if not as spark-submit says")
    return parser.add_argument


def _renaming(text: str) -> tuple[str, str]:
    old_name, new_name = text.split("=")
    return old_name, new_name
