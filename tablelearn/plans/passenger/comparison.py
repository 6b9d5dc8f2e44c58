"""Compare the tuned decision tree and random forest on the same holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablelearn.metrics.classification import BINARY_COUNTS, binary_metrics
from tablelearn.metrics.ranking import roc_auc
from tablelearn.operators.frames import create_local_df
from tablelearn.plans.holdout import hold_out
from tablelearn.plans.passenger.preparation import LABEL
from tablelearn.plans.passenger.survival import (
    RECIPES,
    get_labelled_passengers,
    build_training_input,
    with_predictions,
)
from tablelearn.plans.queries import model_query
from tablelearn.session import checkpoint, run_concurrently, new_temp_path
from tablelearn.sources.sinks import write_report
from tablelearn.sources.tables import PASSENGERS

METRIC_COLUMNS = (*BINARY_COUNTS, "accuracy", "precision", "recall", "f1")
COMPARISON_SCHEMA = (
    "learner string, n_train bigint, n_test bigint, cv_auc double, tp bigint, fp bigint, "
    "fn bigint, tn bigint, accuracy double, precision double, recall double, f1 double, "
    "roc_auc double"
)


def compare_survival_models(passengers: DataFrame, output: str) -> DataFrame:
    """Tune and refit both learners on the same split, then evaluate them on its test set.

    Each learner's best hyperparameters are written to ``report.json``.
    """
    spark = passengers.sparkSession
    train, test = hold_out(
        get_labelled_passengers(build_training_input(passengers)),
        RECIPES["tree"].test_size,
    )
    split_sizes = (train.rows.count(), test.rows.count())
    best_params = dict.fromkeys(RECIPES)

    def evaluate(name: str) -> tuple:
        search, model = RECIPES[name].tune(train)
        best_params[name] = search.summary()
        scored_df = with_predictions(model.transform(test.rows)).select(
            LABEL, "p_survived", "predicted"
        )
        scored_df = checkpoint(scored_df)
        metrics = (
            binary_metrics(scored_df, LABEL, "predicted")
            .select(*METRIC_COLUMNS)
            .first()
        )
        auc_row = roc_auc(scored_df, col(LABEL) == 1, "p_survived").first()
        return name, *split_sizes, search.best_score, *metrics, auc_row.roc_auc

    comparison_df = create_local_df(
        spark,
        run_concurrently(spark, evaluate, RECIPES, len(RECIPES)),
        COMPARISON_SCHEMA,
    )
    write_report(spark, {"best_settings": best_params, "test": comparison_df}, output)
    return comparison_df


@model_query(COMPARISON_SCHEMA)
def passenger_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per learner, with confusion counts and five metrics on the same test set."""
    passengers = PASSENGERS.load(spark, data_dir)
    return compare_survival_models(passengers, new_temp_path(spark, "compare-survival"))
