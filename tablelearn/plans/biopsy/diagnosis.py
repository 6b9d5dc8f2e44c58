"""Logistic regression model that classifies tumours as benign or malignant."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from tablelearn.learners.examples import Examples, build_examples
from tablelearn.learners.logistic import LogisticRegression
from tablelearn.learners.models import Model
from tablelearn.learners.persistence import save_model
from tablelearn.learners.scaled import ScaledModel, standardise
from tablelearn.learners.tuning import BINARY_AUC
from tablelearn.metrics.classification import binary_metrics, classification_report
from tablelearn.operators.cleaning import number_duplicates
from tablelearn.operators.frames import create_local_df
from tablelearn.operators.profiling import profile_table
from tablelearn.plans.biopsy.preparation import (
    COLUMNS,
    KEY,
    LABEL,
    TEST_SIZE,
    filter_complete_biopsies,
)
from tablelearn.plans.holdout import Recipe, holdout_job
from tablelearn.plans.queries import model_query
from tablelearn.session import checkpoint, new_temp_path
from tablelearn.sources.tables import BIOPSIES, BIOPSY_SCORE_COLUMNS

BENIGN, MALIGNANT = 2, 4

# Ten values of C, evenly spaced on a log scale from 0.0001 to 10000.
C_VALUES = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))
RECIPE = Recipe(LogisticRegression(), {"c": C_VALUES}, BINARY_AUC, TEST_SIZE)

SCORE_SCHEMA = ", ".join(f"{name} double" for name in BIOPSY_SCORE_COLUMNS)


def get_labelled_examples(biopsies: DataFrame) -> Examples:
    """Return the complete biopsies labelled benign or malignant, keeping duplicates."""
    labelled_df = filter_complete_biopsies(biopsies).filter(
        col(LABEL).isin(BENIGN, MALIGNANT)
    )
    return build_examples(labelled_df, COLUMNS, LABEL, BIOPSY_SCORE_COLUMNS)


def fit_diagnosis_model(biopsies: DataFrame) -> ScaledModel:
    """Fit the scaler and a logistic regression with C = 1 on all labelled biopsies."""
    scaler, scaled_examples = standardise(get_labelled_examples(biopsies))
    return ScaledModel.of(scaler, LogisticRegression().fit(scaled_examples))


def predict_diagnosis(model: Model, df: DataFrame) -> DataFrame:
    """Add ``p_malignant`` and the ``predicted`` diagnosis."""
    return model.transform(df).withColumn("p_malignant", get("proba", 1))


def diagnose_biopsies(biopsies: DataFrame, output: str) -> DataFrame:
    """Drop incomplete rows, split 80/20, standardise, tune C, refit, score and report."""
    examples = get_labelled_examples(biopsies)
    profiles = {
        "input": profile_table(biopsies),
        "cleaned": profile_table(examples.rows),
    }
    predictions_df = holdout_job(_add_example_key(examples), RECIPE, output, profiles)
    return predictions_df.withColumn("p_malignant", get("proba", 1)).withColumnRenamed(
        "c", "best_c"
    )


def build_holdout_report(predictions_df: DataFrame) -> DataFrame:
    """Return the test set's ``classification_report`` with confusion matrix counts on each row.

    ``label_auc``, the ROC-AUC of the predicted labels, is the same on every row.
    """
    test_df = predictions_df.filter(col("split") == "test")
    confusion_df = checkpoint(test_df.groupBy(LABEL, "predicted").count())
    metrics = binary_metrics(
        confusion_df, LABEL, "predicted", positive=MALIGNANT, weight="count"
    ).first()
    item = col("item")

    def get_count_for_item(benign_count: int, malignant_count: int) -> Column:
        class_count = when(item == str(BENIGN), benign_count).when(
            item == str(MALIGNANT), malignant_count
        )
        return class_count.otherwise(benign_count + malignant_count)

    return classification_report(
        confusion_df, LABEL, "predicted", weight="count"
    ).withColumns(
        {
            f"predicted_{BENIGN}": get_count_for_item(metrics.tn, metrics.fn),
            f"predicted_{MALIGNANT}": get_count_for_item(metrics.fp, metrics.tp),
            "label_auc": lit(metrics.label_auc).cast("double"),
        }
    )


def _fallback_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = get_labelled_examples(BIOPSIES.load(spark, data_dir))
    return examples.rows.withColumn("split", lit("test"))


@model_query(
    f"sample_code bigint, {SCORE_SCHEMA}, diagnosis int, split string, p_malignant double, "
    "predicted int, best_c double, cv_auc double",
    unscored=_fallback_test_rows,
)
def biopsy_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled biopsy with its train/test split and the tuned model's prediction."""
    return diagnose_biopsies(
        BIOPSIES.load(spark, data_dir), new_temp_path(spark, "diagnose-biopsies")
    )


@model_query(
    "item string, support bigint, predicted_2 bigint, predicted_4 bigint, precision double, "
    "recall double, f1 double, label_auc double"
)
def biopsy_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's confusion matrix and per-class and overall metrics as one table."""
    output = new_temp_path(spark, "diagnose-biopsies")
    return build_holdout_report(
        diagnose_biopsies(BIOPSIES.load(spark, data_dir), output)
    )


@model_query("term string, coefficient double")
def biopsy_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's coefficient for each standardised feature, and its intercept."""
    model = fit_diagnosis_model(BIOPSIES.load(spark, data_dir)).model
    terms = [*zip(model.features, model.weights), ("intercept", model.intercept)]
    return create_local_df(spark, terms, "term string, coefficient double")


@model_query(f"sample_code bigint, {SCORE_SCHEMA}, p_malignant double, predicted int")
def biopsy_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the malignancy probability and diagnosis for every complete, unlabelled biopsy."""
    biopsies = BIOPSIES.load(spark, data_dir)
    unlabelled_df = filter_complete_biopsies(biopsies).filter(col(LABEL).isNull())
    return predict_diagnosis(fit_diagnosis_model(biopsies), unlabelled_df)


def biopsy_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC-AUC for each C. The best model is refit on all rows and saved."""
    scaler, scaled_examples = standardise(
        get_labelled_examples(BIOPSIES.load(spark, data_dir))
    )
    search = RECIPE.search(scaled_examples)
    if scaled_examples.outputs == 2:
        model = ScaledModel.of(scaler, search.refit_best(scaled_examples))
        save_model(spark, model, new_temp_path(spark, "diagnosis-model"))
    return search.table(spark).withColumnRenamed("config_id", "c_index")


def _add_example_key(examples: Examples) -> Examples:
    """Give each example a unique key, and keep both classes even if only one is present."""
    labels = replace(examples.labels, classes=(BENIGN, MALIGNANT))
    return replace(
        examples,
        rows=checkpoint(number_duplicates(examples.rows)),
        key=KEY,
        labels=labels,
    )
