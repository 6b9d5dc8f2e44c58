"""Decision tree and random forest classifiers for passenger survival."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, get, lit, posexplode

from tablelearn.learners.cart import DecisionTree, RandomForest
from tablelearn.learners.examples import Examples
from tablelearn.learners.persistence import save_model
from tablelearn.learners.prepared import PreparedModel
from tablelearn.learners.tuning import BINARY_AUC, Search
from tablelearn.metrics.ranking import roc_auc
from tablelearn.operators.encoding import LabelEncoder
from tablelearn.operators.frames import union_all
from tablelearn.operators.groups import Groups
from tablelearn.operators.profiling import profile_table
from tablelearn.plans.holdout import Recipe, holdout_job
from tablelearn.plans.passenger.preparation import (
    KEY,
    LABEL,
    ModelInput,
    has_label,
    build_model_input,
    filter_valid_pclass,
)
from tablelearn.plans.queries import model_query
from tablelearn.session import new_temp_path
from tablelearn.sources.sinks import write_report
from tablelearn.sources.tables import PASSENGERS

TREE_GRID = {
    "ccp_alpha": (0.0, 0.001, 0.005, 0.01, 0.05),
    "criterion": ("gini", "entropy"),
    "max_depth": (3, 4, 5, 7),
    "min_samples_leaf": (1, 2, 3),
    "min_samples_split": (2, 5, 10),
}
FOREST_GRID = {
    **TREE_GRID,
    "ccp_alpha": (0.0, 0.001, 0.005, 0.01),
    "n_estimators": (20, 30, 50, 100, 150, 200),
}

# Many parameter combinations produce identical trees, so floating-point error must not break ties.
SCORING = replace(BINARY_AUC, decimals=9)

RECIPES = {
    "tree": Recipe(DecisionTree(), TREE_GRID, SCORING, test_size=0.3),
    "forest": Recipe(RandomForest(), FOREST_GRID, SCORING, test_size=0.3),
}

# Baseline models, fitted without hyperparameter tuning.
BASELINE_TREE = DecisionTree(max_depth=5, min_samples_split=5, min_samples_leaf=2)
BASELINE_FOREST = RandomForest(max_depth=5, n_estimators=100)

PREDICTION_SCHEMA = (
    "passenger_id bigint, survived int, split string, p_survived double, predicted int"
)
TREE_PARAMS_SCHEMA = "ccp_alpha double, criterion string, max_depth int, min_samples_leaf int, min_samples_split int"


def build_training_input(passengers: DataFrame) -> ModelInput:
    """Call ``build_model_input`` and exclude age from the features if every age is missing."""
    model_input = build_model_input(passengers)
    imputer, _ = model_input.preparation
    empty_columns = [
        column for column, median in imputer.medians.items() if median is None
    ]
    features = {
        column: name
        for column, name in model_input.features.items()
        if column not in empty_columns
    }
    return model_input._replace(features=features)


def get_labelled_passengers(model_input: ModelInput) -> Examples:
    """Return the passengers with a valid label as training examples."""
    labelled_df = model_input.rows.filter(has_label()).withColumn(
        LABEL, col(LABEL).try_cast("int")
    )
    return Examples(
        labelled_df,
        (KEY,),
        tuple(model_input.features),
        LABEL,
        LabelEncoder((0, 1), "int"),
    )


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add ``p_survived`` and ``predicted``, which is 1 when the probability exceeds 0.5."""
    p_survived = get("proba", 1)
    prediction_columns = {
        "p_survived": p_survived,
        "predicted": (p_survived > 0.5).cast("int"),
    }
    return scored_df.withColumns(prediction_columns)


def predict_survival(passengers: DataFrame, output: str, recipe: Recipe) -> DataFrame:
    """Impute, encode, split 70/30, standardise, tune, refit, score and report."""
    model_input = build_training_input(passengers)
    report_sections = {"input": profile_table(passengers)}
    examples = get_labelled_passengers(model_input)
    preprocessors = model_input.preparation
    return with_predictions(
        holdout_job(
            examples, recipe, output, report_sections, preparation=preprocessors
        )
    )


def train_survival_tree(passengers: DataFrame, output: str) -> Search:
    """Cross-validate the tree grid on all labelled passengers, and save the best tree to ``model``.

    The fitted imputer and encoder are saved with it. Scores are written incrementally to
    ``scores``, so an interrupted search can resume.
    """
    spark = passengers.sparkSession
    model_input = build_training_input(passengers)
    search = RECIPES["tree"].search(
        get_labelled_passengers(model_input), store=f"{output}/scores"
    )
    if search.n_rows:
        model = PreparedModel(
            model_input.preparation,
            search.refit_best(get_labelled_passengers(model_input)),
        )
        save_model(spark, model, f"{output}/model")
    write_report(
        spark, {"n_train": search.n_rows, "best_settings": search.summary()}, output
    )
    return search


@model_query(f"{PREDICTION_SCHEMA}, {TREE_PARAMS_SCHEMA}, cv_auc double")
def passenger_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled passenger's train/test assignment and the tuned tree's prediction."""
    output = new_temp_path(spark, "survival-tree")
    return predict_survival(PASSENGERS.load(spark, data_dir), output, RECIPES["tree"])


@model_query(
    f"{PREDICTION_SCHEMA}, {TREE_PARAMS_SCHEMA}, n_estimators int, cv_auc double"
)
def passenger_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled passenger's train/test assignment and the tuned forest's prediction."""
    output = new_temp_path(spark, "survival-forest")
    return predict_survival(PASSENGERS.load(spark, data_dir), output, RECIPES["forest"])


def passenger_tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC-AUC of all 360 tree hyperparameter combinations."""
    passengers = PASSENGERS.load(spark, data_dir)
    return train_survival_tree(passengers, new_temp_path(spark, "tree-search")).table(
        spark
    )


@model_query(
    "node_id int, depth int, feature string, threshold double, n bigint, n_survived bigint, "
    "gini double"
)
def passenger_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline tree and return one row per node."""
    model_input = build_training_input(PASSENGERS.load(spark, data_dir))
    model = BASELINE_TREE.fit(get_labelled_passengers(model_input))
    nodes_df = replace(model, features=tuple(model_input.features.values())).nodes(
        spark
    )
    return nodes_df.withColumns(
        {"n_survived": get("weights", 1), "gini": col("impurity")}
    )


@model_query(
    "ccp_alpha double, n_leaves int, depth int, impurity double, accuracy double, roc_auc double"
)
def passenger_tree_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline tree's size and training metrics per ``ccp_alpha`` from leaf counts."""
    model = BASELINE_TREE.fit(
        get_labelled_passengers(build_training_input(PASSENGERS.load(spark, data_dir)))
    )
    pruned_dfs = [
        model.pruned(alpha).nodes(spark).withColumn("ccp_alpha", lit(alpha))
        for alpha in TREE_GRID["ccp_alpha"]
    ]
    leaves_df = union_all(*pruned_dfs).filter(col("feature").isNull())
    tree_stats_df = leaves_df.groupBy("ccp_alpha").agg(
        count("*").alias("n_leaves"),
        F.max("depth").alias("depth"),
        (F.sum(col("n") * col("impurity")) / F.sum("n")).alias("impurity"),
        (F.sum(array_max("weights")) / F.sum("n")).alias("accuracy"),
    )
    class_counts_df = leaves_df.select("*", posexplode("weights").alias(LABEL, "rows"))
    alpha_groups = Groups.at_most(spark, ["ccp_alpha"], len(model.forest.node_id))
    p_survived = get("weights", 1) / col("n")
    return tree_stats_df.join(
        roc_auc(class_counts_df, col(LABEL) == 1, p_survived, alpha_groups, "rows"),
        "ccp_alpha",
    )


def _load_scorable_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_pclass(PASSENGERS.load(spark, data_dir))


@model_query(
    "passenger_id bigint, survived int, p_survived double, predicted int",
    unscored=_load_scorable_passengers,
)
def passenger_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline forest's survival probability for labelled and unlabelled passengers."""
    model_input = build_training_input(PASSENGERS.load(spark, data_dir))
    return with_predictions(
        BASELINE_FOREST.fit(get_labelled_passengers(model_input)).transform(
            model_input.rows
        )
    )
