"""Tuning, neighbour search and prediction for the k-nearest neighbours flower classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get, lit

from tablelearn.functions.numbers import array_argmax
from tablelearn.learners.examples import Examples, build_examples
from tablelearn.learners.neighbours import NearestNeighbours, knn_join
from tablelearn.learners.scaled import standardise
from tablelearn.learners.tuning import ACCURACY
from tablelearn.operators.frames import head, select_columns
from tablelearn.operators.groups import join_lookup_table
from tablelearn.plans.flower.exploration import KEY, LABEL, expand_measurements
from tablelearn.plans.holdout import Recipe, holdout_job
from tablelearn.plans.queries import model_query
from tablelearn.session import new_temp_path
from tablelearn.sources.tables import FLOWER_SPECIES, FLOWER_SPECIMENS

NUM_NEIGHBOURS = 5
APPROXIMATE_RECALL = 0.92
RECIPE = Recipe(NearestNeighbours(), {"k": range(2, 21)}, ACCURACY, test_size=0.3)


def identify_flowers(
    specimens: DataFrame, species: DataFrame, output: str
) -> DataFrame:
    """Split 70/30, standardise, tune ``k``, classify the test set and write a report."""
    expanded = expand_measurements(specimens)
    examples = build_examples(expanded, [KEY], LABEL)
    species_lookup = select_columns(species, [LABEL, "species_name"])
    class_names = dict(
        species_lookup.filter(col(LABEL).isin(*examples.labels.classes)).collect()
    )
    report_sections = {"first_specimens": head(expanded, [KEY])}
    return holdout_job(
        examples, RECIPE, output, report_sections, class_names
    ).withColumnRenamed("k", "best_k")


@model_query(
    "specimen_id bigint, species_code bigint, split string, predicted bigint, best_k int, "
    "cv_accuracy double"
)
def flower_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled specimen's split, with the tuned model's predictions for test rows."""
    inputs = (
        table.load(spark, data_dir) for table in (FLOWER_SPECIMENS, FLOWER_SPECIES)
    )
    return identify_flowers(*inputs, new_temp_path(spark, "identify-flowers"))


def flower_knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated accuracy for each ``k`` from 2 to 20."""
    labelled, _ = _load_scaled_specimens(spark, data_dir)
    search = RECIPE.search(labelled)
    correct_counts = [
        round(search.row_total(config_id)) for config_id in range(len(search.settings))
    ]
    n_correct = get(lit(correct_counts), col("config_id")).cast("bigint")
    return search.table(spark).select(
        "k", n_correct.alias("n_correct"), "cv_accuracy", "is_best"
    )


def flower_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest labelled neighbours of each unlabelled specimen."""
    labelled, unlabelled = _load_scaled_specimens(spark, data_dir)
    neighbours = knn_join(unlabelled, [KEY], labelled, NUM_NEIGHBOURS)
    return neighbours.withColumnRenamed("neighbour_label", "neighbour_species")


def flower_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per unlabelled specimen, with recall above 90%."""
    labelled, unlabelled = _load_scaled_specimens(spark, data_dir)
    neighbours = knn_join(
        unlabelled, [KEY], labelled, NUM_NEIGHBOURS, APPROXIMATE_RECALL
    )
    return neighbours.drop("neighbour_label")


@model_query("specimen_id bigint, predicted bigint, species_name string, votes int")
def flower_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled specimen by majority vote of its five nearest neighbours."""
    labelled, unlabelled = _load_scaled_specimens(spark, data_dir)
    votes = NearestNeighbours(NUM_NEIGHBOURS).fit(labelled).votes(unlabelled)
    predicted_label = labelled.labels.decode(array_argmax("votes"))
    predictions = votes.withColumns(
        {"predicted": predicted_label, "votes": array_max("votes")}
    )
    species_lookup = FLOWER_SPECIES.load(spark, data_dir).withColumnRenamed(
        LABEL, "predicted"
    )
    return join_lookup_table(predictions, species_lookup, ["predicted"], "left")


def _load_scaled_specimens(
    spark: SparkSession, data_dir: str
) -> tuple[Examples, DataFrame]:
    """Return the labelled and unlabelled specimens, standardised using the labelled set."""
    specimens = expand_measurements(FLOWER_SPECIMENS.load(spark, data_dir))
    scaler, labelled = standardise(build_examples(specimens, [KEY], LABEL))
    return labelled, scaler.transform(specimens.filter(col(LABEL).isNull()))
