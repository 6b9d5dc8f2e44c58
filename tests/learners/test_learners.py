"""Test each learner against a reference implementation, with single and multiple blocks."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, classification
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from tablelearn.errors import MissingColumns, ModelNotFound, NothingToLearn
from tablelearn.learners import blocks
from tablelearn.learners.boosting import (
    AdaptiveBoosting,
    GradientBoosting,
    NewtonBoosting,
    NewtonRegressor,
    passes,
)
from tablelearn.learners.cart import DecisionTree, RandomForest, levels
from tablelearn.learners.logistic import LogisticRegression
from tablelearn.learners.mllib import Stage
from tablelearn.learners.persistence import load_model, save_model
from tablelearn.learners.scaled import ScaledModel, standardise
from tablelearn.learners.tuning import BINARY_AUC, RMSE, WEIGHTED_AUC, grid_search
from tablelearn.operators.encoding import StandardScaler
from tablelearn.operators.splits import Folds
from tests.support import plain
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.limits import limits

BLOCK_CONFIGS = {"one block": {}, "many blocks": {"block_rows": 60}}
LEARNERS = [
    (AdaptiveBoosting(3), "grade"),
    (GradientBoosting(2), "grade"),
    (NewtonRegressor(2), "amount"),
    (LogisticRegression(), "flag"),
    (RandomForest(n_estimators=3, ccp_alpha=0.01), "grade"),
]


def outputs(model, df) -> np.ndarray:
    return np.stack(
        to_pandas(model.with_outputs(df, "outputs")).sort_values("id").outputs
    )


@pytest.fixture(params=BLOCK_CONFIGS)
def layout(request, spark):
    with limits(spark, **BLOCK_CONFIGS[request.param]):
        yield


def test_boosted_regression(examples, rows, values, layout):
    model = NewtonRegressor(4, 0.3, max_depth=3).fit(examples("amount"))
    expected = plain.newton_regression(values, rows.amount.to_numpy(), 4, 0.3, 3)
    np.testing.assert_allclose(
        outputs(model, examples("amount").rows)[:, 0], expected, atol=1e-10
    )


@pytest.mark.parametrize("kind", [GradientBoosting, NewtonBoosting])
def test_softmax_boosting(examples, rows, values, layout, kind):
    model = kind(3, 0.3, max_depth=2).fit(examples("grade"))
    is_newton = kind is NewtonBoosting
    expected = plain.softmax_boosting(
        values, rows.grade.to_numpy(), 3, 0.3, 2, is_newton
    )
    np.testing.assert_allclose(
        outputs(model, examples("grade").rows), expected, atol=1e-10
    )


@pytest.mark.parametrize(
    "lowered", [*BLOCK_CONFIGS.values(), {"broadcast_rows": 20}], ids=str
)
def test_adaptive_boosting(spark, examples, rows, values, lowered):
    with limits(spark, **lowered):
        model = AdaptiveBoosting(3, 0.5).fit(examples("grade"))
    np.testing.assert_allclose(
        model.steps[1:], plain.fit_samme(values, rows.grade.to_numpy(), 3, 0.5)
    )


@pytest.mark.parametrize(
    ("feature", "stumps"), [("flag", [(0, 0.5, 0, 1, 0.0, 1.0)]), ("constant", [])]
)
def test_adaptive_boosting_stops_on_perfect_fit_or_no_valid_split(
    examples, feature, stumps
):
    model = AdaptiveBoosting().fit(replace(examples("flag"), features=(feature,)))
    assert list(model.steps[1:]) == stumps


def test_subsampled_model_is_bitwise_identical_across_block_sizes(spark, examples):
    booster = NewtonRegressor(3, max_depth=7, subsample=0.5)
    data = examples("amount")
    baseline = booster.fit(data)
    assert 160 < baseline.steps[1].cover.sum() < 240
    with limits(spark, block_rows=60):
        assert (
            booster.fit(data).nodes(spark).collect() == baseline.nodes(spark).collect()
        )


def test_boosting_recovers_from_cache_eviction(spark, examples, monkeypatch):
    booster = NewtonRegressor(5, max_depth=2)
    data = examples("amount")
    expected = booster.fit(data).nodes(spark)

    def evict_cache_and_add_parts(partials_rdd, *args):
        spark.sparkContext._jsc.sc().env().blockManager().removeRdd(
            partials_rdd.prev.id()
        )
        return blocks.add_parts(partials_rdd, *args)

    monkeypatch.setattr(passes, "CHECKPOINT_ROUNDS", 2)
    monkeypatch.setattr(passes, "add_parts", evict_cache_and_add_parts)
    with limits(spark, block_rows=200):
        assert_same_rows(booster.fit(data).nodes(spark), expected)


def test_partial_sums_above_fan_in_are_aggregated_with_shuffle(spark):
    packed = blocks.pack_blocks(
        spark.range(100).toDF("draw"), 1, lambda table: table.to_pylist()
    )
    rdd = blocks.unpack_blocks(packed).flatMap(list).repartition(blocks.FAN_IN + 3)
    sums = blocks.sum_over_blocks(
        rdd, lambda row: {row["draw"] % 2: np.array(row["draw"])}, 8
    )
    assert sums == {0: 2450, 1: 2500}


@pytest.mark.parametrize(
    "learner",
    [DecisionTree("entropy", 7, 10, 3), RandomForest(max_depth=2, n_estimators=4)],
)
def test_trees_are_identical_across_block_sizes(spark, examples, monkeypatch, learner):
    expected = learner.fit(examples("grade")).nodes(spark).drop("weights")
    monkeypatch.setattr(levels, "TALLIES_AT_ONCE", 50)
    with limits(spark, block_rows=20):
        assert_same_rows(
            learner.fit(examples("grade")).nodes(spark).drop("weights"), expected
        )


def test_bootstrap_counts_match_poisson_moments():
    counts = np.array([[0.0, 1.0], [5.0, 64.0], [65.0, 1e6]])
    rules = RandomForest().rules
    samples = rules.resample(np.arange(20_000), np.arange(3), counts)
    np.testing.assert_allclose(samples.mean(axis=0), counts, rtol=0.02)
    np.testing.assert_allclose(samples.var(axis=0), counts, rtol=0.05)
    skewness = ((samples[:, 2, 0] - 65) ** 3).mean() / 65**1.5
    assert skewness == pytest.approx(65**-0.5, abs=0.05)


def test_nodes_sample_non_constant_features_uniformly():
    varies = np.tile([True, True, False, True, True], (20_000, 1))
    allowed = RandomForest().rules.allowed_features(
        np.arange(20_000), np.ones(20_000, int), varies
    )
    assert set(allowed.sum(axis=1)) == {2}
    np.testing.assert_allclose(allowed.mean(axis=0), [0.5, 0.5, 0, 0.5, 0.5], atol=0.02)


def test_forest_matches_reference_trees_on_same_bootstrap_samples(
    examples, values, layout
):
    data = examples("flag")
    forest = RandomForest(max_depth=4, n_estimators=3)
    counts = [count_if(col("flag") == label) for label in (0, 1)]
    groups = (
        data.rows.groupBy(data.vector).agg(F.min(data.draw), array(counts)).collect()
    )
    vectors, draws, counts = map(np.array, zip(*groups))

    def fit_reference_tree(tree_id: int) -> plain.Node:
        def select_features(node_id: int, varies: np.ndarray) -> np.ndarray:
            return forest.rules.allowed_features(
                *np.array([[tree_id], [node_id]]), varies[None]
            )[0]

        (weights,) = forest.rules.resample(np.array([tree_id]), draws, counts).astype(
            int
        )
        indices, labels = np.divmod(
            np.repeat(np.arange(weights.size), weights.ravel()), 2
        )
        return plain.tree(vectors[indices], labels, "gini", 4, 2, 1, select_features)

    probs = [
        [tree.share(row) for row in values]
        for tree in map(fit_reference_tree, range(3))
    ]
    np.testing.assert_allclose(
        outputs(forest.fit(data), data.rows)[:, 1], np.mean(probs, axis=0)
    )


def test_logistic_regression_matches_mllib_in_same_pipeline(examples, rows):
    data = examples("flag")
    stages = [
        Stage(lambda df: StandardScaler.fit(df, data.features)),
        Stage(lambda df: LogisticRegression(c=0.5).fit(data.with_rows(df))),
        VectorAssembler(inputCols=list(data.features), outputCol="features"),
        classification.LogisticRegression(
            labelCol="flag", regParam=2 / len(rows), standardization=False, tol=1e-12
        ),
    ]
    scored = Pipeline(stages=stages).fit(data.rows).transform(data.rows).collect()
    np.testing.assert_allclose(
        *zip(*[(row.proba, row.probability) for row in scored]), atol=1e-6
    )


def test_logistic_regression_converges_on_separable_data(examples):
    model = LogisticRegression(1e4).fit(
        replace(examples("flag"), features=("amount", "constant"))
    )
    assert model.transform(examples("flag").rows).where("predicted != flag").isEmpty()


SMALL_PARAM_GRID = {"n_estimators": (1, 2)}


@pytest.mark.parametrize(
    ("learner", "label", "grid", "lowered"),
    [
        (NewtonRegressor(), "amount", SMALL_PARAM_GRID | {"subsample": (0.8, 1.0)}, {}),
        (
            NewtonBoosting(),
            "grade",
            SMALL_PARAM_GRID | {"max_depth": (1, 3)},
            {"block_rows": 60},
        ),
        (
            GradientBoosting(),
            "grade",
            SMALL_PARAM_GRID | {"max_bins": (4, 99)},
            {"score_bytes": 1},
        ),
        (
            AdaptiveBoosting(),
            "grade",
            SMALL_PARAM_GRID,
            {"block_rows": 60, "group_rows": 20},
        ),
        (AdaptiveBoosting(), "grade", SMALL_PARAM_GRID, {"broadcast_rows": 20}),
        (DecisionTree(), "flag", {"max_depth": (1, 2)}, {"block_rows": 60}),
        (RandomForest(), "flag", {"max_depth": (2, 6), "n_estimators": (3, 30)}, {}),
        (
            RandomForest(),
            "flag",
            {"ccp_alpha": (0.0, 0.02), "min_samples_split": (2, 60)},
            {},
        ),
    ],
)
def test_grid_search_scores_match_independent_fits(
    spark, examples, rows, learner, label, grid, lowered
):
    """The independent fits exclude the validation rows, so this also checks for data leakage."""
    data = examples(label)
    holdout = rows[rows.fold == 0]
    scoring, metric_fn = {
        "amount": (RMSE, lambda preds: plain.rmse(holdout.amount, preds[:, 0])),
        "flag": (BINARY_AUC, lambda preds: plain.auc(holdout.flag, preds[:, 1])),
        "grade": (
            WEIGHTED_AUC,
            lambda preds: plain.weighted_auc(holdout.grade.to_numpy(), preds),
        ),
    }[label]
    with limits(spark, **lowered):
        search = grid_search(learner, data, grid, scoring, Folds((0,)))
    train_data = data.with_rows(data.rows.where("fold != 0"))
    models = [replace(learner, **params).fit(train_data) for params in search.settings]
    expected = [
        metric_fn(outputs(model, data.rows.where("fold = 0"))) for model in models
    ]
    assert search.scores == pytest.approx(expected)


@pytest.mark.parametrize(("learner", "label"), LEARNERS)
def test_save_load_round_trip_preserves_predictions(
    spark, examples, tmp_path, learner, label
):
    data = examples(label)
    scaler, scaled_data = standardise(data)
    model = ScaledModel.of(scaler, learner.fit(scaled_data))
    save_model(spark, scaler, str(tmp_path))
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    reordered_df = data.rows.select(data.rows.columns[::-1])
    np.testing.assert_array_equal(
        outputs(loaded, reordered_df), outputs(model, data.rows)
    )

    missing_values_df = data.rows.withColumn(
        "b", when(col("id") > 5, lit(float("nan")))
    )
    assert loaded.transform(missing_values_df).where("predicted IS NOT NULL").isEmpty()
    with pytest.raises(MissingColumns, match="lacks b"):
        loaded.transform(data.rows.drop("b"))


def test_load_model_raises_when_directory_has_no_model(spark, tmp_path):
    with pytest.raises(ModelNotFound, match=str(tmp_path)):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize(("learner", "label"), LEARNERS)
def test_fit_raises_on_empty_input(examples, learner, label):
    data = examples(label)
    with pytest.raises(NothingToLearn):
        learner.fit(data.with_rows(data.rows.limit(0)))


def test_forest_driver_results_do_not_grow_with_shuffle_partitions(
    spark, examples, monkeypatch
):
    def count_result_partitions(num_partitions: int) -> int:
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        try:
            with limits(spark, block_rows=20):
                RandomForest(max_depth=1, n_estimators=20).fit(examples("grade"))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
        return len({segment.partition for segment, _ in results[-1]})

    results = []
    run = levels._over_stretches
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        levels, "_over_stretches", lambda *a: results.append(run(*a)) or results[-1]
    )
    assert count_result_partitions(4 * cores) == count_result_partitions(cores)
