"""Test water-filling allocation of source targets and the seeded resampling that meets them."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tablelearn.llm.mixing import (
    cycled_weights,
    mix_sources,
    named_weights,
    plan_mix,
    allocate_targets,
)
from tablelearn.llm.queries import DOCUMENTS, source_mix
from tablelearn.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import get_executed_plan

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name for name, weight in weights.items() if level * weight > 2 * sizes[name]
        ]
        if not over_cap:
            return targets | {name: level * weight for name, weight in weights.items()}
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(plan_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        assert row.size == len(split_words(row.text)) and 0 <= row.repeats <= 2
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.repeats
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in sizes
    )


@pytest.mark.parametrize(
    "total_epochs, expected",
    [(0.02, [12.1, 9.68, 2.42, 0]), (1, [20, 200, 990, 0]), (3, [20, 200, 2_000, 0])],
)
def test_excess_is_redistributed_until_no_source_exceeds_cap(
    spark, total_epochs, expected
):
    sizes = [("a", 10), ("b", 100), ("c", 1_000), ("unnamed", 100)]
    sources_df = create_local_df(spark, sizes, "source string, source_size long")
    targets_df = allocate_targets(
        named_weights({"a": 5, "b": 4, "c": 1})(sources_df), total_epochs, 2
    )
    assert [
        row.target for row in targets_df.orderBy("source").collect()
    ] == pytest.approx(expected)


def test_edge_cases_and_skewed_source_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "hot", "Z", "a", "é", "😀", "￮", None, ""]
    rows = [(n, sources[n % 10], generate_text(n, 1 + n % 40)) for n in range(3_000)]
    rows += [(5_000 + n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, "a", "no id"),
        (6_000, "blank", None),
        (6_001, "b", generate_text(1, 9_000)),
    ]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    plan_rows = plan_mix(docs_df, cycled_weights((5, 2, 1))).collect()
    assert len(plan_rows) == len(rows)
    assert_meets_targets(plan_rows)

    mixed_df = mix_sources(docs_df.repartition(5), cycled_weights((5, 2, 1)))
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.repeats)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_different_seeds_sample_different_rows(spark):
    docs_df = spark.range(200).select(
        col("id").alias("doc_id"), lit("s").alias("source")
    )
    plans = (
        plan_mix(docs_df, named_weights({"s": 1}), 0.5, size=lit(1), seed=n)
        for n in (1, 2)
    )
    first_ids, second_ids = (
        {row.doc_id for row in plan.collect() if row.repeats} for plan in plans
    )
    assert len(first_ids) == len(second_ids) == 100 and first_ids != second_ids


def test_empty_input_returns_empty_output(spark):
    assert mix_sources(
        create_local_df(spark, [], SCHEMA), cycled_weights([1])
    ).isEmpty()


def test_full_table_meets_targets_without_python_udfs(spark, usual_tables):
    mix_df = source_mix(spark, usual_tables)
    assert "Python" not in get_executed_plan(
        mix_df
    ) and "Arrow" not in get_executed_plan(mix_df)
    plan_rows = mix_df.join(DOCUMENTS.load(spark, usual_tables), "doc_id").collect()
    assert all(row.taken == row.size * row.repeats for row in plan_rows)
    assert_meets_targets(plan_rows)
