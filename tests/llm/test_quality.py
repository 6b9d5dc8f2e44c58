"""Test quality metrics, filter rules and rule ordering. The low-quality texts are synthetic."""

from collections import Counter

from pyspark.sql.functions import avg, col, length, raise_error, when

from tablelearn.llm import sql
from tablelearn.llm.quality import RuleProfile, QualityRule, apply_rules
from tablelearn.llm.queries import LABELS, quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x\na b c",
        "x\n \nx\n \nx\r\n<#>",
    ]
    texts.append(generate_text(1, 50_000))
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    result_df = apply_rules(
        with_conflicting_columns(documents(spark, rows)), report=METRIC_COLUMNS
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert Counter(
        collect_sorted_rows(result_df.select("doc_id", *METRIC_COLUMNS))
    ) == Counter(expected)
    assert collect_sorted_rows(result_df.filter("kept").select("doc_id")) == [
        (len(texts) - 1,)
    ]


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    clean_text = generate_text(3, 200)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(3, 49),
        "repetitive": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "# ", 30),
        "shouting": clean_text.upper(),
        "long_words": clean_text.replace("w", "w" * 14),
        "few_letters": clean_text.replace("w", "1234"),
        "duplicate_lines": clean_text
        + "".join(f"\n{word}" for word in generate_text(4, 40, 9).split()),
    }
    result_df = apply_rules(
        documents(spark, list(enumerate(texts_by_rule.values())))
    ).orderBy("doc_id")
    assert [(row.rejected_by, row.kept) for row in result_df.collect()] == [
        (n, not n) for n in texts_by_rule
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cost_seconds = {
        "dear": 10.0,
        "cheap": 1.0,
        "shadowed": 1.5,
        "rare": 1.0,
        "idle": 0.1,
    }
    outcomes = {("dear",): 50, ("cheap", "shadowed"): 30, ("rare",): 2, (): 900}
    profile = RuleProfile(
        cost_seconds, {frozenset(names): n for names, n in outcomes.items()}
    )
    assert profile.best_order() == ["cheap", "dear", "rare", "idle", "shadowed"]


def test_rule_evaluation_short_circuits_on_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda m: when(m["text"] == "x", raise_error("met")).cast("boolean")
    )
    length_rule = QualityRule("short", lambda m: length(m["text"]) < 5)
    docs_df = documents(spark, [(0, "x"), *((n, str(n * 13)) for n in range(1, 2_000))])
    assert (
        apply_rules(docs_df, [raising_rule, length_rule], sample_rows=20)
        .filter("NOT kept")
        .count()
        == 770
    )


def test_empty_input_returns_empty_output(spark):
    assert apply_rules(documents(spark, [])).isEmpty()


def test_full_table_matches_reference_sql_and_labels(spark, usual_tables):
    result_df = quality_verdicts(spark, usual_tables)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert_matches_sql(result_df, sql.QUALITY_VERDICTS, usual_tables)
    labelled_df = result_df.filter("NOT base_failed").join(
        LABELS.load(spark, usual_tables), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
