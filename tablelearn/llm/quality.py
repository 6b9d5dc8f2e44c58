"""Rule-based quality filtering as a short-circuit cascade, in built-in functions only."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tablelearn.functions.columns import evaluate_once
from tablelearn.llm.frames import (
    WHITESPACE_PATTERN,
    WORD,
    bounded_sample,
    nest_columns,
    let,
    unnest_columns,
    sanitize_text,
    word_count,
)
from tablelearn.session import cached

logger = logging.getLogger(__name__)


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return length(regexp_replace(text, WHITESPACE_PATTERN, ""))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    worded = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(worded, lambda lines: size(lines) - size(array_distinct(lines)))


def repeated_words(text: Column, width: int = 3) -> Column:
    """Words inside a window of ``width`` words that occurs more than once, its first time included.

    Sorting the windows puts equal ones side by side, so a long text costs n log n.
    """

    def sorted_windows(words: Column) -> Column:
        def window(start: Column) -> Column:
            phrase = concat_ws(" ", *(words[start + place] for place in range(width)))
            return struct(F.hash(phrase), phrase.alias("phrase"), start.alias("start"))

        return sort_array(transform(sequence(lit(0), size(words) - width), window))

    def covered(windows: Column) -> Column:
        def repeats(window: Column, place: Column) -> Column:
            before, after = (get(windows, place + step).phrase for step in (-1, 1))
            return (window.phrase == before) | (window.phrase == after)

        spans = transform(
            F.filter(windows, repeats), lambda w: sequence(w.start, w.start + width - 1)
        )
        return size(array_distinct(flatten(spans)))

    def count(words: Column) -> Column:
        return when(size(words) > width, let(sorted_windows(words), covered)).otherwise(
            0
        )

    return let(regexp_extract_all(text, lit(WORD), 0), count)


def _make_regex_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": _make_regex_counter("[#*$%&|<>]"),
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
    "n_lines": lambda text: size(split(text, "\n")),
    "n_capitals": _make_regex_counter(r"\p{Lu}"),
    "n_non_letters": _make_regex_counter(r"[^\p{L}\p{M}\s]"),
}


@dataclass(frozen=True)
class QualityRule:
    """A reason to reject a text. ``rejects`` reads ``text`` and any of the ``MEASURES`` by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = QualityRule("repetitive", lambda m: 2 * m["n_repeat_words"] > m["n_words"])
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 12 * m["n_words"]),
    QualityRule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    QualityRule("duplicate_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    QualityRule("few_letters", lambda m: 5 * m["n_non_letters"] > 2 * m["word_chars"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """What a sample says about the rules, by their names.

    ``outcomes`` counts the sampled rows by the set of rules that reject them.
    """

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Repeatedly take the rule that rejects most of the remaining rows per second.

        A rule gets no credit for rows that earlier ones catch. On a tie the cheaper rule is first.
        """
        order: list[str] = []

        def merit(name: str) -> tuple[float, float]:
            remaining = (
                (by, n) for by, n in self.outcomes.items() if by.isdisjoint(order)
            )
            rejected = sum(n for by, n in remaining if name in by)
            return rejected / self.seconds[name], -self.seconds[name]

        while len(order) < len(self.seconds):
            order.append(
                max((name for name in self.seconds if name not in order), key=merit)
            )
        return order


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = ("n_words",),
    sample_rows: int = 500,
) -> DataFrame:
    """Add the measures named in ``report``, ``rejected_by`` and ``kept`` to every row.

    The rules are timed on at most ``sample_rows`` rows and ordered by rejections per cost. A row
    meets them in that order until one rejects it, and pays only for the measures that it needs on
    the way; reported measures are computed once for all rows. ``kept`` never depends on the order.
    ``rejected_by`` names the first rule that applies, or is null.

    A null text has no words and is too short. A rule that gives null does not reject.
    """
    by_name = {rule.name: rule for rule in rules}
    order = profile_rules(docs, rules, report, sample_rows).best_order()
    logger.info("Quality rules run in the order %s", ", ".join(order))
    rows, measures = _add_measures(docs, report)
    verdicts = [when(by_name[name].rejects(measures), name) for name in order]
    rejected_by = coalesce(*verdicts, lit(None).cast("string"))
    judged = (
        rows.withColumns({name: measures[name] for name in report})
        .withColumn("rejected_by", rejected_by)
        .withColumn("kept", col("rejected_by").isNull())
    )
    return unnest_columns(judged, *report, "rejected_by", "kept")


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_rows: int,
) -> RuleProfile:
    """Time each rule on a cached sample, less the time of a pass that does nothing."""
    sample = bounded_sample(docs.select("text"), sample_rows, "text")
    rows, measures = _add_measures(sample, report)
    with cached(rows.drop("row")) as sample:

        def seconds(condition: Column) -> float:
            started = time.perf_counter()
            sample.agg(count_if(condition)).collect()
            return time.perf_counter() - started

        rejects = {rule.name: rule.rejects(measures) for rule in rules}
        names = array_compact(
            array(*(when(test, name) for name, test in rejects.items()))
        )
        outcomes = {
            frozenset(by): n for by, n in sample.groupBy(names).count().collect()
        }
        times = {name: seconds(test) for name, test in rejects.items()}
        idle = min([seconds(col("text") == ""), *times.values()])
    return RuleProfile(
        {name: spent - idle + 1e-3 for name, spent in times.items()}, outcomes
    )


def _add_measures(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """The boxed rows with their reported measures, and the column for each measure."""
    measures = {
        name: measure(col("text")).cast("long") for name, measure in MEASURES.items()
    }
    reported = struct(*(measures[name].alias(name) for name in report))
    rows = nest_columns(docs, text=sanitize_text()).withColumn(
        "reported", evaluate_once(reported)
    )
    stored = {name: col("reported")[name] for name in report}
    return rows, measures | stored | {"text": col("text")}
