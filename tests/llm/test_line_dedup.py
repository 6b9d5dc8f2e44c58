"""Test line deduplication and its minimal perfect hash index."""

import numpy as np
import pytest

from tablelearn.llm import sql
from tablelearn.llm.line_dedup import LineIndex, drop_repeated_lines
from tablelearn.llm.line_dedup.perfect_hash import PerfectHash
from tablelearn.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.support.limits import limits

BOILERPLATE_LINE = "All rights reserved by the owners of this élite site"


def reference_line_dedup(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line_key in {normalise(line) for line in (text or "").split("\n")}:
            doc_ids_by_line.setdefault(line_key, []).append(
                -np.inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line, doc_ids in (
                (line, doc_ids_by_line[normalise(line)]) for line in lines
            )
            if len(normalise(line)) < 40 or len(doc_ids) < 5 or max(doc_ids) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.bits.nbytes * 8 <= 3.5 * size + 512


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_frequent_long_lines_are_retained_only_in_highest_doc_id(
    spark, broadcast_bytes
):
    shared_lines = [generate_text(n, 14) for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(
                [generate_text(1_000 + n, 14), *shared_lines[n % 50 : n % 50 + n % 7]]
            )
            for n in range(90)
        ),
        *(f"{'é' * 39}\n{'é' * 40}\n\n{generate_text(n, 3)}" for n in range(5)),
        *[f"{generate_text(77, 20)}\n" * 3] * 4,
        *(
            BOILERPLATE_LINE,
            f" \t{BOILERPLATE_LINE.replace('All', 'ALL')}\r\nend",
            BOILERPLATE_LINE.replace("é", "É"),
        ),
        f"{BOILERPLATE_LINE}\nshort\n" * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (None, BOILERPLATE_LINE),
        *[(500, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    with limits(spark, group_rows=3_000):
        index = LineIndex.build(docs_df, shard_lines=8)
        deduped_df = drop_repeated_lines(
            docs_df, index=index, broadcast_bytes=broadcast_bytes
        )
        actual = collect_sorted_rows(
            deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
        )
    assert index.shard_count > 3 and deduped_df.columns == [
        *docs_df.columns,
        "n_lines",
        "n_dropped",
    ]
    assert sorted(actual, key=str) == sorted(reference_line_dedup(rows), key=str)


def test_index_lookup_avoids_join_and_shuffle(spark, small_tables):
    plan = get_executed_plan(deduplicated_lines(spark, small_tables))
    assert (
        "Join" not in plan
        and "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, BOILERPLATE_LINE)]])
def test_text_without_duplicate_lines_is_unchanged(spark, rows):
    assert collect_sorted_rows(drop_repeated_lines(documents(spark, rows))) == list(
        reference_line_dedup(rows)
    )


def test_full_table_matches_reference_sql(spark, usual_tables):
    deduped_df = deduplicated_lines(spark, usual_tables)
    assert_matches_sql(deduped_df, sql.DEDUPLICATED_LINES, usual_tables)
