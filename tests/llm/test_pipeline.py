"""Test each corpus pipeline stage on a synthetic corpus with injected test cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tablelearn.llm.queries import DOCUMENTS, LABELS
from tablelearn.operators.frames import create_local_df
from tablelearn.sources.sinks import write_parquet
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

BOILERPLATE_LINE = "This notice is repeated at the end of a great many pages."
TOXIC_DOC_IDS = range(0, 300, 6)


def write_tables(spark, data_dir, texts):
    rows = [(n, text, None, f"s{(n or 0) % 4}", len(text or "")) for n, text in texts]
    labels = [(n, None, int(n in TOXIC_DOC_IDS)) for n, _ in texts[:200]]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS.schema))
    write_parquet(docs_df, DOCUMENTS.path(data_dir))
    write_parquet(create_local_df(spark, labels, LABELS.schema), LABELS.path(data_dir))
    return data_dir


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output, keyed by stage name."""
    texts = {
        n: generate_text(n, 150) + " grubnik" * 4 * (n in TOXIC_DOC_IDS)
        for n in range(300)
    }
    texts |= {n: f"{texts[n]}\n{BOILERPLATE_LINE}" for n in range(280, 295)}
    texts |= {
        400: texts[1],
        401: f"{texts[1]} changed",
        402: texts[6],
        None: generate_text(999, 80),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 500))
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    write_tables(spark, data_dir, [*texts.items(), (2, texts[2])])
    docs_df = source_df = DOCUMENTS.load(spark, data_dir)
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = write_parquet(stage(spark, docs_df, data_dir), f"{data_dir}/{name}")
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def count_dropped_docs(results, before, after):
    return Counter(r.doc_id for r in results[before]) - Counter(
        r.doc_id for r in results[after]
    )


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert count_dropped_docs(results, "input", "toxicity") == Counter(
        [*TOXIC_DOC_IDS, 402]
    )


def test_line_dedup_retains_boilerplate_only_in_last_remaining_document(results):
    assert not count_dropped_docs(results, "toxicity", "line_dedup")
    assert [
        row.doc_id
        for row in results["line_dedup"]
        if BOILERPLATE_LINE in (row.text or "")
    ] == [293]
    assert all(
        (row.n_chars or 0) == len(row.text or "") for row in results["line_dedup"]
    )


def test_near_duplicates_stage_retains_one_document_per_cluster(results):
    assert count_dropped_docs(results, "line_dedup", "near_duplicates") == Counter(
        [2, 400, 401, 501, 502, 503]
    )


def test_mixing_upsamples_documents_and_every_copy_is_packed(results):
    mixed_counts = Counter(row.doc_id for row in results["mixing"])
    assert mixed_counts.total() == pytest.approx(
        1.5 * len(results["near_duplicates"]), rel=0.02
    )
    assert max(mixed_counts.values()) == 2
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == mixed_counts
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus_pipeline.main(
        [write_tables(spark, str(tmp_path), []), str(tmp_path / "sequences")]
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).isEmpty()
