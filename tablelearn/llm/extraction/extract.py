"""Main-text extraction by maximum-scoring subsequence (Pasternack and Roth, 2009)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tablelearn.llm.extraction.scoring import (
    LabelledPage,
    Weights,
    label,
    train_weights,
    extract_page_text,
)
from tablelearn.llm.extraction.tokens import TokenKind, tokenize
from tablelearn.llm.frames import bounded_sample, sanitize_text
from tablelearn.llm.tasks import map_slices, prepare_workers
from tablelearn.session import checkpoint

MAX_PAGES = 1000


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the highest-scoring contiguous span of each row's full ``html``.

    Words score positive and tags negative. Elements marked up as boilerplate (menus, ads, forms
    or comments) count as a single tag and produce no text. Character references are decoded,
    whitespace is collapsed, and blocks are joined with newlines. Ties go to the first span.
    A null page, or one without words, yields an empty string. No shuffle is required.
    """
    prepare_workers(pages.sparkSession)
    weight_vector = np.array([weights[kind] for kind in TokenKind])

    @arrow_udf("string")
    def extract_text(markup: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(tokenize(m.as_py()), weight_vector) for m in markup),
            pa.string(),
        )

    return pages.withColumn("text", extract_text(sanitize_text("html")))


def fit_weights(labelled: DataFrame, max_pages: int = MAX_PAGES) -> Weights:
    """Fit token weights on at most ``max_pages`` rows of ``html`` and ground-truth ``text``.

    Each page is also tokenized with its semantic element and class names ignored, so that the
    weights generalize to pages without them. Rows without text are skipped. If there are no
    rows, the initial weights are returned.
    """

    def build_examples(batch: pa.RecordBatch) -> list:
        rows = zip(batch["html"].to_pylist(), batch["text"].to_pylist())
        examples = [
            label(tokenize(m, trust), text)
            for m, text in rows
            for trust in (True, False)
        ]
        return list(map(list, zip(*examples)))

    pages = labelled.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    )
    sample = bounded_sample(pages, max_pages, "html")
    schema = "kinds array<long>, counts array<long>, start long, end long"
    examples_df = map_slices(sample, build_examples, schema)
    rows = (
        examples_df.filter("start < end")
        .withColumn("draw", xxhash64("kinds", "counts"))
        .collect()
    )
    rows.sort(key=lambda row: (row.draw, row.start, row.end))
    return train_weights(
        [
            LabelledPage(np.array(r.kinds), np.array(r.counts), r.start, r.end)
            for r in rows
        ]
    )


def self_labelled(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Automatically label a sample of at most ``max_pages`` pages for ``fit_weights``.

    A page with exactly one ``article`` element is labelled with that element's text. All other
    pages get an empty label.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract_article_text(markup: pa.Array) -> pa.Array:
        tokenized = (tokenize(m.as_py()) for m in markup)
        texts = [
            page.text(*page.articles[0]) if len(page.articles) == 1 else ""
            for page in tokenized
        ]
        return pa.array(texts, pa.string())

    html_df = pages.select(sanitize_text("html").alias("html"))
    sample = checkpoint(bounded_sample(html_df, max_pages, "html"))
    return sample.withColumn("text", extract_article_text("html"))
