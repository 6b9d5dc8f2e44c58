"""Queries that run each operator with production settings on a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, sha2

from tablelearn.llm import quality
from tablelearn.llm.extraction import extract_main_text, fit_weights, self_labelled
from tablelearn.llm.frames import sanitize_text, word_count
from tablelearn.llm.line_dedup import drop_repeated_lines
from tablelearn.llm.mixing import cycled_weights, plan_mix
from tablelearn.llm.near_duplicates import jaccard_join
from tablelearn.llm.packing import cut_into_pieces, pack_pieces
from tablelearn.llm.search import SearchIndex, search
from tablelearn.llm.sharding import assign_shards
from tablelearn.llm.toxicity import ToxicityModel
from tablelearn.session import checkpoint, new_temp_path
from tablelearn.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
)
LABELS = Table("labels", {"doc_id": "long", "quality": "int", "toxic": "int"})
PAGES = Table("pages", {"page_id": "long", "url": "string", "html": "string"})

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUERY_SAMPLE_INTERVAL = 50


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8 on word 5-grams)."""
    return jaccard_join(DOCUMENTS.load(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with article markup."""
    pages = PAGES.load(spark, data_dir)
    extracted_df = extract_main_text(pages, fit_weights(self_labelled(pages)))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus, using every 50th document's text as a query."""
    docs = DOCUMENTS.load(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = SearchIndex.build(docs, new_temp_path(spark, "index"))
    return search(index, queries.select(col("doc_id").alias("query_id"), "text"), k=10)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a hash of the remaining text."""
    deduped_df = drop_repeated_lines(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(sanitize_text(), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    scored_df = train_toxicity_model(spark, docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five metrics, a too-short-or-repetitive flag and the filter result per document."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    docs = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    metrics = {name: col(name) for name in metric_names}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPETITIVE.rejects(
        metrics
    )
    evaluated_df = quality.apply_rules(docs, report=metric_names)
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a 1.5-epoch mix, capped at 2 epochs per source."""
    size = word_count(sanitize_text()).alias("size")
    sizes_df = checkpoint(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "source", size)
    )
    plan_df = plan_mix(sizes_df, cycled_weights(SOURCE_WEIGHTS), size=col("size"))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    chunks = tokenize_documents(DOCUMENTS.load(spark, data_dir))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    docs = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        sha2(sanitize_text(), 256).alias("digest"),
        lit("bytes").alias("law"),
    )
    assigned_df = assign_shards(docs, col("digest"), col("size"), shards=NUM_SHARDS)
    return assigned_df.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of IDs held out for evaluation. Null IDs are excluded."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir`` that are not held out."""
    return ToxicityModel.fit(docs, LABELS.load(spark, data_dir).filter(~is_held_out()))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk documents with the byte-level tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return cut_into_pieces(docs, base_dir / TOKENIZER_FILE, EOS_TOKEN_ID)
