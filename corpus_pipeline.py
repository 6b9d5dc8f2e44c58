"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All but the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tablelearn.llm.line_dedup import drop_repeated_lines
from tablelearn.llm.mixing import cycled_weights, mix_sources
from tablelearn.llm.near_duplicates import drop_near_duplicates
from tablelearn.llm.packing import assemble_sequences, pack_pieces
from tablelearn.llm.queries import (
    DOCUMENTS,
    SOURCE_WEIGHTS,
    tokenize_documents,
    train_toxicity_model,
)
from tablelearn.session import new_temp_path, start_session
from tablelearn.sources.sinks import write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents. No documents are dropped."""
    deduped_df = drop_repeated_lines(
        docs.select(struct("*").alias("doc"), "doc_id", "text")
    )
    updated_doc = col("doc").withField("text", col("text"))
    updated_doc = updated_doc.withField("n_chars", length("text").cast("long"))
    return deduped_df.select(updated_doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source's share of words matches its weight."""
    return mix_sources(docs, cycled_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs and position in a 1,024-token sequence."""
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = DOCUMENTS.load(spark, sf_dir)
    staging_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the sequences")
    arguments = parser.parse_args(argv)
    write_parquet(
        assemble_sequences(run(start_session(), arguments.tables)), arguments.output
    )


if __name__ == "__main__":
    main()
