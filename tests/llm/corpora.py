"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablelearn.operators.frames import create_local_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row address content count size score draw rank length group node cell blob dropped words "
    "target repeats epochs kept _salt _rows _chunk _place"
).split()

EDGE_CASE_TEXTS = [None, "", " ", "\n\n", "one", "é   ✓ 😀 x\ty\r\n", "x" * 200_000]


def generate_text(seed: int, num_words: int, vocabulary: int = 2_000) -> str:
    """Generate seeded synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + "".join(chr(ord("a") + int(d)) for d in str(n)) for n in word_ids
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with the given number of partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``, plus one with a dotted name."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )
