"""Column expressions and DataFrame transforms shared by the text operators. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tablelearn.limits import get_task_count

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Sentinel for a null id in non-nullable arrays. It sorts before every real id.
NULL_ID = -(2**63)

# Salted joins use one salt per ROWS_PER_SALT rows, for up to MAX_SALTED_KEYS of the most frequent keys.
ROWS_PER_SALT = 100
MAX_SALTED_KEYS = 20_000


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes and mapping null to an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def normalize_id(name: str = "doc_id") -> Column:
    """Cast an id column to long, mapping null to ``NULL_ID``."""
    return coalesce(col(name).cast("long"), lit(NULL_ID))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def content_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


def row_join_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a join key shared only by rows with the same normalized id and content hash."""
    return concat(text_hash, doc_id.cast("string").cast("binary"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), body)[0]


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct. ``extra_cols`` replace fields of the same name or are appended."""
    row = col("row")
    for name in extra_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def bounded_sample(
    df: DataFrame, max_rows: int, *hash_cols: str, total: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows, taking those with the smallest hashes of ``hash_cols``.

    A pre-filter based on the ``total`` row count passes only about twice that many rows to the sort.
    """
    fraction = 2 * max_rows / max(df.count() if total is None else total, 1)
    uniform_hash = xxhash64(*hash_cols) / 2.0**64 + 0.5
    return df.filter(uniform_hash <= fraction).orderBy(uniform_hash).limit(max_rows)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size, salting hot keys to spread skew across tasks.

    Only the ``MAX_SALTED_KEYS`` most frequent keys are broadcast, so any other key has less than
    ``1 / MAX_SALTED_KEYS`` of the rows. The salt is a hash of the ``spread_by`` column and the
    source partition id. ``sizes`` optionally supplies precomputed ``(key, count)`` rows.
    """
    sizes = (df.groupBy(key).count() if sizes is None else sizes).toDF(key, "_rows")
    max_salts = lit(4 * get_task_count(df.sparkSession))
    hot_keys = broadcast(
        sizes.filter(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), key)
        .limit(MAX_SALTED_KEYS)
        .select(
            key, least(ceil(col("_rows") / ROWS_PER_SALT), max_salts).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    left = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by, spark_partition_id()), num_salts)
    )
    right = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return left.join(right.hint("merge"), [key, "_salt"], how).drop("_salt", "_salts")
