"""Avoid shuffling wide rows by pre-filtering with a blocked Bloom filter using built-in functions.

The filter is a table with one row per block. A key's hash selects a block and one bit in each of
its words. Only this table is broadcast, and it never exceeds ``BROADCAST_ROWS`` rows.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tablelearn.limits import BROADCAST_ROWS

_WORD_COLUMNS = ("_word0", "_word1", "_word2", "_word3")

# The false positive rate is under 1% at KEYS_PER_BLOCK and over 50% at MAX_KEYS_PER_BLOCK.
KEYS_PER_BLOCK = 16
MAX_KEYS_PER_BLOCK = 128


class BloomSplit(NamedTuple):
    """Candidate rows whose key may be in the filter, and rows whose key definitely is not."""

    suspects: DataFrame
    others: DataFrame


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> BloomSplit:
    """Split ``df`` without shuffling it, so only ``suspects`` needs an exact join with ``keys_df``.

    Each row appears in exactly one output, and null is treated as a regular key. The key column
    must have the same type in both DataFrames. ``keys_df`` is scanned twice. If it would saturate
    the filter, all rows are returned in ``suspects``.
    """
    num_keys = keys_df.count()
    num_blocks = min(
        math.ceil((num_keys + 1) / KEYS_PER_BLOCK), BROADCAST_ROWS.of(df.sparkSession)
    )
    if num_keys >= num_blocks * MAX_KEYS_PER_BLOCK:
        return BloomSplit(df, df.limit(0))

    key_hash = xxhash64(key)
    block_id = shiftrightunsigned(key_hash, 6 * len(_WORD_COLUMNS)) % num_blocks
    masks = {
        word: _bit_mask(shiftrightunsigned(key_hash, 6 * i))
        for i, word in enumerate(_WORD_COLUMNS)
    }
    word_aggs = (bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_df = keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs)

    probed_df = df.join(broadcast(bloom_df), block_id == col("_block"), "left")
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    may_match = coalesce(all_bits_set, lit(False))
    return BloomSplit(
        *(
            probed_df.filter(cond).drop("_block", *_WORD_COLUMNS)
            for cond in (may_match, ~may_match)
        )
    )


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the value's low six bits."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
