"""Bloom filter membership test for pre-filtering a wide table by key without shuffling it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is broadcast as at most this many (word index, 64-bit word) rows, or 2^26 bits in total.
MAX_BLOOM_WORDS = 2**20
_BITS_PER_KEY = 4


def with_bloom_membership(
    df: DataFrame,
    keys: DataFrame,
    key_col: str,
    output_col: str,
    num_words: int = MAX_BLOOM_WORDS,
) -> DataFrame:
    """Add a boolean `output_col` that is true wherever `key_col` is in `keys`, with occasional false positives.

    Uses a blocked Bloom filter in which each key sets four bits of one 64-bit word. Its size is bounded
    regardless of the key count: by default the false positive rate is about 1% at 5 million keys, and it
    rises with more. Callers can then send only the flagged rows through the exact join or aggregation.
    `key_col` must have the same type in both DataFrames.
    """
    key_hash = F.xxhash64(key_col)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    return joined_df.withColumn(
        output_col, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")
