"""A blocked Bloom filter stored as a table of 64-bit words, so that it scales beyond a single machine.

All bits for a key fall in one word, so building the filter is an aggregation and probing it is a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allocating 16 bits per key and setting 6 gives a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the `key` column, as rows of `n_words`, `word_no` and `bits`."""
    n_words = F.lit(df.count() // KEYS_PER_WORD + 1).cast("bigint")
    words = df.groupBy(_word_index(key, n_words).alias("word_no")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return words.select(n_words.alias("n_words"), "word_no", "bits")


def flag_possible_members(
    df: DataFrame, bloom: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the row's `key` is definitely not in the filter."""
    first_row = bloom.first()
    n_words = F.lit(first_row["n_words"] if first_row else 1)
    probed = df.join(bloom, _word_index(key, n_words) == bloom["word_no"], "left")
    return probed.select(
        *df.columns,
        F.col("bits")
        .bitwiseAND(_bit_mask(key))
        .eqNullSafe(_bit_mask(key))
        .alias(flag_col),
    )


def _word_index(key: str, n_words: Column) -> Column:
    return F.pmod(F.xxhash64(key), n_words)


def _bit_mask(key: str) -> Column:
    key_hash = F.xxhash64(F.lit("bits"), key)
    positions = [
        F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    ]
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        ],
    )
