"""Bloom filtering to drop rows that cannot match before they are shuffled or sorted."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

MAX_WORDS = 1 << 20

_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame, num_words: int
) -> DataFrame:
    """Keep rows whose 64-bit `key_hash` is in the single-column `hashes`, plus all rows of false-positive keys.

    This is a semi join to a Bloom filter, so `df` is not shuffled and the broadcast size is bounded regardless of
    key count. The false positive rate is about 1 in 200 with four keys per 64-bit word, and 1 in 11 with twelve.
    """
    num_words = min(max(num_words, 1), MAX_WORDS)

    def get_word_index(value: Column) -> Column:
        return pmod(shiftright(value, 32), num_words)

    def get_bitmask(value: Column) -> Column:
        bit_positions = (
            shiftright(value, 6 * index).bitwiseAND(63).cast("int")
            for index in range(_BITS_PER_KEY)
        )
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (call_function("shiftleft", one, pos) for pos in bit_positions),
        )

    one = lit(1).cast("long")
    hash_col = col("_hash")
    bloom = (
        hashes.toDF("_hash")
        .groupBy(get_word_index(hash_col).alias("_word"))
        .agg(bit_or(get_bitmask(hash_col)).alias("_bits"))
    )
    has_all_bits = get_bitmask(key_hash).bitwiseAND(bitwise_not("_bits")) == 0
    return df.join(
        broadcast(bloom),
        (get_word_index(key_hash) == col("_word")) & has_all_bits,
        "left_semi",
    )
