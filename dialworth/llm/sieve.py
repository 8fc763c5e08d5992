"""Bloom filter pre-filtering that drops most non-matching rows at the scan, before costly steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.sources.scratch import materialize

SIEVE_WORDS = 2**20


def _word_and_bit(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    return word_index, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def apply_bloom_filter(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose ``key`` is in the single-column ``keys_df``, plus false positives.

    The filter is a bitmap of at most ``SIEVE_WORDS`` 64-bit words, so it can be broadcast for any
    number of keys and ``df`` is never shuffled. The false positive rate grows with the number of
    keys, so an exact filter or join must follow. Both keys must have the same type.
    """
    word_index, bit_mask = _word_and_bit(keys_df[0])
    bitmap = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    word_index, bit_mask = _word_and_bit(key)
    is_set = (word_index == bitmap["_word"]) & (
        bit_mask.bitwiseAND(bitmap["_bits"]) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
