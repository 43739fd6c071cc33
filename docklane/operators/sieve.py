"""Bloom filter pre-filtering to reduce shuffle volume when few rows have a matching key.

A filter is stored as a DataFrame of 64-bit words. It allows false positives but no false negatives,
so the exact downstream operation gives the same result on the candidates as on the full input. The
filter's size is bounded: adding keys only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIEVE_WORDS = 1 << 19


def _hash_keys(keys: Sequence[str]) -> Column:
    # Cast to string so an ID hashes the same regardless of its integer width.
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return the word index for a hash and the mask of its three bits within that word."""
    one = F.lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (40, 48, 56)
    )
    return key_hash.bitwiseAND(SIEVE_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)


def _build_bloom_filter(key_hashes: DataFrame) -> DataFrame:
    word_index, bitmask = _place(F.col("digest"))
    return key_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )


def build_key_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of all keys in ``rows``."""
    return _build_bloom_filter(rows.select(_hash_keys(keys).alias("digest")))


def build_duplicate_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of duplicate keys, including nulls. Only the hashes are shuffled."""
    return _build_bloom_filter(
        rows.groupBy(_hash_keys(keys).alias("digest")).count().filter("count > 1")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them."""
    word_index, bitmask = _place(_hash_keys(keys))
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    bloom_filter = F.broadcast(bloom_filter)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
