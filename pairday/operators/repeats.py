"""Deduplicate a wide table that has few duplicates without shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum number of 64-bit words in the Bloom filter, so it can be broadcast for any table size.
FILTER_WORDS = 2**20


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of ``df``. Materialize it first, as it is read more than once.

    Duplicate keys are found using only the ``keys`` columns and added to a single-hash Bloom
    filter. Only rows that match the filter are shuffled and compared. A saturated filter hurts
    performance but does not affect the result.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    bloom_filter = duplicate_keys.groupBy(word_index).agg(
        bit_or(bit_mask).alias("_bits")
    )

    joined_df = df.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    maybe_duplicate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    candidates = joined_df.filter(maybe_duplicate).select(*df.columns)
    return (
        joined_df.filter(~maybe_duplicate)
        .select(*df.columns)
        .union(candidates.distinct())
    )
