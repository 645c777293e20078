"""A bounded-size blocked Bloom filter for prefiltering a large table without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The filter is broadcast, and has at most this many rows of 16 bytes.
_NUM_WORDS = 1 << 21


def flag_possible_matches(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean `flag` column marking the rows of `probe_df` whose keys may occur in `build_df`.

    Key types must match on both sides. The false positive rate climbs beyond roughly ten million build keys,
    but there are no false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_NUM_WORDS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom = build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = equal_null(col("_bits").bitwiseAND(mask), mask)
    return probe_df.join(broadcast(bloom), word_index == col("_word"), "left").select(
        *probe_df.columns, may_match.alias(flag)
    )


def filter_possible_matches(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only the rows flagged by `flag_possible_matches`."""
    return (
        flag_possible_matches(probe_df, build_df, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )
