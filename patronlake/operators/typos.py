"""Fuzzy matching of strings within edit distance 1, without generating candidate pairs.

Two distinct strings have edit distance 1 if and only if deleting the same position from both gives
the same string, or deleting one character from one gives the other. Each distinct string is therefore
bucketed by its own value and by each of its deletion variants, and matches are counted per bucket.
Buckets contain only distinct strings, so their size is bounded by the alphabet size and string length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    lag,
    least,
    length,
    lit,
    nth_value,
    posexplode,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from patronlake.operators.joins import lookup
from patronlake.sources.scratch import materialize

# Two 64-bit hashes: among a trillion variants, the chance of any collision is about 1 in 10**15.
_FINGERPRINT_COLUMNS = ("first_hash", "second_hash")


def match_within_one_edit(
    df: DataFrame, id_column: str, block_column: str, text_column: str
) -> DataFrame:
    """Match each row to the other rows with the same blocking key and text within edit distance 1.

    For each row with a match, returns its id, the match count (`similar`), the best match (`closest_id`)
    and its edit distance (`edits`). Ties are broken by the smallest id. Ids must be unique, and strings
    are compared in full. `df` is scanned more than once.
    """
    df = (
        df.select(id_column, block_column, text_column)
        .toDF("id", "block", "text")
        .dropna()
    )
    distinct_texts = materialize(
        df.groupBy("block", "text").agg(
            count("*").alias("holders"), F.min("id").alias("first_id")
        )
    )
    members = materialize(
        lookup(df, distinct_texts, ["block", "text"]).select(
            "id", "holders", "first_id"
        )
    )
    is_first = col("id") == col("first_id")
    has_exact_match = col("holders") > 1
    second_ids = (
        members.filter(~is_first)
        .groupBy("first_id")
        .agg(F.min("id").alias("second_id"))
    )
    closest_id = when(~is_first, col("first_id")).otherwise(
        coalesce("second_id", "near_id")
    )
    return lookup(
        members,
        _find_similar_texts(distinct_texts).join(second_ids, "first_id", "full"),
        ["first_id"],
        "inner",
    ).select(
        col("id").alias(id_column),
        (col("holders") - 1 + zeroifnull("near_holders")).alias("similar"),
        closest_id.alias("closest_id"),
        when(has_exact_match, 0).otherwise(1).alias("edits"),
    )


def _find_similar_texts(distinct_texts: DataFrame) -> DataFrame:
    """Return the row count and smallest id of each string's matches at edit distance 1, if it has any."""
    row_count = col("holders")
    text_id = col("first_id")
    is_original = col("position") == 0
    bucket_window = Window.partitionBy(*_FINGERPRINT_COLUMNS)
    position_window = (
        Window.partitionBy(*_FINGERPRINT_COLUMNS, "position")
        .orderBy("first_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def aggregate_indel_matches(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        """Aggregate over insertion matches for an original string, or deletion matches for a variant."""
        insertion_agg = agg_func(when(col("starts_run"), value)).over(bucket_window)
        deletion_agg = agg_func(when(is_original, value)).over(bucket_window)
        return when(is_original, insertion_agg).when(col("starts_run"), deletion_agg)

    min_id, second_id = (nth_value(text_id, n).over(position_window) for n in (1, 2))
    substitution_id = when(min_id == text_id, second_id).otherwise(min_id)
    substitution_count = F.sum(row_count).over(position_window) - row_count
    return (
        _hash_deletion_variants(distinct_texts)
        .withColumn(
            "has_company",
            F.min(text_id).over(bucket_window) != F.max(text_id).over(bucket_window),
        )
        .filter("has_company")
        .select(
            text_id,
            (
                substitution_count
                + zeroifnull(aggregate_indel_matches(F.sum, row_count))
            ).alias("near_holders"),
            least(substitution_id, aggregate_indel_matches(F.min, text_id)).alias(
                "near_id"
            ),
        )
        .groupBy("first_id")
        .agg(
            F.sum("near_holders").alias("near_holders"),
            F.min("near_id").alias("near_id"),
        )
        .filter(col("near_holders") > 0)
    )


def _hash_deletion_variants(distinct_texts: DataFrame) -> DataFrame:
    """Fingerprint each original string (position 0) and each of its single-character deletion variants.

    A fingerprint is the XOR of one hash per (block, index, character). A deletion leaves earlier indexes
    unchanged and shifts later ones down by one, so running XORs give all fingerprints of a string in time
    linear in its length. An appended sentinel is never deleted, and its row represents the original string.

    All deletions within a run of repeated characters give the same variant. Only the one flagged
    `starts_run` is used for insertion and deletion matches, to avoid double counting.
    """
    char_index = col("place")
    character = col("character")
    is_sentinel = char_index == col("length")
    text_window = Window.partitionBy("first_id").orderBy(char_index)
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_fingerprint(seed: str) -> Column:
        char_hash, shifted_hash = (
            xxhash64(lit(seed), "block", index, character)
            for index in (char_index, char_index - 1)
        )
        prefix_correction = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
            running_window
        )
        deleted_hash = when(is_sentinel, 0).otherwise(char_hash)
        return (
            bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(prefix_correction)
            .bitwiseXOR(deleted_hash)
        )

    characters = posexplode(split(concat("text", lit("$")), "")).alias(
        "place", "character"
    )
    return (
        # Repartition by string before exploding so that the windows need no further shuffle.
        distinct_texts.withColumn("length", length("text"))
        .repartition("first_id")
        .select("block", "holders", "first_id", "length", characters)
        .select(
            *(compute_fingerprint(name).alias(name) for name in _FINGERPRINT_COLUMNS),
            when(is_sentinel, 0).otherwise(char_index + 1).alias("position"),
            (
                ~is_sentinel & ~equal_null(character, lag(character).over(text_window))
            ).alias("starts_run"),
            "holders",
            "first_id",
        )
    )
