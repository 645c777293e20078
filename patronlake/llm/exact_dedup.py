"""Exact duplicates by progressive refinement, in built-in functions alone.

Documents are grouped by length, those that share a length by a hash of their first characters, and
only those that share both are normalised and hashed in full. No text is ever shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)

from patronlake.llm.selection import exclude_documents
from patronlake.operators.bloom import flag_possible_matches, filter_possible_matches
from patronlake.operators.joins import lookup
from patronlake.sources.scratch import materialize


def normalize_text(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is. A null is empty."""
    # `lower` is much faster than `translate`, and does the same on ASCII texts.
    is_ascii = octet_length(text) == length(text)
    lowered = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return coalesce(lowered, lit(""))


def find_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """For each row its doc_id, the `keep_id` and `group_size` of its equal texts, and whether it is `kept`.

    Texts are equal if `normalized_text` makes them so, hence null and empty texts form one group. The
    largest doc_id of a group stays. `prefix_chars` changes only the cost, never the result.

    A repeated row is returned and counted as often as it occurs. A row without a doc_id counts in its
    group but is never kept. Other columns are ignored, and no rows give no rows.
    """
    text = coalesce("text", lit(""))
    marked = docs.select(
        "doc_id",
        "text",
        octet_length(text).alias("length"),
        xxhash64(normalize_text(left(text, lit(prefix_chars)))).alias("prefix_hash"),
    )
    marks = materialize(marked.select("length", "prefix_hash"))
    same_length = filter_possible_matches(marks, _shared(marks, "length"), ["length"])
    same_start = _shared(same_length, "length", "prefix_hash")

    full_hash = when(col("survives"), unhex(sha2(normalize_text(col("text")), 256)))
    flagged = flag_possible_matches(
        marked, same_start, ["length", "prefix_hash"], "survives"
    )
    hashes = materialize(flagged.select("doc_id", full_hash.alias("full_hash")))

    survivors = hashes.filter(col("full_hash").isNotNull())
    groups = survivors.groupBy("full_hash").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = lookup(survivors, groups, ["full_hash"], "inner").select(
        "doc_id", "keep_id", "group_size"
    )
    alone = hashes.filter(col("full_hash").isNull()).select(
        "doc_id", "doc_id", lit(1).cast("long")
    )
    return grouped.union(alone).withColumn(
        "kept", coalesce(col("doc_id") == col("keep_id"), lit(False))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of `docs`, with all its columns, for each group of `exact_duplicates`.

    Of a repeated row one copy stays. Rows without a doc_id go.
    """
    outcomes = materialize(
        find_exact_duplicates(docs)
        .filter(col("group_size") > 1)
        .groupBy("doc_id")
        .agg(count_if("kept").alias("rows_kept"))
        .filter(col("rows_kept") != 1)
    )
    kept_once = exclude_documents(
        docs.filter(col("doc_id").isNotNull()), outcomes.select("doc_id")
    )
    repeated = outcomes.filter(col("rows_kept") > 1)
    if repeated.isEmpty():
        return kept_once
    return kept_once.unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _shared(marks: DataFrame, *keys: str) -> DataFrame:
    return marks.groupBy(*keys).count().filter(col("count") > 1)
