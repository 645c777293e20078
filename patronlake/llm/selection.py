"""Helpers to filter, sample and partition documents with minimal shuffling of their text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

# Maximum row count for broadcasting a table with a few numeric columns (about 50 MB).
_BROADCAST_ROWS = 400_000

_SAMPLES_PER_RANGE = 64


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized table with a few numeric columns and add a broadcast hint if it is small enough."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= _BROADCAST_ROWS
        else materialized_df
    )


def exclude_documents(docs: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Anti-join `docs` on doc_id against a materialized single-column table of IDs."""
    excluded_ids = broadcast_if_small(materialized_ids.toDF("unwanted_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )


def in_hash_sample(fraction: float) -> Column:
    """Return a predicate that deterministically samples approximately `fraction` of all doc_ids."""
    return shiftrightunsigned(xxhash64("doc_id"), 11) < lit(float(fraction) * 2.0**53)


def compute_id_range_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return sorted doc_id bounds that split the documents into at most `num_ranges` ranges of similar size.

    Unlike `repartitionByRange`, this reads only the doc_id column.
    """
    doc_ids = docs.select("doc_id").dropna()
    fraction = _SAMPLES_PER_RANGE * num_ranges / max(doc_ids.count(), 1)
    sampled_ids = sorted(
        row.doc_id
        for row in doc_ids.filter(in_hash_sample(fraction)).distinct().collect()
    )
    return (
        sorted(
            {
                sampled_ids[len(sampled_ids) * i // num_ranges]
                for i in range(1, num_ranges)
            }
        )
        if sampled_ids
        else []
    )


def id_range_index(bounds: Sequence[int]) -> Column:
    """Return the number of `bounds` less than each row's doc_id, using binary search."""
    bounds_array = from_json(lit(str(list(bounds))), "array<bigint>")
    steps = array(
        *(lit(1 << power) for power in reversed(range(len(bounds).bit_length() + 1)))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, index + step) < col("doc_id"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
