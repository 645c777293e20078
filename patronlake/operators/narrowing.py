"""Prune scans of a stored table to the rows that may match a batch's keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit

from patronlake.operators.bloom import filter_possible_matches

_MAX_EQUALITY_KEYS = 128

# Checking this many rows usually detects that a batch exceeds _MAX_EQUALITY_KEYS without a full shuffle.
_HEAD_ROWS = 2048

# Building a Bloom filter shuffles the batch's keys, which only pays off above this ratio of stored to batch rows.
_MIN_STORED_RATIO = 2


def build_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps all rows whose `key`, including null, occurs in `batch`, with few false positives.

    Small key sets use ORed equality predicates, since Parquet skips pages for equalities but not for IN lists.
    If the table is clustered by the key, only matching pages are read. For larger key sets, only the key range is
    pushed down to the scan, and a Bloom filter drops non-matching rows before any shuffle, unless the range is not
    much larger than the batch.
    """
    keys_df = batch.select(key)
    head_rows = keys_df.take(_HEAD_ROWS)
    key_values = [value for (value,) in dict.fromkeys(head_rows)]
    if len(key_values) <= _MAX_EQUALITY_KEYS and len(head_rows) == _HEAD_ROWS:
        key_values = [
            value
            for (value,) in keys_df.distinct().limit(_MAX_EQUALITY_KEYS + 1).collect()
        ]
    if len(key_values) <= _MAX_EQUALITY_KEYS:
        matches_key = _any_of(
            [
                isnull(key) if value is None else col(key) == value
                for value in key_values
            ]
        )
        return lambda df: df.filter(matches_key)
    batch_size, min_key, max_key, has_null = keys_df.agg(
        count("*"), F.min(key), F.max(key), bool_or(isnull(key))
    ).first()
    in_range = col(key).between(min_key, max_key) | (isnull(key) & lit(has_null))

    def apply_filter(df: DataFrame) -> DataFrame:
        pruned = df.filter(in_range)
        return (
            filter_possible_matches(pruned, keys_df, [key])
            if pruned.count() > _MIN_STORED_RATIO * batch_size
            else pruned
        )

    return apply_filter


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
