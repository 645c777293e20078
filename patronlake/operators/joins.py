"""Skew-resistant joins for data in which a few keys account for most rows."""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    create_map,
    datediff,
    desc,
    desc_nulls_first,
    equal_null,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from patronlake.operators.frames import union_all
from patronlake.session import get_shuffle_partitions

SALT = "_salt"

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]

# Sampling only affects how rows are distributed across tasks. Every row takes part in the join.
_SAMPLED_SHARE = 0.01
_MIN_SAMPLE_OCCURRENCES = 10
_MAX_HOT_KEYS = 500

# Each salt bucket holds about a quarter of an average task's rows.
_SALT_BUCKETS_PER_TASK = 4


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `facts` to a lookup `table` with one or a few rows per key.

    `how` is left, inner, left_semi or left_anti. Hot keys are salted, since Spark's adaptive skew
    handling does not apply when the table comes directly from an aggregation. Detecting them rescans
    the keys of `facts`; if that is expensive, pass `find_hot_keys` of a cheaper DataFrame as `hot`.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup cannot be a {how} join, as salting copies the table's rows."
        )
    facts, table, join_keys = salt_hot_keys(facts, table, keys, hot)
    return facts.join(table, join_keys, how).drop(SALT)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date_column: str,
    right_date_column: str,
    *,
    forward: bool = False,
    within_days: int | None = None,
    spread: bool = True,
) -> DataFrame:
    """Join each left row to the right row with the same key and the nearest date.

    The match is the latest on or before the left date, or with `forward` the earliest on or after it.
    Null keys and dates never match. `right` must have at most one row per key and date.

    Both sides are unioned and sorted once, which avoids generating row pairs. `spread=False` skips
    hot key detection and salting, for a left side that also has only a few rows per key and date.
    """
    left_columns = left.columns
    right_columns = [name for name in right.columns if name not in keys]
    right = right.dropna(subset=[*keys, right_date_column])
    if spread:
        left, right, keys = salt_hot_keys(left, right, keys)
    combined = union_all(
        [
            left.withColumns({"_day": col(left_date_column), "_is_left": lit(True)}),
            right.select(
                *keys,
                col(right_date_column).alias("_day"),
                struct(*right_columns).alias("_match"),
            ),
        ]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(
            desc_nulls_first("_day") if forward else asc("_day"),
            asc_nulls_first("_is_left"),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = combined.withColumn(
        "_match", last("_match", ignorenulls=True).over(window)
    ).filter("_is_left")
    if within_days is not None:
        within_tolerance = (
            F.abs(datediff("_day", f"_match.{right_date_column}")) <= within_days
        )
        matched = matched.withColumn("_match", when(within_tolerance, col("_match")))
    return matched.select(*left_columns, "_match.*")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a uniquely keyed table whose key occurs in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`; the complement of `semi_join`."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def salt_hot_keys(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split each hot key's fact rows into salt buckets and replicate its `table` rows to every bucket.

    Returns both DataFrames and their join keys. The salt is a hash of the row and its input
    partition ID. This distributes even identical rows and, unlike a random salt, is deterministic
    across task retries.
    """
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return facts, table, list(keys)
    key_hash = xxhash64(*(col(name).cast(facts.schema[name].dataType) for name in keys))
    num_buckets = _pieces(key_hash, hot)
    salt = when(
        num_buckets > 1, pmod(F.hash(spark_partition_id(), *facts.columns), num_buckets)
    ).otherwise(0)
    return (
        facts.withColumn(SALT, salt),
        table.withColumn(SALT, explode(sequence(lit(0), num_buckets - 1))),
        [*keys, SALT],
    )


def repartition_with_salt(rows: DataFrame, key: str, item: str) -> DataFrame:
    """Repartition by `key` and a new `SALT` column that splits hot keys by the hash of `item`.

    Grouping by key, `SALT` and item then needs no shuffle, and aggregating the items leaves about one row per key.
    Very frequent rows are deduplicated first, so this only suits duplicate-insensitive aggregates.
    """
    hot = find_hot_keys(rows, [key])
    if hot and (hot_items := find_hot_keys(rows, [key, item])):
        is_hot = xxhash64(key, item).isin(*hot_items)
        rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    return rows.withColumn(
        SALT, pmod(F.hash(item), _pieces(xxhash64(key), hot))
    ).repartition(key, SALT)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample `rows` for keys too frequent for one task, and return their salt bucket counts by key hash."""
    top_keys = (
        rows.sample(_SAMPLED_SHARE, seed=1)
        .select(xxhash64(*keys).alias("key"))
        .rollup("key")
        .count()
        .filter(col("count") >= _MIN_SAMPLE_OCCURRENCES)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS + 1)
    )
    key_counts = dict(top_keys.collect())
    sample_size = key_counts.pop(None, 0)
    total_buckets = get_shuffle_partitions(rows.sparkSession) * _SALT_BUCKETS_PER_TASK
    buckets_by_key = {
        key: math.ceil(total_buckets * frequency / sample_size)
        for key, frequency in key_counts.items()
    }
    return {key: count for key, count in buckets_by_key.items() if count > 1}


def _pieces(key_hash: Column, hot: HotKeys) -> Column:
    if not hot:
        return lit(1)
    buckets_by_key = create_map(
        *(lit(value).cast("long") for value in chain(*hot.items()))
    )
    return when(key_hash.isin(*hot), buckets_by_key[key_hash]).otherwise(1).cast("int")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(col(name).alias(f"_listed_{name}") for name in keys))
    return rows.join(
        other_keys, [equal_null(name, f"_listed_{name}") for name in keys], how
    )
