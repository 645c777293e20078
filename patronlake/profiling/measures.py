"""Generic table profiling metrics. Each scans the table once unless documented otherwise."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patronlake.operators.frames import explode_records, union_with_labels, union_all

# 2**14 registers give a standard error of 0.8% with a 16 KB sketch.
SKETCH_BITS = 14

_MERGE_GROUPS = 256


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    shapes = {
        name: df.agg(
            count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    }
    return union_with_labels("table_name", shapes)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, with the table's row, column and duplicate counts.

    NaN counts as null. A duplicate is any occurrence of a row after the first, using null-safe equality.
    """
    occurrences = col("_copies")
    row_count = zeroifnull(F.sum(occurrences))

    def is_missing(name: str, data_type: str) -> Column:
        return (
            isnull(name) | isnan(name)
            if data_type in ("float", "double")
            else isnull(name)
        )

    column_stats = explode_records(
        {
            "column_name": name,
            "column_position": position,
            "data_type": data_type,
            "null_count": zeroifnull(
                F.sum(when(is_missing(name, data_type), occurrences))
            ),
        }
        for position, (name, data_type) in enumerate(rows.dtypes, 1)
    )
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .select(
            column_stats,
            row_count.alias("row_count"),
            lit(len(rows.columns)).alias("column_count"),
            (row_count - count("*")).alias("duplicate_rows"),
        )
    )


def count_invalid(
    rows: DataFrame, rules: Iterable[tuple[str, str, Column]]
) -> DataFrame:
    """Count the rows that violate each rule, given as (column name, rule name, violation predicate)."""
    return rows.select(
        explode_records(
            {
                "column_name": column,
                "rule_name": rule,
                "invalid_rows": count_if(is_invalid),
            }
            for column, rule, is_invalid in rules
        )
    )


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its total and distinct row counts."""
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
    )


def profile_relationship(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Summarise a foreign key relationship in one row: matches, orphans, childless parents and maximum fan-out."""
    keys = union_all(
        [
            child.select(key, lit(1).alias("child")),
            parent.select(key, lit(1).alias("parent")).dropna(),
        ]
    )
    key_stats = keys.groupBy(key).agg(
        count("child").alias("children"), (count("parent") > 0).alias("is_parent")
    )
    child_count = col("children")
    is_parent = col("is_parent")
    return key_stats.agg(
        zeroifnull(F.sum(child_count)).alias("child_rows"),
        zeroifnull(F.sum(when(is_parent, child_count))).alias("matched_rows"),
        zeroifnull(F.sum(when(~is_parent, child_count))).alias("unmatched_rows"),
        count_if(is_parent).alias("parent_keys"),
        count_if(is_parent & (child_count == 0)).alias("childless_parents"),
        zeroifnull(F.max(when(is_parent, child_count))).alias("max_fan_out"),
    )


def merge_group() -> Column:
    """Return a grouping key for partial sketch merges, so that no single task receives every task's sketch."""
    return spark_partition_id() % _MERGE_GROUPS


def distinct_sketch(name: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first, because the sketch does not support dates or decimals and skips empty strings.
    """
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)


def estimate_cardinality(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_partial_stats(name: str) -> Column:
        return struct(
            count(name).alias("values"), distinct_sketch(name).alias("sketch")
        ).alias(name)

    def merge_partial_stats(name: str) -> dict:
        value_count = zeroifnull(F.sum(col(name)["values"]))
        estimate = hll_sketch_estimate(hll_union_agg(col(name)["sketch"]))
        return {
            "column_name": name,
            "value_count": value_count,
            "approx_distinct": least(estimate, value_count),
        }

    partial_stats = (
        rows.withColumn("_merge_group", merge_group())
        .groupBy("_merge_group")
        .agg(*map(build_partial_stats, rows.columns))
    )
    return partial_stats.select(explode_records(map(merge_partial_stats, rows.columns)))


def find_heavy_hitters(rows: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find the keys that account for at least `min_share` of the rows with a non-null key.

    The first pass uses a sketch to find candidates, with no false negatives. The second counts only those
    candidates. Neither pass shuffles the full set of keys.
    """
    keys = rows.select(key).dropna()
    candidates = _find_heavy_hitter_candidates(
        keys.toDF("key"), math.ceil(4 / min_share)
    )
    candidate_or_null = when(col(key).isin(candidates), col(key)).alias(key)
    counts = keys.groupBy(candidate_or_null).agg(count("*").alias("approx_rows"))
    counts_with_total = counts.dropna().withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts_with_total.filter(col("approx_rows") / col("total_rows") >= min_share)


def _find_heavy_hitter_candidates(keys: DataFrame, k: int) -> list:
    """Return up to `k` keys, including every key that accounts for at least 4 / `k` of the rows.

    Each group of tasks merges its own sketches into a top-k list. A key missing from a list accounts for less
    than 2 / `k` of that group's rows, so the combined lists still capture at least half of a heavy hitter's count.
    """
    top_k = call_function("approx_top_k", col("key"), lit(k), lit(4 * k))
    top_by_group = (
        keys.withColumn("group", merge_group())
        .groupBy("group")
        .agg(top_k.alias("top"))
        .select(inline("top"))
    )
    ranked = (
        top_by_group.groupBy("item")
        .agg(F.sum("count").alias("rows"))
        .orderBy(desc("rows"), "item")
    )
    return [row.item for row in ranked.limit(k).collect()]
