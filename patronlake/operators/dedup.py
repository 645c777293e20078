"""Deterministic deduplication by key.

Rows are ordered by the given sort expressions, with their own columns as tie-breakers from left to right,
always ascending with nulls last. The result is therefore independent of input order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from patronlake.operators.frames import named

_FINAL = -1


def build_sort_struct(order_by: Sequence[Column], columns: Sequence[str]) -> Column:
    """Build a struct that sorts by `order_by` then `columns`, nulls last, and exposes `columns` by name."""
    sort_exprs = {f"_rank_{index}": expr for index, expr in enumerate(order_by)}
    sort_exprs |= {name: col(name) for name in columns}
    fields = []
    for name, value in sort_exprs.items():
        fields += [isnull(value).alias(f"_no_{name}"), value.alias(name)]
    return struct(*fields)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column, **aggregates: Column
) -> DataFrame:
    """Return the first row per key in sort order, plus any per-key `aggregates`. Null keys form one group.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    output_columns = [
        name if name in keys else f"_best.{name}" for name in rows.columns
    ]
    return (
        rows.withColumn("_best", build_sort_struct(order_by, value_columns))
        .groupBy(*keys)
        .agg(F.min("_best").alias("_best"), *named(aggregates))
        .select(*output_columns, *aggregates)
    )


def flag_best(
    rows: DataFrame, keys: Sequence[str], *order_by: Column, flag: str
) -> DataFrame:
    """Add a `flag` column that is true on exactly one copy of each row that `deduplicate_by_key` would keep.

    Rows are ranked within their input partition first, and only each partition's top row per key is ranked
    globally. The rest stay grouped by input partition, so no task has to hold all rows of a key.
    """
    value_columns = [col(name) for name in rows.columns if name not in keys]
    window = Window.partitionBy(*keys, "_heat").orderBy(
        *map(asc_nulls_last, (*order_by, *value_columns))
    )
    is_first = row_number().over(window) == 1
    return (
        rows.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(is_first, _FINAL).otherwise(col("_heat")))
        .withColumn(flag, is_first & (col("_heat") == _FINAL))
        .drop("_heat")
    )


def get_new_distinct_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in `existing`, using null-safe equality.

    `subtract` joins first and deduplicates afterwards. This deduplicates before its only shuffle.
    """
    combined = rows.withColumn("_seen", lit(False)).unionByName(
        existing.withColumn("_seen", lit(True))
    )
    return (
        combined.groupBy(*rows.columns)
        .agg(bool_or("_seen").alias("_seen"))
        .filter("NOT _seen")
        .drop("_seen")
    )
