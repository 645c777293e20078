"""Dynamic pivots whose columns are derived from the values in the data."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    getbit,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from patronlake.operators.frames import explode_records, create_literal_df
from patronlake.operators.joins import SALT, repartition_with_salt

_PIVOT_KEY_COLUMNS = ["source_column", "pivot_value"]

_BITS_PER_WORD = 63


def pivot_distinct(
    rows: DataFrame, key: str, item: str, pivot_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a wide table of distinct item counts per key and pivot value, plus its column mapping.

    Each non-null value of each pivot column gets a numbered output column, so values that differ only in case
    or punctuation do not collide. Raises ValueError if there are more than spark.sql.pivotMaxValues values.
    """
    spark = rows.sparkSession
    rows = rows.filter(isnotnull(key)).select(key, item, *pivot_columns)
    max_values = int(spark.conf.get("spark.sql.pivotMaxValues"))
    values = sorted(
        rows.unpivot([], list(pivot_columns), *_PIVOT_KEY_COLUMNS)
        .dropna()
        .distinct()
        .limit(max_values + 1)
        .collect()
    )
    if len(values) > max_values:
        raise ValueError(
            f"{', '.join(pivot_columns)} hold more than {max_values} values; raise spark.sql.pivotMaxValues."
        )

    output_names = [
        _build_column_name(column, index, value)
        for index, (column, value) in enumerate(values, 1)
    ]
    column_mapping = create_literal_df(
        spark,
        [(name, *value) for name, value in zip(output_names, values, strict=True)],
        "column_name string, source_column string, pivot_value string",
    )
    if not values:
        return rows.select(key).distinct(), column_mapping
    return (
        _count_by_value(
            rows, key, item, pivot_columns, dict(zip(output_names, values, strict=True))
        ),
        column_mapping,
    )


def unpivot_counts(
    wide_df: DataFrame, column_mapping: DataFrame, count_column: str
) -> DataFrame:
    """Unpivot a `pivot_distinct` table into rows of key, source_column, pivot_value and count."""
    key, *value_columns = wide_df.columns
    if value_columns:
        long_df = wide_df.unpivot(key, value_columns, "column_name", count_column)
    else:
        long_df = wide_df.limit(0).withColumns(
            {"column_name": lit(""), count_column: lit(0).cast("long")}
        )
    # Safe to broadcast: the mapping has one row per pivoted column.
    return long_df.join(broadcast(column_mapping), "column_name").select(
        key, *_PIVOT_KEY_COLUMNS, count_column
    )


def _count_by_value(
    rows: DataFrame,
    key: str,
    item: str,
    pivot_columns: Sequence[str],
    output_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count distinct items per key and pivot value.

    Each value is one bit in a bitmap word, so an item is shuffled once and stored per word rather than per value.
    """
    bit_positions = {
        name: divmod(index, _BITS_PER_WORD) for index, name in enumerate(output_columns)
    }
    bitmasks = create_literal_df(
        rows.sparkSession,
        [
            (*output_columns[name], word, 1 << bit)
            for name, (word, bit) in bit_positions.items()
        ],
        "source_column string, pivot_value string, _word int, _bits long",
    )
    bits = range(min(len(output_columns), _BITS_PER_WORD))
    counts_by_bit = (
        count(when(getbit("_bits", lit(bit)) == 1, col(item))).alias(f"_{bit}")
        for bit in bits
    )
    counts_by_column = (
        zeroifnull(F.max(when(col("_word") == word, col(f"_{bit}")))).alias(name)
        for name, (word, bit) in bit_positions.items()
    )
    return (
        repartition_with_salt(rows, key, item)
        .select(
            key,
            SALT,
            item,
            explode_records(
                {"source_column": column, "pivot_value": col(column)}
                for column in pivot_columns
            ),
        )
        .join(broadcast(bitmasks), _PIVOT_KEY_COLUMNS, "left")
        .groupBy(key, SALT, item, "_word")
        .agg(bit_or("_bits").alias("_bits"))
        .groupBy(key, "_word")
        .agg(*counts_by_bit)
        .groupBy(key)
        .agg(*counts_by_column)
    )


def _build_column_name(source_column: str, index: int, value: str) -> str:
    slug = re.sub("[^a-z0-9]+", "_", value.lower()).strip("_")
    return (
        f"{source_column}_{index}_{slug}"
        if 0 < len(slug) <= 30
        else f"{source_column}_{index}"
    )
