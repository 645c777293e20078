"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    column: str, dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a new first column."""
    return union_all(
        df.select(lit(label).alias(column), "*") for label, df in dfs.items()
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator for `select` that explodes each row into one row per record of columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_labels(
    totals: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per label, filling in zeros for labels missing from `totals`."""
    labels_df = create_literal_df(
        totals.sparkSession, [(label,) for label in labels], f"{column} string"
    )
    return labels_df.join(totals, column, "left").fillna(0)


def total_rows(dfs: Iterable[DataFrame]) -> int:
    """Count the rows across all DataFrames in a single job."""
    return union_all(df.select(lit(1).alias("row")) for df in dfs).count()
