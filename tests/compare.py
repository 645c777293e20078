"""Helpers for comparing Spark results with each other and with reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL against an archive in DuckDB and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples, rounding doubles to 13 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.13g}")
        return tuple(value) if isinstance(value, list) else value

    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{missing.total()} lacking rows, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the reference SQL result."""
    columns, rows = run_sql(data_dir, sql)
    assert result_df.dtypes == columns, f"{result_df.dtypes} != {columns}"
    assert_same_rows(result_df, rows)
