"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, floor, lit, when

from patronlake.analytics import sketches
from patronlake.analytics.queries import approx_monthly_reach, approx_order_quantiles
from patronlake.operators.frames import create_literal_df
from patronlake.profiling import measures
from patronlake.profiling.queries import approx_column_cardinality
from patronlake.sql_text import render_statement
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.03, abs=1)


def test_column_cardinality(spark, data_dir):
    rows = approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 28
    for table, column, non_null_count, estimate in rows:
        _, [exact] = run_sql(
            data_dir, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert (
            non_null_count == exact[0]
            and estimate == approx_estimate(exact[1])
            and estimate <= non_null_count
        )


def test_monthly_reach(spark, data_dir):
    expected_dtypes, exact_rows = run_sql(
        data_dir, render_statement("exact_monthly_reach")
    )
    result_df = approx_monthly_reach(spark, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert {row[:4]: row[4] for row in result_df.collect()} == {
        row[:4]: approx_estimate(row[4]) for row in exact_rows
    }


def test_order_quantiles(spark, data_dir):
    amounts_by_month = dict(
        run_sql(data_dir, render_statement("monthly_order_amounts"))[1]
    )
    rows = approx_order_quantiles(spark, data_dir).collect()
    assert {row.order_month: row.order_count for row in rows} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for row in rows:
        sorted_amounts = amounts_by_month[row.order_month]
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(sorted_amounts, row[name]) + 1,
                bisect_right(sorted_amounts, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(sorted_amounts)) for rank in ranks)
                <= 0.001 * len(sorted_amounts) + 1
            )


def test_quantiles_of_many_large_amounts_are_exact_input_values(spark):
    row_count = 400_000
    base = Decimal("9" * 10 + "000000.01")
    amount = (lit(base) + col("id") * 7919 % row_count).cast("decimal(18,2)")
    orders = (
        spark.range(0, row_count, 1, 16)
        .select(lit(date(2026, 1, 9)), amount)
        .toDF("order_date", "order_amount")
    )
    row = sketches.estimate_order_quantiles(orders).first()
    for name, quantile in sketches.QUANTILES.items():
        assert (row[name] - base) % 1 == 0
        assert abs(int(row[name] - base) - quantile * row_count) <= 0.001 * row_count


def test_finds_heavy_hitter_followed_by_unique_keys(spark):
    key = when(col("id") < 500, -1).when(col("id") >= 99_501, -2).otherwise(col("id"))
    df = spark.range(0, 100_000, 1, 7).select(key.alias("key"))
    assert_same_rows(
        measures.find_heavy_hitters(df, "key", 0.005), [(-1, 500, 100_000)]
    )


def test_finds_global_heavy_hitter_when_other_keys_dominate_each_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(measures, "_MERGE_GROUPS", 8)
    local_hot_key = floor(col("id") / 10_000) * 100 + col("id") % 40
    key = (
        when(col("id") % 200 == 0, -1)
        .when(col("id") % 2 == 0, local_hot_key)
        .otherwise(-2 - col("id"))
    )
    df = spark.range(0, 400_000, 1, 40).select(key.cast("string").alias("group"))
    assert_same_rows(
        measures.find_heavy_hitters(df, "group", 0.005), [("-1", 2_000, 400_000)]
    )
    assert measures.find_heavy_hitters(df.limit(0), "group", 0.005).collect() == []


def test_profile_columns_treats_nan_as_null_and_null_rows_as_duplicates(spark):
    df = create_literal_df(
        spark,
        [(None, float("nan")), (None, float("nan")), ("", None)],
        "a string, b double",
    )
    assert_same_rows(
        measures.profile_columns(df),
        [("a", 1, "string", 2, 3, 2, 1), ("b", 2, "double", 3, 3, 2, 1)],
    )
