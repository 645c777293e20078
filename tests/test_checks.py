"""Tests that every data quality check type, and every check in the suite, fails on synthetic invalid rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from patronlake import tables as T
from patronlake.feeds import FEEDS
from patronlake.operators.frames import create_literal_df
from patronlake.quality import checks as kinds
from patronlake.quality import suite
from patronlake.sources.warehouse import MissingTableError


def violations(spark, checks, **tables) -> dict[str, int]:
    rows = kinds.run_checks(spark, checks, tables).collect()
    assert len(rows) == len(checks) and all(
        row.passed == (row.violations == 0) for row in rows
    )
    return {row.check_name: row.violations for row in rows}


def test_row_checks_count_violations_and_allow_nulls_by_default(spark):
    earlier_date = date(2026, 1, 1)
    later_date = date(2026, 1, 2)
    rows = [
        ("a", 4.0, 2.0, 2.0, earlier_date, earlier_date),
        ("B", -1.0, 0.0, -3.0, later_date, earlier_date),
        ("a", 4.0, 1.0, 4.02, earlier_date, later_date),
        (None,) * 6,
    ]
    df = create_literal_df(
        spark,
        rows,
        "label string, total double, n double, mean double, first date, last date",
    )
    checks = [
        kinds.not_null("t", "not_null", "label"),
        kinds.lowercase("t", "lowercase", "label"),
        kinds.accepted_values("t", "accepted", "label", ["a"]),
        kinds.accepted_values(
            "t", "accepted_and_present", "label", ["a"], allow_null=False
        ),
        kinds.forbidden_value("t", "forbidden", "label", "a"),
        kinds.forbidden_value("t", "absent", "label", "b"),
        kinds.non_negative("t", "non_negative", ["total", "n", "mean"]),
        kinds.ratio("t", "ratio", "mean", "total", "n", 0.01),
        kinds.parts_sum("t", "parts", "total", ["n", "mean"]),
        kinds.ordered_dates("t", "ordered", "first", "last"),
        kinds.implication(
            "t", "implied", ["n", "total"], col("n") == 0, col("total") == 0
        ),
    ]
    expected_overrides = {
        "accepted_and_present": 2,
        "forbidden": 2,
        "absent": 0,
        "parts": 2,
    }
    assert (
        violations(spark, checks, t=df)
        == {check.name: 1 for check in checks} | expected_overrides
    )


def test_key_and_table_checks(spark):
    child_df = create_literal_df(
        spark, zip(["a", "a", "a", "b", " a", " a", None, None]), "key string"
    )
    parent_df = create_literal_df(spark, zip(["a", "a", "b", "c", None]), "key string")
    checks = [
        kinds.unique("child", "key", "repeated"),
        kinds.foreign_key("child", "orphans", "key", "parent"),
        kinds.not_empty("child", "has_rows"),
        kinds.not_empty("empty", "has_none"),
        kinds.same_row_count("parent", "differs", "child"),
        kinds.no_more_rows_than("child", "grew", "parent"),
        kinds.no_more_rows_than("parent", "shrank", "child"),
        kinds.required_columns("child", ["key", "x", "y"], "lacks"),
    ]
    expected = dict(
        zip((check.name for check in checks), (3, 4, 0, 1, 3, 3, 0, 2), strict=True)
    )
    assert (
        violations(
            spark, checks, child=child_df, parent=parent_df, empty=child_df.limit(0)
        )
        == expected
    )


def test_missing_table_or_column_fails_only_dependent_checks(spark):
    checks = [
        kinds.not_empty("absent", "a"),
        kinds.unique("absent", "id", "b"),
        kinds.not_null("t", "c", "absent"),
        kinds.foreign_key("t", "d", "id", "absent"),
        kinds.same_row_count("absent", "e", "t"),
        kinds.required_columns("absent", ["x", "y"], "f"),
        kinds.unique("t", "id", "g"),
    ]
    assert violations(spark, checks, t=spark.range(5)) == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 1,
        "e": 5,
        "f": 2,
        "g": 0,
    }


def test_all_41_checks_can_fail(spark):
    def make_duplicate_rows(**column_exprs):
        return spark.range(2).selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )

    null_expr = "string(NULL)"
    ticket_columns = (
        "open_tickets_count",
        "resolved_tickets_count",
        "closed_tickets_count",
        "ticket_counts",
    )
    event_columns = (
        "cart_events",
        "login_events",
        "page_view_events",
        "product_view_events",
        "search_events",
    )
    invalid_df = make_duplicate_rows(
        customer_id=null_expr,
        order_id=null_expr,
        email="'A'",
        phone=null_expr,
        customer_status="'X'",
        ticket_status="'X'",
        order_status="'CANCELLED'",
        **dict.fromkeys(
            (
                "order_amount",
                "total_spend",
                "web_events",
                *ticket_columns,
                *event_columns,
            ),
            -1,
        ),
        total_orders=1,
        average_order_value=5,
    )
    profile_df = make_duplicate_rows(
        **dict.fromkeys(
            ("customer_id", "customer_segment", "customer_activity_status"), null_expr
        ),
        total_orders=0,
        total_spend=-1,
        average_order_value=0,
        first_order_date="DATE '2026-01-02'",
        last_order_date="DATE '2026-01-01'",
    )
    tables = {
        **{feed.source_table: invalid_df for feed in FEEDS},
        **dict.fromkeys(T.BRONZE_TABLES, invalid_df.limit(0)),
        **dict.fromkeys((*T.SILVER_TABLES, *T.GOLD_TABLES), invalid_df),
        T.PROFILE: profile_df.union(profile_df),
    }
    report = kinds.run_checks(spark, suite.all_checks(), tables).collect()
    assert len({(row.table_name, row.check_name) for row in report}) == 41
    assert [row for row in report if row.passed] == []


def test_check_warehouse_raises_when_warehouse_is_missing(warehouse):
    with pytest.raises(MissingTableError, match="no warehouse"):
        suite.check_warehouse(warehouse, suite.product_checks())
