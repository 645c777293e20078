"""Tests for the main physical plans, as they would run on data too large to broadcast."""

import re

import pytest

from patronlake import tables as T
from patronlake.incremental.snapshots import build_profile_snapshots
from patronlake.period import REPORT_DATE, month_ends
from patronlake.plans.lineage import PlannedTables, plan_tables
from patronlake.registry import discover_queries
from patronlake.sources.archive import Archive

FORBIDDEN_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|SinglePartition"
)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_profile_scans_each_feed_once_and_joins_without_extra_shuffles(
    spread_spark, small_dir, plan_of
):
    plan = plan_of(plan_tables(spread_spark, small_dir).read(T.PROFILE))
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (4, 7)
    assert not re.search(f"{FORBIDDEN_PLAN_PATTERN}|Expand|Window|Broadcast", plan)
    assert (
        "ReadSchema: struct<event_id:string,customer_id:string,event_date:date>" in plan
    )
    assert "GreaterThanOrEqual(order_amount,0.00)" in plan


def test_load_date_filter_is_pushed_down_to_scans(spark, small_dir, plan_of):
    plan = plan_of(
        PlannedTables(Archive(spark, small_dir).until(REPORT_DATE)).read(T.PROFILE)
    )
    assert plan.count("LessThanOrEqual(load_date,2026-06-30)") == 4


def test_scan_count_does_not_grow_with_snapshot_count(spread_spark, small_dir, plan_of):
    plan = plan_of(
        build_profile_snapshots(
            Archive(spread_spark, small_dir), month_ends(REPORT_DATE, 24)
        )
    )
    assert count_operators(plan, "Scan parquet") == 6
    assert not re.search(f"{FORBIDDEN_PLAN_PATTERN}|Join", plan)


@pytest.mark.parametrize(
    "name",
    [
        "abandoned_carts",
        "activity_spells",
        "cohort_retention",
        "count_mismatches",
        "delivery_monitor",
        "duplicate_keys",
        "engagement_funnel",
        "infer_column_types",
        "order_payment_reconciliation",
        "payment_metrics",
        "rolling_active_customers",
        "sql_revenue_rollup",
        "ticket_lifecycle",
    ],
)
def test_report_plans_avoid_unscalable_operators_and_python_udfs(
    spread_spark, small_dir, plan_of, name
):
    assert not re.search(
        FORBIDDEN_PLAN_PATTERN,
        plan_of(discover_queries()[name](spread_spark, small_dir)),
    )
