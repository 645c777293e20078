"""Tests for the cleaning and metric rules, using small synthetic inputs and explicit expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from patronlake import tables as T
from patronlake.feeds import CUSTOMERS, ORDERS, TICKETS, WEB_EVENTS
from patronlake.plans import gold, silver
from patronlake.plans.lineage import PlannedTables, plan_tables
from patronlake.sources.archive import Archive
from tests.archives import (
    days_ago,
    customer,
    make_event,
    make_feed_df,
    make_order,
    make_ticket,
    write_archive,
)
from tests.compare import assert_same_rows


@pytest.fixture
def active(spark):
    return lambda *rows: silver.active_orders(
        silver.dedup_orders(make_feed_df(spark, ORDERS, list(rows)))
    )


def test_clean_customers_is_idempotent(spark):
    raw = customer(
        " C1 ",
        first_name="  ",
        email=" Ana@Shop.TEST",
        phone=None,
        state="süd ",
        customer_status=" new",
    )
    cleaned_df = silver.clean_customers(make_feed_df(spark, CUSTOMERS, [raw]))
    assert_same_rows(
        cleaned_df,
        [("C1", "", "Lee", "ana@shop.test", "UNKNOWN", "SÜD", days_ago(700), "NEW")],
    )
    assert_same_rows(silver.clean_customers(cleaned_df), cleaned_df)


def test_dedup_customers_keeps_entire_row_with_latest_registration_date(spark):
    versions = [
        customer("C1 ", first_name="Zed", email=None, registration_date=days_ago(1)),
        customer("C1", first_name=None, registration_date=days_ago(1)),
        customer("C1", first_name="Abe", registration_date=days_ago(2)),
        customer("C1", first_name="Abe", registration_date=None),
        customer("c1"),
    ]
    deduplicated_df = silver.dedup_customers(
        silver.clean_customers(make_feed_df(spark, CUSTOMERS, versions))
    )
    assert_same_rows(
        deduplicated_df["customer_id", "first_name", "email"],
        [("C1", "Zed", None), ("c1", "Ana", "ana@shop.test")],
    )


def test_invalid_amounts_are_dropped_before_deduplication(active):
    order_versions = [
        make_order("fixed", "9", order_date=days_ago(5)),
        make_order("fixed", "-5"),
    ]
    orders = active(make_order("zero", "0"), make_order("none", None), *order_versions)
    assert_same_rows(
        orders["order_id", "order_amount"],
        [("zero", Decimal(0)), ("fixed", Decimal(9))],
    )


def test_cancelled_orders_are_dropped_after_deduplication(active):
    orders = active(
        make_order("cancelled", order_date=days_ago(5)),
        make_order("cancelled", order_status=" cancelled"),
        make_order("unknown", order_status=None),
        make_order("pending", order_status="pending"),
    )
    assert_same_rows(orders["order_id", "order_status"], [("pending", "PENDING")])


def test_null_order_id_counts_toward_spend_but_not_order_count(active):
    metrics = gold.order_metrics(
        active(
            make_order(None, "1"),
            make_order("O1", "2"),
            make_order("O2", customer_id=None),
        )
    )
    assert_same_rows(metrics, [("C1", 1, 3.0, 1.5, days_ago(1), days_ago(1))])


def test_max_amounts_sum_without_overflow(active):
    metrics = gold.order_metrics(
        active(*(make_order(f"O{n}", "9" * 16 + ".99") for n in range(20)))
    ).first()
    assert (metrics.total_spend, metrics.average_order_value) == (2e17, 1e16)


def test_ticket_is_counted_once_in_total_and_once_per_status(spark):
    rows = [
        make_ticket(),
        make_ticket(),
        make_ticket(ticket_status="resolved"),
        make_ticket(None, ticket_date=days_ago(9)),
    ]
    metrics = gold.ticket_metrics(
        silver.clean_tickets(make_feed_df(spark, TICKETS, rows))
    )
    assert_same_rows(metrics, [("C1", 1, days_ago(9), days_ago(1), 1, 0, 1)])


def test_unknown_event_type_is_counted_only_in_total(spark):
    metrics = gold.engagement_metrics(
        make_feed_df(
            spark, WEB_EVENTS, [make_event(), make_event("E2", event_type="WISH")]
        )
    )
    assert_same_rows(
        metrics, [("C1", 2, days_ago(1), days_ago(1), 0, 1, 0, 0, 0, 0, 0, 2)]
    )


def test_profile_computes_spend_segment_and_activity_status(spark, tmp_path):
    data_dir = write_archive(
        tmp_path,
        customers=[
            customer(customer_id)
            for customer_id in ("even", "odd", "cancels", " padded ", "asks", None)
        ],
        orders=[
            make_order("O1", "0.12", customer_id="even"),
            make_order("O2", "0.13", customer_id="even"),
            make_order("O3", "50000.01", customer_id="odd", order_date=days_ago(366)),
            make_order("O4", "50000.02", customer_id="odd", order_date=days_ago(400)),
            make_order("O5", customer_id="cancels", order_status="CANCELLED"),
            make_order("O6", customer_id=" padded "),
            make_order("O7", customer_id=None),
        ],
        tickets=[
            make_ticket(
                customer_id="asks", ticket_status="CLOSED", ticket_date=days_ago(91)
            )
        ],
    )
    columns = (
        "customer_id",
        "total_spend",
        "average_order_value",
        "customer_segment",
        "customer_activity_status",
    )
    assert_same_rows(
        plan_tables(spark, data_dir).read(T.PROFILE).select(*columns),
        [
            ("even", 0.25, 0.12, "OCCASIONAL", "ACTIVE"),
            ("odd", 100000.03, 50000.02, "VIP", "CHURNED"),
            ("cancels", 0.0, 0.0, "OCCASIONAL", "NO_ACTIVITY"),
            ("padded", 0.0, 0.0, "OCCASIONAL", "NO_ACTIVITY"),
            ("asks", 0.0, 0.0, "OCCASIONAL", "DORMANT"),
            (None, 0.0, 0.0, "OCCASIONAL", "NO_ACTIVITY"),
        ],
    )


def test_profile_as_of_date_defaults_to_today(spark, tmp_path):
    event = make_event(event_date=date.today() - timedelta(days=200))
    tables = PlannedTables(
        Archive(
            spark, write_archive(tmp_path, customers=[customer()], web_events=[event])
        )
    )
    assert tables.read(T.PROFILE).first().customer_activity_status == "DORMANT"
