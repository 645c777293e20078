"""Predefined report queries over the archive in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.analytics import (
    activity,
    journeys,
    marketing,
    payments,
    service,
    sketches,
)
from patronlake.feeds import TICKETS
from patronlake.operators.pivot import unpivot_counts, pivot_distinct
from patronlake.period import REPORT_DATE, month_start
from patronlake.plans import silver
from patronlake.plans.lineage import plan_tables
from patronlake.sources.archive import Archive
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import open_warehouse


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as settled, unpaid, underpaid or overpaid, and report payments with no matching order."""
    tables = plan_tables(spark, data_dir)
    return payments.reconcile_orders(
        tables.read(T.SILVER_ORDERS), tables.read(T.SILVER_PAYMENTS)
    )


def payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts by status, net amount paid and last payment date per customer."""
    tables = plan_tables(spark, data_dir)
    return payments.payment_metrics(
        tables.read(T.SILVER_ORDERS), tables.read(T.SILVER_PAYMENTS)
    )


def ticket_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's current status, time to resolution and reopened flag."""
    return service.ticket_lifecycle(
        silver.clean_tickets(Archive(spark, data_dir).deliveries(TICKETS))
    )


def ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of raised, settled, reopened and outstanding tickets per category."""
    return service.compute_ticket_backlog(
        silver.clean_tickets(Archive(spark, data_dir).deliveries(TICKETS))
    )


def open_ticket_queue(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank open tickets within each category by customer spend, then by ticket age."""
    tables = plan_tables(spark, data_dir)
    lifecycle = materialize(ticket_lifecycle(spark, data_dir))
    return service.build_open_ticket_queue(
        lifecycle, tables.keep(T.SILVER_ORDERS_ACTIVE), tables.customer_value(), as_of
    )


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timeline of each customer's orders and tickets, with running spend."""
    tables = plan_tables(spark, data_dir)
    lifecycle = materialize(ticket_lifecycle(spark, data_dir))
    return service.build_customer_timeline(
        tables.read(T.SILVER_CUSTOMERS_DEDUP),
        tables.keep(T.SILVER_ORDERS_ACTIVE),
        lifecycle,
    )


def campaign_audiences(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return the mailing lists for re-engaging dormant customers and rewarding VIPs."""
    profile = plan_tables(spark, data_dir, as_of).read(T.PROFILE)
    return marketing.write_audiences(open_warehouse(spark, warehouse_dir), profile)


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    tables = plan_tables(spark, data_dir)
    buyers = marketing.buyers(
        tables.read(T.SILVER_CUSTOMERS_DEDUP), tables.read(T.GOLD_ORDERS)
    )
    return marketing.compute_rfm_scores(materialize(buyers), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-order cohort."""
    tables = plan_tables(spark, data_dir)
    return marketing.cohort_retention(
        tables.read(T.SILVER_CUSTOMERS_DEDUP), tables.read(T.SILVER_ORDERS_ACTIVE)
    )


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers at each funnel step (product view, cart, order) per month and channel."""
    tables = plan_tables(spark, data_dir)
    return journeys.engagement_funnel(
        tables.read(T.SILVER_WEB_EVENTS), tables.read(T.SILVER_ORDERS_ACTIVE)
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each active order to the channel of the customer's latest web activity as of the order date."""
    tables = plan_tables(spark, data_dir)
    return journeys.attribute_last_touch(
        tables.read(T.SILVER_WEB_EVENTS), tables.keep(T.SILVER_ORDERS_ACTIVE)
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's cart dates that were not followed by an order within a week."""
    inputs = (T.SILVER_CUSTOMERS_DEDUP, T.SILVER_WEB_EVENTS, T.SILVER_ORDERS_ACTIVE)
    return journeys.abandoned_carts(
        *map(plan_tables(spark, data_dir).read, inputs), as_of
    )


def activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity periods and the gaps between them, using a 90-day inactivity threshold."""
    return activity.activity_spells(_load_activity_days(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, months: int = 24
) -> DataFrame:
    """Count daily, 30-day and 90-day active customers for every day of the last `months` calendar months."""
    activity_days = _load_activity_days(spark, data_dir)
    return activity.rolling_active_customers(
        activity_days, month_start(as_of, months - 1), as_of
    )


def discovered_event_pivot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a dynamic pivot of event counts by event type and channel, and return the stored table unpivoted."""
    events = plan_tables(spark, data_dir).read(T.SILVER_WEB_EVENTS)
    pivoted, column_mapping = pivot_distinct(
        events, "customer_id", "event_id", ["event_type", "channel"]
    )
    with open_warehouse(spark, warehouse_dir).change() as change:
        stored_tables = change.replace("event_pivot", pivoted), change.replace(
            "event_pivot_legend", column_mapping
        )
    return unpivot_counts(*stored_tables, "event_count")


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers per month and channel."""
    daily = sketches.daily_reach(plan_tables(spark, data_dir).read(T.SILVER_WEB_EVENTS))
    return sketches.estimate_monthly_reach(
        open_warehouse(spark, warehouse_dir).replace(sketches.DAILY_REACH, daily)
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amounts per month."""
    return sketches.estimate_order_quantiles(
        plan_tables(spark, data_dir).read(T.SILVER_ORDERS_ACTIVE)
    )


def _load_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.get_activity_days(
        *map(plan_tables(spark, data_dir).read, activity.ACTIVITY_INPUTS)
    )
