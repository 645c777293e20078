"""Predefined queries that replay the archive in `data_dir` through a streaming job.

Each job receives the archive in several chunks and is restarted between them. Each query returns
the job's final output table.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.feeds import ORDERS, PAYMENTS, PROFILE_FEEDS, TICKETS, WEB_EVENTS, Feed
from patronlake.period import REPORT_DATE
from patronlake.plans.lineage import plan_tables
from patronlake.sources.archive import Archive
from patronlake.sources.scratch import materialize, create_scratch_folder
from patronlake.sources.warehouse import Warehouse, open_warehouse
from patronlake.streaming import customers, events, orders
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.replay import StreamJob, replay


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned web events with duplicate rows removed."""
    return _replay_into_warehouse(
        spark, data_dir, [WEB_EVENTS], events.ingest_events
    ).read(events.DISTINCT_EVENTS)


def stream_engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incrementally computed engagement metrics for each customer."""
    return _replay_into_warehouse(
        spark, data_dir, [WEB_EVENTS], events.maintain_engagement
    ).read(T.GOLD_ENGAGEMENT)


def stream_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct event and customer counts per day and channel, for rows at most a week late."""
    return _replay_into_warehouse(
        spark, data_dir, [WEB_EVENTS], events.count_daily_traffic
    ).read(events.DAILY_TRAFFIC)


def stream_order_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order metrics for each customer, with corrections and cancellations applied."""
    return _replay_into_warehouse(
        spark, data_dir, [ORDERS], orders.maintain_order_metrics
    ).read(T.GOLD_ORDERS)


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the payment state of each active order: ON_TIME, LATE, OVERDUE or WAITING."""
    job = partial(orders.match_payments, as_of=as_of)
    return _replay_into_warehouse(spark, data_dir, [ORDERS, PAYMENTS], job).read(
        orders.PAYMENT_STATES
    )


def stream_vip_ticket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each VIP or high-value customer ticket that was ever seen as open."""
    job = partial(
        customers.alert_on_tickets,
        profile=materialize(plan_tables(spark, data_dir).customer_value()),
    )
    return _replay_into_warehouse(spark, data_dir, [TICKETS], job).read(
        customers.TICKET_ALERTS
    )


def stream_customer_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the customer profile, built from scratch by streaming the four feeds."""
    job = partial(customers.maintain_profile, as_of=as_of)
    return _replay_into_warehouse(spark, data_dir, PROFILE_FEEDS, job).read(T.PROFILE)


def _replay_into_warehouse(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], job: StreamJob
) -> Warehouse:
    warehouse = open_warehouse(spark)
    replay(
        Archive(spark, data_dir),
        feeds,
        job,
        Inbox(spark, create_scratch_folder(spark, "inbox")),
        warehouse,
    )
    return warehouse
