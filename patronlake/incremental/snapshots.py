"""Point-in-time profile snapshots, built from the data delivered by each snapshot date.

All snapshots are computed in a single build. Each fact is converted once into a contribution that is
valid from a `first` to a `last` snapshot, and each snapshot row is the sum of the contributions that
cover it. Snapshots are indexed from 0 in date order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    zeroifnull,
)

from patronlake.feeds import (
    CUSTOMERS,
    LOAD_DATE,
    ORDERS,
    PROFILE_FEEDS,
    TICKETS,
    WEB_EVENTS,
    Feed,
)
from patronlake.functions import money
from patronlake.functions.dates import date_desc_sort_key
from patronlake.functions.labels import activity_status, spend_segment
from patronlake.operators.dedup import build_sort_struct
from patronlake.operators.frames import explode_records, union_all
from patronlake.plans import silver
from patronlake.sources.archive import Archive
from patronlake.sources.warehouse import Warehouse

PROFILE_HISTORY = "profile_history"

LABEL_KINDS = {"SEGMENT": "customer_segment", "ACTIVITY": "customer_activity_status"}

_ADDITIVE_METRICS = (
    "accounts",
    "total_orders",
    "spend",
    "open_tickets_count",
    "web_events",
)

# Target task size in feed rows times snapshots. Spark would size tasks by the shuffled rows, before the explode.
_ROW_SNAPSHOTS_PER_TASK = 10_000_000


def backfill(warehouse: Warehouse, archive: Archive, days: Sequence[date]) -> DataFrame:
    """Overwrite the snapshot partition for each of the given days, leaving other partitions unchanged."""
    with warehouse.change() as change:
        return change.replace_partitions(
            PROFILE_HISTORY,
            build_profile_snapshots(archive, days),
            "snapshot_date",
            days,
        )


def build_profile_snapshots(archive: Archive, days: Sequence[date]) -> DataFrame:
    """Compute the main profile metrics and labels as of each of the given days."""
    days = sorted(set(days))

    def read_with_first_snapshot(feed: Feed) -> DataFrame:
        first_snapshot = sum((col(LOAD_DATE) > day).cast("int") for day in days)
        return (
            archive.until(days[-1])
            .deliveries(feed)
            .withColumn("first", first_snapshot)
            .drop(LOAD_DATE)
        )

    tickets = silver.clean_tickets(read_with_first_snapshot(TICKETS))
    events = read_with_first_snapshot(WEB_EVENTS)
    facts = union_all(
        [
            _order_contributions(read_with_first_snapshot(ORDERS)),
            _first_occurrences(
                tickets.filter(col("ticket_status") == "OPEN"),
                TICKETS,
                "open_tickets_count",
            ),
            _first_occurrences(events, WEB_EVENTS, "web_events"),
            tickets.select(
                "customer_id", "first", col("ticket_date").alias("last_activity")
            ),
            events.select(
                "customer_id", "first", col("event_date").alias("last_activity")
            ),
        ]
    )
    accounts = silver.clean_customers(read_with_first_snapshot(CUSTOMERS)).select(
        "customer_id", "first", lit(1).alias("accounts")
    )
    spend = money.published(col("spend"))
    snapshot_date = lit(days)[col("snapshot")]
    feed_row_count = union_all(
        read_with_first_snapshot(feed).select("first") for feed in PROFILE_FEEDS
    ).count()
    num_partitions = max(feed_row_count * len(days) // _ROW_SNAPSHOTS_PER_TASK, 2)
    return (
        union_all([accounts, facts.filter(isnotnull("customer_id"))])
        .groupBy(
            "customer_id", "first", coalesce("last", lit(len(days) - 1)).alias("last")
        )
        .agg(*_metric_aggregations())
        # Repartition by customer before the explode so the per-snapshot aggregation needs no further shuffle.
        .repartition(num_partitions, "customer_id")
        .withColumn("snapshot", explode(sequence("first", "last")))
        .groupBy("customer_id", "snapshot")
        .agg(*_metric_aggregations())
        .filter(col("accounts") > 0)
        .select(
            snapshot_date.alias("snapshot_date"),
            "customer_id",
            zeroifnull("total_orders").alias("total_orders"),
            spend.alias("total_spend"),
            zeroifnull("open_tickets_count").alias("open_tickets_count"),
            zeroifnull("web_events").alias("web_events"),
            spend_segment(spend).alias("customer_segment"),
            activity_status(datediff(snapshot_date, "last_activity")).alias(
                "customer_activity_status"
            ),
        )
    )


def count_label_transitions(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Count customers per label transition between consecutive snapshots.

    Customers are never removed from the profile table, so one with no earlier row transitions from NEW.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    transitions = explode_records(
        {
            "label_kind": kind,
            "from_label": col(f"previous_{label}"),
            "to_label": col(label),
        }
        for kind, label in LABEL_KINDS.items()
    )
    return (
        snapshots.filter(isnotnull("customer_id") & col("snapshot_date").isin(*days))
        .withColumns(
            {
                f"previous_{label}": lag(label, 1, "NEW").over(customer_window)
                for label in LABEL_KINDS.values()
            }
        )
        .filter(col("snapshot_date") > min(days))
        .select("snapshot_date", transitions)
        .groupBy("snapshot_date", "label_kind", "from_label", "to_label")
        .agg(F.count("*").alias("customers"))
    )


def _order_contributions(orders: DataFrame) -> DataFrame:
    """Return each active order version's contribution, valid until the next snapshot with a new row for that order."""
    value_columns = ORDERS.columns[1:]
    order_window = Window.partitionBy("order_id").orderBy("first")
    versions = (
        orders.filter(silver.has_valid_amount())
        .groupBy("order_id", "first")
        .agg(
            F.min(
                build_sort_struct([date_desc_sort_key("order_date")], value_columns)
            ).alias("best")
        )
        .withColumns(
            {
                "best": F.min("best").over(order_window),
                "last": lead("first").over(order_window) - 1,
            }
        )
        .select(
            "order_id", "first", "last", *(f"best.{name}" for name in value_columns)
        )
    )
    return silver.active_orders(versions).select(
        "customer_id",
        "first",
        "last",
        isnotnull("order_id").cast("int").alias("total_orders"),
        col("order_amount").alias("spend"),
        col("order_date").alias("last_activity"),
    )


def _first_occurrences(rows: DataFrame, feed: Feed, count: str) -> DataFrame:
    return (
        rows.filter(isnotnull(feed.id_column))
        .groupBy("customer_id", feed.id_column)
        .agg(F.min("first").alias("first"))
        .select("customer_id", "first", lit(1).alias(count))
    )


def _metric_aggregations() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _ADDITIVE_METRICS),
        F.max("last_activity").alias("last_activity"),
    ]
