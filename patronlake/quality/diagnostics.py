"""Row-level diagnostics for failed checks, for the teams that own the source systems."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from patronlake import tables as T
from patronlake.feeds import ORDERS, PAYMENTS, TICKETS, WEB_EVENTS, Feed
from patronlake.functions import money
from patronlake.functions.dates import date_desc_sort_key
from patronlake.functions.labels import spend_segment
from patronlake.functions.text import trimmed, upper_trimmed
from patronlake.operators.dedup import flag_best
from patronlake.operators.frames import (
    explode_records,
    fill_missing_labels,
    union_with_labels,
)
from patronlake.operators.joins import lookup
from patronlake.plans import silver
from patronlake.plans.gold import CHANNEL_COUNTS, EVENT_TYPE_COUNTS, TICKET_COUNT_SPEC
from patronlake.sources.scratch import materialize

DISPOSITIONS = (
    "INVALID_AMOUNT",
    "SUPERSEDED",
    "NO_STATUS",
    "CANCELLED",
    "UNKNOWN_CUSTOMER",
    "COUNTED",
)


def orphans(child_df: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Return the child rows with no matching parent key, each with a `reason`. Parent keys must be unique.

    The reason is NULL_KEY, PADDED_KEY if the trimmed key matches a parent, or otherwise UNKNOWN_KEY. It is
    computed once per distinct key and materialised, so that Spark knows if the lookup is small enough to broadcast.
    """
    parents = parent_keys.select(key)
    unmatched_keys = (
        child_df.select(key).dropna().distinct().join(parents, key, "left_anti")
    )
    reasons = unmatched_keys.join(
        parents.toDF("_parent"), trimmed(key) == col("_parent"), "left"
    ).select(
        key,
        when(isnull("_parent"), "UNKNOWN_KEY").otherwise("PADDED_KEY").alias("reason"),
    )
    reason = when(isnull(key), "NULL_KEY").otherwise(col("reason"))
    classified_df = lookup(child_df, materialize(reasons), [key]).select(
        *child_df.columns, reason.alias("reason")
    )
    return classified_df.filter(isnotnull("reason"))


def find_orphan_rows(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    tickets: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Find silver orders, tickets and events with no matching customer, and payments with no matching order."""

    def select_child_columns(df: DataFrame, feed: Feed, key: str) -> DataFrame:
        return df.select(feed.id_column, key, feed.date_column).toDF(
            "child_id", "parent_key", "row_date"
        )

    def find_unmatched(
        children: dict[str, DataFrame], parent: DataFrame, key: str
    ) -> DataFrame:
        return orphans(
            union_with_labels("child_table", children),
            parent.select(key).toDF("parent_key"),
            "parent_key",
        )

    customer_children = {
        T.SILVER_ORDERS: select_child_columns(orders, ORDERS, "customer_id"),
        T.SILVER_TICKETS: select_child_columns(tickets, TICKETS, "customer_id"),
        T.SILVER_WEB_EVENTS: select_child_columns(events, WEB_EVENTS, "customer_id"),
    }
    order_children = {
        T.SILVER_PAYMENTS: select_child_columns(payments, PAYMENTS, "order_id")
    }
    return find_unmatched(customer_children, customers, "customer_id").unionByName(
        find_unmatched(order_children, orders, "order_id")
    )


def count_mismatches(
    ticket_metrics: DataFrame, engagement_metrics: DataFrame
) -> DataFrame:
    """Find customers whose ticket or event totals do not reconcile with their breakdowns."""

    def sum_columns(columns: Iterable[str]) -> Column:
        return sum(map(col, columns))

    def build_comparisons(
        metrics: DataFrame, **count_pairs: tuple[Column, Column]
    ) -> DataFrame:
        return metrics.select(
            explode_records(
                {
                    "check_name": name,
                    "customer_id": col("customer_id"),
                    "left_count": left,
                    "right_count": right,
                }
                for name, (left, right) in count_pairs.items()
            )
        )

    tickets = build_comparisons(
        ticket_metrics,
        statuses_sum_to_total=(
            col("ticket_counts"),
            sum_columns(TICKET_COUNT_SPEC.by_label),
        ),
    )
    events = build_comparisons(
        engagement_metrics,
        types_sum_to_total=(col("web_events"), sum_columns(EVENT_TYPE_COUNTS)),
        types_match_channels=(
            sum_columns(EVENT_TYPE_COUNTS),
            sum_columns(CHANNEL_COUNTS),
        ),
    )
    return tickets.unionByName(events).filter(col("left_count") != col("right_count"))


def classify_order_dispositions(
    raw_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add a disposition (`fate`) to each raw order row: the first rule that excludes it from spend, or COUNTED."""
    df = raw_orders.withColumn(
        "_valid", coalesce(silver.has_valid_amount(), lit(False))
    )
    customer_keys = customers.select("customer_id", lit(True).alias("_known"))
    df = lookup(df, customer_keys, ["customer_id"]).select(*df.columns, "_known")
    df = flag_best(
        df, ["order_id", "_valid"], date_desc_sort_key("order_date"), flag="_kept"
    )
    disposition = (
        when(~col("_valid"), "INVALID_AMOUNT")
        .when(~col("_kept"), "SUPERSEDED")
        .when(isnull("order_status"), "NO_STATUS")
        .when(~silver.counts_as_spend(upper_trimmed("order_status")), "CANCELLED")
        .when(isnull("_known"), "UNKNOWN_CUSTOMER")
        .otherwise("COUNTED")
    )
    return df.select(*raw_orders.columns, disposition.alias("fate"))


def summarize_dispositions(classified_orders: DataFrame) -> DataFrame:
    """Return the row count and total amount for each of the six dispositions, which cover the whole feed."""
    totals = classified_orders.groupBy("fate").agg(
        count("*").alias("row_count"), money.total("order_amount").alias("amount")
    )
    return fill_missing_labels(totals, "fate", DISPOSITIONS)


def compute_recoverable_spend(
    profile: DataFrame, order_metrics: DataFrame
) -> DataFrame:
    """Compute the orders and spend each customer would gain if customer ids on orders were trimmed and upper-cased.

    An id that already matches a customer is not reassigned. This uses the gold table,
    which has one row for every raw variant of an id.
    """
    unmatched_metrics = (
        order_metrics.filter(col("customer_id") != upper_trimmed("customer_id"))
        .join(profile, "customer_id", "left_anti")
        .groupBy(upper_trimmed("customer_id").alias("customer_id"))
        .agg(
            F.sum("total_orders").alias("lost_orders"),
            F.sum(money.to_exact_decimal(col("total_spend"))).alias("lost"),
        )
    )
    return unmatched_metrics.join(profile, "customer_id").select(
        "customer_id",
        "lost_orders",
        money.published(col("lost")).alias("lost_spend"),
        "customer_segment",
        spend_segment(money.to_exact_decimal(col("total_spend")) + col("lost")).alias(
            "repaired_segment"
        ),
    )
