"""The gold layer: orders, tickets and web events aggregated per customer.

Customer ids are not normalized. A whitespace-padded or unknown id gets its own row, and null ids are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from patronlake.functions import money
from patronlake.operators.tally import DistinctCountSpec

TICKET_COUNT_SPEC = DistinctCountSpec(
    key="customer_id",
    item="ticket_id",
    day="ticket_date",
    total="ticket_counts",
    first_day="first_ticket_date",
    last_day="last_ticket_date",
    by_label={
        "resolved_tickets_count": ("ticket_status", "RESOLVED"),
        "closed_tickets_count": ("ticket_status", "CLOSED"),
        "open_tickets_count": ("ticket_status", "OPEN"),
    },
)

# Map each output column to the (column, value) it counts. WEB uses a longer name because web_events is the total.
EVENT_TYPE_COUNTS = {
    "cart_events": ("event_type", "CART"),
    "login_events": ("event_type", "LOGIN"),
    "page_view_events": ("event_type", "PAGE_VIEW"),
    "product_view_events": ("event_type", "PRODUCT_VIEW"),
    "search_events": ("event_type", "SEARCH"),
}
CHANNEL_COUNTS = {
    "email_events": ("channel", "EMAIL"),
    "mobile_events": ("channel", "MOBILE"),
    "web_channel_events": ("channel", "WEB"),
}

EVENT_COUNT_SPEC = DistinctCountSpec(
    key="customer_id",
    item="event_id",
    day="event_date",
    total="web_events",
    first_day="first_event_date",
    last_day="last_event_date",
    by_label=EVENT_TYPE_COUNTS | CHANNEL_COUNTS,
)


def order_metrics(active_orders: DataFrame) -> DataFrame:
    """Compute order count, total spend, average order value and first and last order dates per customer.

    Active orders are unique by order id, so a plain count equals the distinct count.
    """
    return (
        active_orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("total_orders"),
            money.total("order_amount").alias("total_spend"),
            money.mean("order_amount").alias("average_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def ticket_metrics(tickets: DataFrame) -> DataFrame:
    """Compute distinct ticket counts (total and by status) and first and last ticket dates per customer."""
    return TICKET_COUNT_SPEC.count(tickets)


def engagement_metrics(events: DataFrame) -> DataFrame:
    """Compute distinct event counts (total, by type and by channel) and first and last event dates per customer."""
    return EVENT_COUNT_SPEC.count(events)
