"""The customer profile: one row per customer with identity, metrics, spend segment and activity status.

All four inputs are unique by customer id, so the joins have no fan-out or skew, and inputs that were
just aggregated on that key are joined without another shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, zeroifnull

from patronlake.functions import money
from patronlake.functions.dates import days_before
from patronlake.functions.labels import activity_status, spend_segment
from patronlake.rules import (
    SEGMENTS,
    STANDARD_ACTIVITY,
    STRICT_ACTIVITY,
    RecencyRule,
    SpendBands,
)
from patronlake.tables import PROFILE_DATA_DICTIONARY

LAST_DATE_COLUMNS = ("last_order_date", "last_ticket_date", "last_event_date")

_COUNT_COLUMNS = (
    "total_orders",
    "open_tickets_count",
    "resolved_tickets_count",
    "closed_tickets_count",
    "web_events",
)


def customer_profile(
    customers: DataFrame,
    order_metrics: DataFrame,
    ticket_metrics: DataFrame,
    engagement_metrics: DataFrame,
    as_of: date | None = None,
    *,
    bands: SpendBands = SEGMENTS,
    recency: RecencyRule = STANDARD_ACTIVITY,
) -> DataFrame:
    """Build the customer profile for `as_of` (default: today), with its data dictionary as column comments.

    Every customer has a row, with zeros where they have no activity. Metrics with no matching
    customer are dropped.
    """
    spend = money.published(col("total_spend"))
    profile = _add_recency_columns(
        customers, order_metrics, ticket_metrics, engagement_metrics, as_of=as_of
    ).withColumns(
        {
            **{name: zeroifnull(name) for name in _COUNT_COLUMNS},
            "total_spend": spend,
            "average_order_value": money.round_to_cents(col("average_order_value")),
            "customer_segment": spend_segment(spend, bands),
            "customer_activity_status": activity_status(
                col("days_since_activity"), recency
            ),
        }
    )
    return profile.select(
        *(
            col(name).alias(name, metadata={"comment": comment})
            for name, comment in PROFILE_DATA_DICTIONARY.items()
        )
    )


def strict_profile(
    customers: DataFrame,
    order_metrics: DataFrame,
    ticket_metrics: DataFrame,
    engagement_metrics: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build the 16-column strict profile, where customer_status holds the 30/90-day activity status."""
    profile = customer_profile(
        customers,
        order_metrics,
        ticket_metrics,
        engagement_metrics,
        as_of,
        recency=STRICT_ACTIVITY,
    )
    comment = (
        "Recency of the latest order, ticket or event: ACTIVE, AT_RISK or INACTIVE."
    )
    return (
        profile.withColumn("customer_status", col("customer_activity_status"))
        .withMetadata("customer_status", {"comment": comment})
        .drop("customer_activity_status")
    )


def compute_activity_recency(
    customers: DataFrame,
    order_metrics: DataFrame,
    ticket_metrics: DataFrame,
    engagement_metrics: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return each customer's last activity date, days since activity and status under both activity rules."""
    days_since_activity = col("days_since_activity")
    return _add_recency_columns(
        customers, order_metrics, ticket_metrics, engagement_metrics, as_of=as_of
    ).select(
        "customer_id",
        *LAST_DATE_COLUMNS,
        "last_activity_date",
        days_since_activity,
        activity_status(days_since_activity, STANDARD_ACTIVITY).alias(
            "documented_status"
        ),
        activity_status(days_since_activity, STRICT_ACTIVITY).alias("coded_status"),
    )


def customer_value(customers: DataFrame, order_metrics: DataFrame) -> DataFrame:
    """Return each customer's id, email, segment and spend, for jobs that do not need tickets or events."""
    spend = money.published(col("total_spend"))
    return customers.join(order_metrics, "customer_id", "left").select(
        "customer_id",
        "email",
        spend_segment(spend).alias("customer_segment"),
        spend.alias("total_spend"),
    )


def _add_recency_columns(
    customers: DataFrame, *metric_dfs: DataFrame, as_of: date | None
) -> DataFrame:
    for metric_df in metric_dfs:
        customers = customers.join(metric_df, "customer_id", "left")
    last_activity = greatest(*LAST_DATE_COLUMNS)
    return customers.withColumns(
        {
            "last_activity_date": last_activity,
            "days_since_activity": days_before(as_of or date.today(), last_activity),
        }
    )
