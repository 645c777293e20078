"""Customer journey reports: conversion funnel, attribution and abandoned carts.

Events and orders are aggregated to one row per customer and day before the as-of joins, so the work
per customer is bounded by the number of calendar days, regardless of event volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, isnull

from patronlake.functions.dates import month_of
from patronlake.operators.dedup import deduplicate_by_key
from patronlake.operators.joins import as_of_join

# Maximum number of days between two funnel steps to count as a conversion.
CONVERSION_WINDOW_DAYS = 7


def engagement_funnel(events: DataFrame, active_orders: DataFrame) -> DataFrame:
    """Count customers at each funnel step (product view, cart, order) per month and channel.

    A customer enters the funnel on their first product view of the month on that channel. Later steps
    may happen on any channel.
    """
    first_views = (
        _filter_dated_events(events, "PRODUCT_VIEW")
        .groupBy("customer_id", month_of("event_date").alias("view_month"), "channel")
        .agg(F.min("event_date").alias("view_date"))
    )
    cart_dates = (
        _filter_dated_events(events, "CART")
        .select("customer_id", col("event_date").alias("cart_date"))
        .distinct()
    )
    with_carts = _join_next_funnel_step(
        first_views, "view_date", cart_dates, "cart_date", CONVERSION_WINDOW_DAYS
    )
    with_orders = _join_next_funnel_step(
        with_carts,
        "cart_date",
        _distinct_order_dates(active_orders),
        "order_date",
        CONVERSION_WINDOW_DAYS,
    )
    return with_orders.groupBy("view_month", "channel").agg(
        count("*").alias("viewers"),
        count("cart_date").alias("carters"),
        count("order_date").alias("buyers"),
    )


def attribute_last_touch(events: DataFrame, active_orders: DataFrame) -> DataFrame:
    """Join each order to the customer's latest web activity date in the week up to the order.

    The order is attributed to the channel with the most events on that date.
    """
    touchpoints = (
        events.dropna(subset=["customer_id", "event_date", "channel"])
        .groupBy("customer_id", col("event_date").alias("touch_date"), "channel")
        .agg(count_distinct("event_id").alias("events"))
    )
    top_channel = deduplicate_by_key(
        touchpoints, ["customer_id", "touch_date"], -col("events")
    ).drop("events")
    orders = active_orders.select(
        "order_id", "customer_id", "order_date", "order_amount"
    )
    return as_of_join(
        orders,
        top_channel,
        ["customer_id"],
        "order_date",
        "touch_date",
        within_days=CONVERSION_WINDOW_DAYS,
    )


def abandoned_carts(
    customers: DataFrame,
    events: DataFrame,
    active_orders: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row per known customer and cart date that was not followed by an order within a week.

    Carts from the last week before `as_of` are excluded because they may still convert.
    """
    cutoff_date = (as_of or date.today()) - timedelta(days=CONVERSION_WINDOW_DAYS)
    carts = (
        _filter_dated_events(events, "CART")
        .filter(col("event_date") <= cutoff_date)
        .groupBy("customer_id", col("event_date").alias("cart_date"))
        .agg(count_distinct("event_id").alias("cart_events"))
    )
    return (
        _join_next_funnel_step(
            carts, "cart_date", _distinct_order_dates(active_orders), "order_date"
        )
        .filter(
            isnull("order_date")
            | (datediff("order_date", "cart_date") > CONVERSION_WINDOW_DAYS)
        )
        .join(customers.select("customer_id", "email"), "customer_id")
        .select(
            "customer_id",
            "cart_date",
            "cart_events",
            "email",
            col("order_date").alias("next_order_date"),
        )
    )


def _filter_dated_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(col("event_type") == event_type).dropna(
        subset=["customer_id", "event_date"]
    )


def _distinct_order_dates(active_orders: DataFrame) -> DataFrame:
    return active_orders.select("customer_id", "order_date").distinct()


def _join_next_funnel_step(
    step_df: DataFrame,
    date_col: str,
    next_step_df: DataFrame,
    next_date_col: str,
    within_days: int | None = None,
) -> DataFrame:
    return as_of_join(
        step_df,
        next_step_df,
        ["customer_id"],
        date_col,
        next_date_col,
        forward=True,
        within_days=within_days,
        spread=False,
    )
