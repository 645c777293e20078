"""Point-in-time customer features as of a cutoff date, with labels from the following 90 days."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    when,
)

from patronlake.feeds import CUSTOMERS, ORDERS, TICKETS, WEB_EVENTS, Feed
from patronlake.functions import money
from patronlake.functions.dates import days_before
from patronlake.operators.frames import total_rows, union_all
from patronlake.plans import silver
from patronlake.session import shuffles_for
from patronlake.sources import Source
from patronlake.sources.scratch import materialize

HORIZON_DAYS = 90

_ACTIVITY_FEEDS = (ORDERS, TICKETS, WEB_EVENTS)


@dataclass(frozen=True)
class ExampleSplit:
    """Output of `build_behaviour_features`, split into labelled earlier cutoffs and the cutoff to score.

    `activity_rows` is the total number of source orders, tickets and events, which jobs use to size shuffles.
    """

    training: DataFrame
    scoring: DataFrame
    activity_rows: int = 0


def build_examples(source: Source, cutoff: date) -> ExampleSplit:
    """Build the training and scoring sets, excluding all records dated after `cutoff`.

    The date filter runs before cleaning to prevent data leakage, including from later cancellations.
    """

    def read_as_of(feed: Feed) -> DataFrame:
        return source.rows(feed).filter(
            coalesce(col(feed.date_column) <= cutoff, lit(True))
        )

    orders = silver.active_orders(silver.dedup_orders(read_as_of(ORDERS)))
    daily_activity = aggregate_daily_activity(
        orders, read_as_of(TICKETS), silver.clean_events(read_as_of(WEB_EVENTS))
    )
    cutoffs = [*get_training_cutoffs(source, cutoff), cutoff]
    activity_rows = total_rows(map(source.rows, _ACTIVITY_FEEDS))
    with shuffles_for(source.spark, activity_rows):
        features_df = materialize(build_behaviour_features(daily_activity, cutoffs))
    customer_ids = (
        silver.clean_customers(read_as_of(CUSTOMERS)).select("customer_id").distinct()
    )
    return ExampleSplit(
        training=features_df.filter(col("cutoff") < cutoff).join(
            customer_ids, "customer_id"
        ),
        scoring=features_df.filter(col("cutoff") == cutoff).drop(
            "next_active_days", "next_spend"
        ),
        activity_rows=activity_rows,
    )


def get_training_cutoffs(source: Source, cutoff: date) -> list[date]:
    """Return the dates a whole number of horizons before `cutoff` that have activity in both adjacent horizons.

    This covers the full history while skipping the periods around outlier dates such as 1970-01-01.
    """
    ages = (
        source.rows(feed).select(days_before(cutoff, feed.date_column).alias("age"))
        for feed in _ACTIVITY_FEEDS
    )
    # Safe to collect: the date range bounds the number of distinct horizons.
    horizons = (
        union_all(ages)
        .filter(col("age") >= 0)
        .select(floor(col("age") / HORIZON_DAYS))
        .distinct()
    )
    active_lags = {lag for (lag,) in horizons.collect()}
    return [
        cutoff - timedelta(days=HORIZON_DAYS * lag)
        for lag in sorted(active_lags)
        if lag - 1 in active_lags
    ]


def aggregate_daily_activity(
    active_orders: DataFrame, tickets: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate to one row per customer and active day. Tickets and carts are flags, so duplicates have no effect."""
    activity = union_all(
        [
            active_orders.select(
                "customer_id", col("order_date").alias("day"), "order_amount"
            ),
            tickets.select(
                "customer_id",
                col("ticket_date").alias("day"),
                lit(True).alias("has_ticket"),
            ),
            events.select("customer_id", col("event_date").alias("day"), "event_type"),
        ]
    )
    return (
        activity.dropna(subset=["customer_id", "day"])
        .groupBy("customer_id", "day")
        .agg(
            count("order_amount").alias("orders"),
            F.sum("order_amount").alias("spend"),
            bool_or("has_ticket").alias("has_ticket"),
            bool_or(col("event_type") == "CART").alias("has_cart"),
        )
    )


def build_behaviour_features(
    daily_activity: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Build one row per cutoff and customer with activity on or before it.

    Numeric column suffixes are lookback windows in days.
    """
    age = col("age")
    is_past = age >= 0
    in_horizon = age.between(-HORIZON_DAYS, -1)
    is_past_order = is_past & (col("orders") > 0)

    def in_lookback(days: int) -> Column:
        return age.between(0, days - 1)

    def sum_if(col_name: str, condition: Column) -> Column:
        return money.total(when(condition, col(col_name)))

    return (
        # Repartition by customer before the explode so the per-cutoff aggregation needs no further shuffle.
        daily_activity.repartition("customer_id")
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("age", datediff("cutoff", "day"))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(when(is_past, age)).alias("days_since_activity"),
            F.max(when(is_past, age)).alias("days_since_first_activity"),
            F.min(when(is_past_order, age)).alias("days_since_order"),
            *(
                count_if(in_lookback(days)).alias(f"active_days_{days}")
                for days in (14, 30, 90, 365)
            ),
            *(
                sum_if("orders", in_lookback(days)).alias(f"orders_{days}")
                for days in (90, 365)
            ),
            *(
                sum_if("spend", in_lookback(days)).alias(f"spend_{days}")
                for days in (90, 365)
            ),
            count_if(in_lookback(90) & col("has_ticket")).alias("ticket_days_90"),
            count_if(in_lookback(90) & col("has_cart")).alias("cart_days_90"),
            count_if(in_horizon).alias("next_active_days"),
            sum_if("spend", in_horizon).alias("next_spend"),
        )
        .filter(isnotnull("days_since_activity"))
    )
