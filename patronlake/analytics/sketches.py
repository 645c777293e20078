"""Approximate monthly metrics from mergeable HyperLogLog (HLL) and KLL sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from patronlake.feeds import MONEY
from patronlake.functions.dates import month_of
from patronlake.profiling.measures import distinct_sketch, merge_group

DAILY_REACH = "daily_reach"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def daily_reach(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct customers per day and channel, at most 16 KB each."""
    return (
        events.dropna(subset=["customer_id", "event_date"])
        .groupBy("event_date", "channel")
        .agg(distinct_sketch("customer_id").alias("customers"))
    )


def estimate_monthly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `daily_reach` into monthly active days and approximate distinct customers, by channel and overall."""
    return (
        daily_sketches.withColumn("event_month", month_of("event_date"))
        .groupingSets(
            [["event_month", "channel"], ["event_month"]], "event_month", "channel"
        )
        .agg(
            when(grouping("channel") == 1, "MONTH").otherwise("CHANNEL").alias("grain"),
            count_distinct("event_date").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("grain", "event_month", "channel", "active_days", "approx_customers")
    )


def estimate_order_quantiles(active_orders: DataFrame) -> DataFrame:
    """Return the order count and approximate median, 90th and 99th percentile order amounts per month.

    The sketch stores integer cents, so every estimate is an actual order amount, even for very large values.
    """

    def get_quantile(rank: float) -> Column:
        cents = kll_sketch_get_quantile_bigint("amounts", lit(rank))
        return (cents.cast("decimal(18,0)") / 100).cast(MONEY)

    sketch = kll_sketch_agg_bigint(
        (col("order_amount") * 100).cast("long"), _QUANTILE_SKETCH_SIZE
    )
    return (
        active_orders.withColumn("merge_group", merge_group())
        .groupBy(month_of("order_date").alias("order_month"), "merge_group")
        .agg(count("*").alias("order_count"), sketch.alias("amounts"))
        .groupBy("order_month")
        .agg(
            F.sum("order_count").alias("order_count"),
            kll_merge_agg_bigint("amounts").alias("amounts"),
        )
        .select(
            "order_month",
            "order_count",
            *(get_quantile(rank).alias(name) for name, rank in QUANTILES.items())
        )
    )
