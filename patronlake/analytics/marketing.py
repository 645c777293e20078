"""Marketing reports: campaign audiences, RFM scores and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    months_between,
    when,
)

from patronlake.functions import money
from patronlake.functions.contacts import usable_email
from patronlake.functions.dates import days_before, month_of
from patronlake.operators.dedup import deduplicate_by_key
from patronlake.operators.frames import named
from patronlake.operators.ordering import compute_exact_quantiles
from patronlake.sources.warehouse import Warehouse

AUDIENCES = "campaign_audiences"

# Maps each campaign to the profile column and label that select its audience.
CAMPAIGNS = {
    "REENGAGE": ("customer_activity_status", "DORMANT"),
    "REWARD": ("customer_segment", "VIP"),
}

RFM_LEVELS = 5


def campaign_audiences(profile: DataFrame) -> DataFrame:
    """Return one row per campaign and email address, keeping the active account with the highest spend."""
    contactable = profile.filter(
        isnotnull("customer_id")
        & (col("customer_status") == "ACTIVE")
        & usable_email(col("email")).isNotNull()
    )
    campaigns = array(
        *(
            when(col(column) == label, name)
            for name, (column, label) in CAMPAIGNS.items()
        )
    )
    candidates = contactable.select(
        explode(campaigns).alias("campaign"),
        "email",
        "customer_id",
        "first_name",
        "total_spend",
    ).dropna(subset="campaign")
    return deduplicate_by_key(
        candidates, ["campaign", "email"], -col("total_spend"), accounts=count("*")
    )


def write_audiences(warehouse: Warehouse, profile: DataFrame) -> DataFrame:
    """Overwrite each campaign's partition of the audiences table with its current mailing list."""
    with warehouse.change() as change:
        return change.replace_partitions(
            AUDIENCES, campaign_audiences(profile), "campaign", list(CAMPAIGNS)
        )


def buyers(customers: DataFrame, order_metrics: DataFrame) -> DataFrame:
    """Filter order metrics to known customers with a non-null last order date."""
    return order_metrics.filter(isnotnull("last_order_date")).join(
        customers, "customer_id", "left_semi"
    )


def compute_rfm_scores(buyers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Score each buyer's recency, frequency and spend by quintile, from 1 (worst) to 5 (best).

    A score depends only on which of four exact quantile boundaries a value exceeds, so only distinct
    values are sorted and the buyer rows need no sort or join. `buyers` is scanned twice.
    """
    rfm_df = buyers.select(
        "customer_id",
        days_before(as_of or date.today(), "last_order_date").alias("recency_days"),
        "total_orders",
        "total_spend",
    ).dropna(subset="recency_days")
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_spend"),
    }
    boundaries = compute_exact_quantiles(
        rfm_df.select(*named(metrics)), list(metrics), RFM_LEVELS
    )

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > boundary).cast("int") for boundary in boundaries[name]),
            lit(1),
        )

    return rfm_df.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(customers: DataFrame, active_orders: DataFrame) -> DataFrame:
    """Compute buyers, retention and revenue per first-order cohort for each month with an order."""
    monthly_spend = (
        active_orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.sum("order_amount").alias("amount"))
        .join(customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohort_metrics = monthly_spend.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("buyers"), money.total("amount").alias("revenue"))
    # Every member buys in the cohort's first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        (col("buyers") / cohort_size).alias("retention"),
        "revenue",
    )
