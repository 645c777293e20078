"""Entry points for running the models on the archive in `data_dir`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.analytics.activity import ACTIVITY_INPUTS, get_activity_days
from patronlake.models import churn, groups, lookalikes, spend
from patronlake.models.features import HORIZON_DAYS, build_examples
from patronlake.period import REPORT_DATE
from patronlake.plans.lineage import plan_tables
from patronlake.session import shuffles_for
from patronlake.sources.warehouse import open_warehouse

# The latest cutoff whose outcomes are fully observed as of the reporting date.
LATEST_CUTOFF = REPORT_DATE - timedelta(days=HORIZON_DAYS)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LATEST_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each active customer's predicted 90-day churn probability and actual outcome."""
    tables = plan_tables(spark, data_dir)
    activity = get_activity_days(*map(tables.read, ACTIVITY_INPUTS))
    return churn.backtest(
        open_warehouse(spark, warehouse_dir),
        build_examples(tables.archive, cutoff),
        activity,
        cutoff,
    )


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LATEST_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each buyer's 90-day spend forecast with their previous and actual spend."""
    tables = plan_tables(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    customers = tables.read(T.SILVER_CUSTOMERS_DEDUP)
    orders = tables.read(T.SILVER_ORDERS_ACTIVE)
    return spend.backtest(
        warehouse, build_examples(tables.archive, cutoff), customers, orders, cutoff
    )


def retention_priorities(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank buyers who are active at `as_of` by churn probability times average 90-day spend."""
    tables = plan_tables(spark, data_dir)
    examples = build_examples(tables.archive, as_of)
    customers = tables.read(T.SILVER_CUSTOMERS_DEDUP)
    with shuffles_for(spark, examples.activity_rows):
        return churn.rank_retention_priorities(
            churn.train(examples.training), examples.scoring, customers
        )


def behaviour_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group customers into five clusters by orders, spend, tickets and web activity."""
    return groups.behaviour_clusters(
        open_warehouse(spark, warehouse_dir),
        plan_tables(spark, data_dir).read(T.PROFILE),
    )


def vip_lookalikes(
    spark: SparkSession, data_dir: str, n_prospects: int = 5
) -> DataFrame:
    """For each VIP, return the non-VIP customers with the most similar web behaviour."""
    tables = plan_tables(spark, data_dir)
    return lookalikes.find_vip_lookalikes(
        tables.customer_value(), tables.read(T.GOLD_ENGAGEMENT), n_prospects
    )
