"""Ad hoc SQL queries over DataFrames."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

# Pre-aggregate orders by customer and month to avoid join skew from high-volume customers.
# ROLLUP returns no rows for empty input, so the UNION ALL placeholder guarantees a grand total row.
REVENUE_BY_STATE_AND_MONTH = """
WITH monthly AS (
    SELECT customer_id, trunc(order_date, 'month') AS order_month,
           count(*) AS orders, sum(order_amount) AS amount
    FROM rollup_orders
    GROUP BY ALL
), rolled_up AS (
    SELECT element_at(array('STATE_MONTH', 'STATE', 'TOTAL'), 1 + grouping(state) + grouping(order_month))
               AS grain,
           state, order_month,
           sum(orders) AS orders, count(DISTINCT customer_id) AS customers, sum(amount) AS amount
    FROM monthly JOIN rollup_customers USING (customer_id)
    GROUP BY ROLLUP (state, order_month)
    UNION ALL
    SELECT 'TOTAL', NULL, NULL, 0, 0, 0
)
SELECT grain, state, order_month, sum(orders) AS order_count, sum(customers) AS customers,
       CAST(sum(amount) AS double) AS revenue
FROM rolled_up
GROUP BY ALL
"""


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a Spark SQL query with each DataFrame in `tables` registered as a temporary view.

    The views exist only while the query is analysed. A name that collides with an existing temporary
    view raises an error, so the caller's views are never replaced.
    """
    with ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(query)


def compute_revenue_rollup(customers: DataFrame, active_orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by state and month, with state subtotals and a grand total."""
    tables = {"rollup_customers": customers, "rollup_orders": active_orders}
    return run_sql(customers.sparkSession, REVENUE_BY_STATE_AND_MONTH, tables)
