"""Jobs that incrementally update warehouse tables from a delivery.

Each job runs in a single transaction and is idempotent: an interrupted run leaves the tables
unchanged, and rerunning with the same delivery has no further effect.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patronlake import tables as T
from patronlake.feeds import CUSTOMERS, FEEDS, LOAD_DATE, PAYMENTS
from patronlake.incremental import merges
from patronlake.operators.changes import to_change_log
from patronlake.plans import consumers, silver
from patronlake.session import run_concurrently
from patronlake.sources import Source
from patronlake.sources.warehouse import Transaction, Warehouse

ORDER_CHANGE_LOG = "order_change_log"


def upsert_customers(warehouse: Warehouse, raw_customers: DataFrame) -> None:
    """Upsert a batch into the deduplicated customer table, recording each row's first load date.

    That date is the final tiebreaker, so the result does not depend on batch order.
    """
    with warehouse.change() as change:
        merges.merge_customers(
            change, raw_customers.withColumnRenamed(LOAD_DATE, "first_load_date")
        )


def merge_orders(warehouse: Warehouse, raw_orders: DataFrame, batch_no: int) -> None:
    """Apply a batch to the active orders as inserts, updates and deletes, and append them to the change log."""
    with warehouse.change() as change, merges.merged_orders(
        change, raw_orders
    ) as order_changes:
        change.append(
            ORDER_CHANGE_LOG,
            to_change_log(order_changes).select(lit(batch_no).alias("batch_no"), "*"),
        )


def apply_delivery(
    warehouse: Warehouse,
    delivery: Source,
    delivery_name: str,
    as_of: date | None = None,
) -> bool:
    """Merge a delivery into every layer and update the data product to `as_of` (default: today).

    `delivery_name` is the idempotency key: if it was already applied, do nothing and return False.
    Rows resent under a different name are logged, but are not double-counted in any metric.
    """
    with warehouse.change() as change:
        if change.marks.get(f"delivery {delivery_name}"):
            return False
        steps = [
            partial(merges.merge_feeds, change, delivery.rows, as_of or date.today()),
            partial(_append_to_log_tables, change, delivery),
        ]
        run_concurrently(warehouse.spark, steps)
        change.marks[f"delivery {delivery_name}"] = True
    consumers.refresh_consumer_views(warehouse)
    return True


def _append_to_log_tables(change: Transaction, delivery: Source) -> None:
    """Append the delivery to the append-only tables that the data product does not depend on, if they exist."""
    rows_by_table = {
        f.bronze_table: delivery.rows(f) for f in FEEDS if f.bronze_table in change
    }
    if T.SILVER_CUSTOMERS in change:
        rows_by_table[T.SILVER_CUSTOMERS] = silver.clean_customers(
            delivery.rows(CUSTOMERS)
        )
    if T.SILVER_PAYMENTS in change:
        rows_by_table[T.SILVER_PAYMENTS] = silver.clean_payments(
            delivery.rows(PAYMENTS)
        )
    run_concurrently(
        change.spark,
        (partial(change.append, *entry) for entry in rows_by_table.items()),
    )
