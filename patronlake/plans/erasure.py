"""Apply customer erasure requests to every layer of the warehouse.

Matching rows are deleted from bronze, and all other core tables are rebuilt, because a deleted row may have
superseded another during deduplication. Ids are trimmed and uppercased for comparison to catch formatting variants.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from patronlake import tables as T
from patronlake.feeds import ORDERS
from patronlake.functions.text import empty_as_null, upper_trimmed
from patronlake.operators.bloom import flag_possible_matches
from patronlake.operators.frames import union_with_labels
from patronlake.operators.joins import find_hot_keys, lookup
from patronlake.plans import refresh, reports
from patronlake.plans.consumers import CONSUMERS_AREA
from patronlake.profiling.measures import get_table_sizes
from patronlake.session import run_concurrently
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import LIVE, Snapshot, Warehouse

_KEY = "_key"


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure, including the cleanup left to the warehouse administrator.

    `report` has each core table's row counts before and after, and `leftover_rows`, counted in the stored table.
    `old_folders` lists superseded directories written by other runs, which only the administrator may delete.
    `other_tables` lists the non-core tables, by area, that must be rebuilt.
    """

    report: DataFrame
    old_folders: list[str]
    other_tables: list[str]


def erase_customers(
    warehouse: Warehouse, requests: DataFrame, as_of: date | None = None
) -> ErasureResult:
    """Erase each customer_id with a request that is undated or due by `as_of` (default: today).

    Deletes the rows that reference those customers, all versions of their current orders, and the payments of orders
    with no remaining rows. The customer profile keeps its existing as-of date. The operation is idempotent.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    is_due = coalesce(col("request_date") <= (as_of or date.today()), lit(True))
    customer_ids = materialize(
        _get_distinct_keys(requests.filter(is_due), "customer_id")
    )
    current_orders = snapshot.read(T.SILVER_ORDERS)
    candidates, _ = _split_by_possible_match(
        current_orders, {"customer_id": customer_ids}
    )
    order_ids = materialize(
        _get_distinct_keys(
            _join_to_keys(
                candidates, "customer_id", customer_ids, "left_semi", current_orders
            ),
            "order_id",
        )
    )
    counts_before = materialize(
        get_table_sizes({name: snapshot.read(name) for name in T.CORE_TABLES}).select(
            "table_name", "row_count"
        )
    )

    draft = warehouse.draft(f"erasure-{uuid4().hex}")
    with draft.change() as txn:
        bronze_orders = snapshot.read(ORDERS.bronze_table)
        keys_to_delete = {"customer_id": customer_ids, "order_id": order_ids}
        retained_orders = txn.replace(
            ORDERS.bronze_table, _exclude_keys(bronze_orders, keys_to_delete)
        )
        candidate_order_ids = materialize(
            _get_distinct_keys(
                _split_by_possible_match(bronze_orders, keys_to_delete)[0], "order_id"
            )
        )
        retained_candidates, _ = _split_by_possible_match(
            retained_orders, {"order_id": candidate_order_ids}
        )
        deleted_order_ids = materialize(
            candidate_order_ids.subtract(
                _get_distinct_keys(retained_candidates, "order_id")
            )
        )
        erased_keys = {"customer_id": customer_ids, "order_id": deleted_order_ids}

        def erase_from_table(name: str) -> None:
            df = snapshot.read(name)
            key_column = next(column for column in erased_keys if column in df.columns)
            txn.replace(name, _exclude_keys(df, {key_column: erased_keys[key_column]}))

        run_concurrently(
            spark,
            (
                partial(erase_from_table, name)
                for name in T.BRONZE_TABLES
                if name != ORDERS.bronze_table
            ),
        )

    counts_after = get_table_sizes(
        {name: draft.read(name) for name in T.BRONZE_TABLES}
    ).select("table_name", "row_count")
    if counts_after.subtract(counts_before).isEmpty():
        draft.close()
    else:
        refresh.build_tables(
            draft,
            T.CORE_TABLES[len(T.BRONZE_TABLES) :],
            as_of=date.fromisoformat(snapshot.marks[refresh.AS_OF]),
        )
        refresh.release(warehouse, draft)
    warehouse.remove_own_unused_folders()

    other_tables = [
        f"{area.warehouse.area_name}/{name}"
        for area in warehouse.open_areas()
        for name in area.tables
        if area.warehouse.area_name not in (LIVE, CONSUMERS_AREA)
        or name not in (*T.CORE_TABLES, *T.DATA_PRODUCT_TABLES)
    ]
    return ErasureResult(
        _build_erasure_report(warehouse.snapshot(), counts_before, erased_keys),
        warehouse.unused_folders(),
        other_tables,
    )


def _build_erasure_report(
    snapshot: Snapshot, counts_before: DataFrame, erased_keys: dict[str, DataFrame]
) -> DataFrame:
    def read_key_columns(name: str) -> DataFrame:
        df = snapshot.read(name)
        return df.select(*(column for column in erased_keys if column in df.columns))

    table_keys = union_with_labels(
        "table_name", {name: read_key_columns(name) for name in T.CORE_TABLES}
    )
    candidates, _ = _split_by_possible_match(table_keys, erased_keys)
    normalized_df = candidates.withColumns(
        {column: _normalize_key(column) for column in erased_keys}
    )
    flagged_df = materialize(normalized_df.groupBy("table_name", *erased_keys).count())
    for column, keys_df in erased_keys.items():
        erasure_flags = keys_df.select(
            col(_KEY).alias(column), lit(True).alias(f"erased_{column}")
        )
        flagged_df = lookup(flagged_df, erasure_flags, [column])
    leftover_counts = (
        flagged_df.filter(coalesce(*(f"erased_{column}" for column in erased_keys)))
        .groupBy("table_name")
        .agg(F.sum("count").alias("leftover_rows"))
    )
    return (
        counts_before.withColumnRenamed("row_count", "rows_before")
        .join(
            reports.refresh_report(snapshot).withColumnRenamed(
                "row_count", "rows_after"
            ),
            "table_name",
        )
        .join(leftover_counts, "table_name", "left")
        .select(
            "table_name",
            "rows_before",
            "rows_after",
            "null_cells",
            "total_amount",
            "leftover_rows",
        )
        .fillna({"leftover_rows": 0})
    )


def _normalize_key(column: str) -> Column:
    return empty_as_null(upper_trimmed(column))


def _get_distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(_normalize_key(column).alias(_KEY)).dropna().distinct()


def _split_by_possible_match(
    df: DataFrame, keys_by_column: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Use Bloom filters to split `df` into possible matches on any key column and definite non-matches, without shuffling it."""
    flagged_df, is_candidate = df, lit(False)
    for column, keys_df in keys_by_column.items():
        flagged_df = flag_possible_matches(
            flagged_df.withColumn(_KEY, upper_trimmed(column)),
            keys_df,
            [_KEY],
            f"_{column}",
        )
        is_candidate |= col(f"_{column}")
    return flagged_df.filter(is_candidate).select(*df.columns), flagged_df.filter(
        ~is_candidate
    ).select(*df.columns)


def _exclude_keys(df: DataFrame, keys_by_column: dict[str, DataFrame]) -> DataFrame:
    """Filter out rows that match the given keys on any key column."""
    candidates, unmatched_df = _split_by_possible_match(df, keys_by_column)
    for column, keys_df in keys_by_column.items():
        candidates = _join_to_keys(candidates, column, keys_df, "left_anti", df)
    return unmatched_df.union(candidates)


def _join_to_keys(
    candidates: DataFrame, column: str, keys_df: DataFrame, how: str, full_df: DataFrame
) -> DataFrame:
    """Join candidate rows to `keys_df`. Hot keys are detected on the full table, which is cheaper to read."""
    hot_keys = find_hot_keys(full_df.select(_normalize_key(column).alias(_KEY)), [_KEY])
    return lookup(
        candidates.withColumn(_KEY, _normalize_key(column)),
        keys_df,
        [_KEY],
        how,
        hot=hot_keys,
    ).select(*candidates.columns)
