"""Jobs that write the core tables, either one layer at a time or in a resumable full refresh."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.feeds import FEEDS, Feed
from patronlake.operators.frames import total_rows
from patronlake.plans import consumers, lineage, profile
from patronlake.session import run_concurrently, shuffles_for
from patronlake.sources import Source
from patronlake.sources.csv_files import CsvFeeds
from patronlake.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Warehouse metadata key for the as-of date of the stored customer profile.
AS_OF = "as_of"


class IncompleteLoadError(RuntimeError):
    """Raised when a bronze table's row count does not match the source record count."""


def load_bronze(warehouse: Warehouse, source: Source) -> None:
    """Atomically overwrite the five bronze tables with raw source rows. If any load fails, no table changes."""
    build_tables(warehouse, T.BRONZE_TABLES, source)


def build_silver(warehouse: Warehouse) -> None:
    """Rebuild the seven silver tables from the stored bronze tables."""
    build_tables(warehouse, T.SILVER_TABLES)


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild the three gold tables from the stored silver tables."""
    build_tables(warehouse, T.GOLD_TABLES)


def build_product(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Rebuild the customer profile from the stored silver and gold tables. `as_of` defaults to today."""
    build_tables(warehouse, [T.PROFILE], as_of=as_of)


def build_strict_product(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Rebuild the 16-column strict profile from the stored silver and gold tables."""
    with warehouse.change() as txn:
        _replace_strict_profile(txn, txn.read, as_of)
    consumers.refresh_consumer_views(warehouse)


def build_tables(
    warehouse: Warehouse,
    table_names: Collection[str],
    source: Source | None = None,
    as_of: date | None = None,
) -> None:
    """Rebuild the given core tables in a single transaction. `source` is required only for bronze tables."""
    as_of = as_of or date.today()
    with warehouse.change() as txn:
        _run_in_build_order(
            warehouse.spark,
            table_names,
            lambda name: _build_table(txn, name, source, as_of),
        )
        if T.PROFILE in table_names and T.STRICT_PROFILE in txn:
            _replace_strict_profile(txn, txn.read, as_of)
    consumers.refresh_consumer_views(warehouse)


def write_planned_tables(
    warehouse: Warehouse,
    tables: lineage.PlannedTables,
    table_names: Collection[str],
    for_lookups: bool = True,
) -> None:
    """Rebuild the given core tables directly from an archive, without writing intermediate tables.

    Pass `for_lookups=False` to skip clustering the customer profile by id when it will only be scanned.
    """
    with warehouse.change() as txn:

        def write_table(name: str) -> None:
            tables.keep(
                name,
                lambda df: _replace_table(txn, name, df, tables.as_of, for_lookups),
            )

        _run_in_build_order(warehouse.spark, table_names, write_table)
        if T.PROFILE in table_names and T.STRICT_PROFILE in txn:
            _replace_strict_profile(txn, tables.read, tables.as_of)
    consumers.refresh_consumer_views(warehouse)


def full_refresh(
    warehouse: Warehouse, source: CsvFeeds, as_of: date | None = None
) -> None:
    """Rebuild all sixteen core tables and publish them atomically.

    To resume an interrupted refresh, call this again with the same arguments.
    """
    release(warehouse, prepare_refresh(warehouse, source, as_of))


def release(warehouse: Warehouse, draft: Warehouse) -> None:
    """Publish a completed draft to all readers, first rebuilding the strict profile if the warehouse has one."""
    if T.STRICT_PROFILE in warehouse.snapshot():
        with draft.change() as txn:
            _replace_strict_profile(txn, txn.read, date.fromisoformat(txn.marks[AS_OF]))
    warehouse.release(draft)
    consumers.refresh_consumer_views(warehouse)


def prepare_refresh(
    warehouse: Warehouse,
    source: CsvFeeds,
    as_of: date | None = None,
    stop_after: str = T.PROFILE,
) -> Warehouse:
    """Build the core tables through `stop_after` in a draft isolated from readers, and return the draft.

    The draft is keyed by the source fingerprint and the as-of date, and each table is committed as soon
    as it is complete. A restart therefore skips completed tables, while changed input starts a new draft.
    """
    as_of = as_of or date.today()
    draft = warehouse.draft(f"{as_of}-{source.fingerprint()}")
    draft_snapshot = draft.snapshot()
    target_tables = T.CORE_TABLES[: T.CORE_TABLES.index(stop_after) + 1]
    if draft_snapshot.tables:
        log.info(
            "Resuming %s with %d tables finished",
            draft.area_name,
            len(draft_snapshot.tables),
        )

    def write_table(name: str) -> None:
        with draft.change() as txn:
            _build_table(txn, name, source, as_of)

    _run_in_build_order(
        warehouse.spark,
        [name for name in target_tables if name not in draft_snapshot],
        write_table,
    )
    return draft


def _run_in_build_order(
    spark: SparkSession,
    table_names: Collection[str],
    write_table: Callable[[str], None],
) -> None:
    def write_feed_tables(feed: Feed) -> None:
        for name in lineage.get_feed_tables(feed):
            if name in table_names:
                write_table(name)

    run_concurrently(spark, (partial(write_feed_tables, feed) for feed in FEEDS))
    if T.PROFILE in table_names:
        write_table(T.PROFILE)


def _build_table(
    txn: Transaction, name: str, source: Source | None, as_of: date
) -> None:
    if name in lineage.FEED_BY_BRONZE_TABLE:
        _load_feed(txn, source, lineage.FEED_BY_BRONZE_TABLE[name])
    else:
        shuffle_row_count = (
            total_rows(map(txn.read, lineage.get_table_inputs(name)))
            if name in lineage.SHUFFLED_TABLES
            else 0
        )
        with shuffles_for(txn.spark, shuffle_row_count):
            _replace_table(
                txn, name, lineage.derive_table(name, txn.read, as_of), as_of
            )
    log.info("Stored %s", name)


def _replace_table(
    txn: Transaction, name: str, df: DataFrame, as_of: date, for_lookups: bool = True
) -> DataFrame:
    if name != T.PROFILE:
        return txn.replace(name, df)
    txn.marks[AS_OF] = as_of.isoformat()
    return txn.replace(name, df, cluster_by="customer_id" if for_lookups else None)


def _replace_strict_profile(
    txn: Transaction, read_table: Callable[[str], DataFrame], as_of: date | None
) -> None:
    strict_df = profile.strict_profile(*map(read_table, lineage.PROFILE_INPUTS), as_of)
    txn.replace(T.STRICT_PROFILE, strict_df, cluster_by="customer_id")


def _load_feed(txn: Transaction, source: Source, feed: Feed) -> None:
    df, source_count = source.counted_rows(feed)
    written_count = txn.replace(feed.bronze_table, df).count()
    if written_count != source_count:
        raise IncompleteLoadError(
            f"{feed.bronze_table} has {written_count} rows for {source_count} delivered records."
        )
