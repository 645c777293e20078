"""Publish the live tables to downstream consumers that do not use this library.

Core tables are exposed as views in a Spark catalog database, and each data product as a plain Parquet directory at
`<warehouse>/<product>`. Neither ever exposes a draft or an older version. The views persist across sessions if the
catalog is persistent, such as a metastore.
"""

from functools import partial

from pyspark.sql.types import StructField, StructType

from patronlake import tables as T
from patronlake.session import run_concurrently
from patronlake.sources import files
from patronlake.sources.warehouse import Snapshot, Warehouse

# This area tracks the table versions referenced by the views, so their directories are not treated as unused.
CONSUMERS_AREA = "consumers"

_DATABASE = "database"


def expose_to_consumers(warehouse: Warehouse, database: str | None = None) -> str:
    """Publish the live tables as views and at fixed paths, now and after every later release or delivery.

    Returns the database name, which defaults to the previously used name, or patronlake if there is none.
    """
    with warehouse.area(CONSUMERS_AREA).change() as txn:
        txn.marks[_DATABASE] = database or txn.marks.get(_DATABASE, "patronlake")
    refresh_consumer_views(warehouse)
    return txn.marks[_DATABASE]


def refresh_consumer_views(warehouse: Warehouse) -> None:
    """Sync any published views and fixed paths with the live tables. The update is not atomic across tables."""
    spark = warehouse.spark
    live_snapshot = Warehouse(warehouse.spark, warehouse.root).snapshot()
    with warehouse.area(CONSUMERS_AREA).change() as txn:
        if _DATABASE not in txn.marks:
            return
        tables = {
            name: live_snapshot.tables[name]
            for name in (*T.CORE_TABLES, T.STRICT_PROFILE)
            if name in live_snapshot
        }
        changed_products = [
            name
            for name in T.DATA_PRODUCT_TABLES
            if name in tables and tables[name] != txn.tables.get(name)
        ]
        txn.tables.update(tables)
        run_concurrently(
            spark, (partial(txn.copy_to_fixed_path, name) for name in changed_products)
        )

        database = _quote_identifier(txn.marks[_DATABASE])
        location = files.qualify_path(spark, f"{warehouse.root}/_catalog")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_text(location)}"
        )
        for name in tables:
            columns = ", ".join(
                map(_format_column_ddl, StructType.fromJson(tables[name].schema))
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} ({columns}) AS {_build_snapshot_sql(live_snapshot, name)}"
            )


def _build_snapshot_sql(snapshot: Snapshot, name: str) -> str:
    """Build the SQL equivalent of `Snapshot.read` over a table's Parquet directories."""
    table = snapshot.tables[name]
    base_path = files.qualify_path(snapshot.spark, snapshot.warehouse.versions_of(name))
    columns = ", ".join(map(_quote_identifier, StructType.fromJson(table.schema).names))
    base_relation = _build_parquet_relation(base_path, table.folders)
    upsert_relation = _build_parquet_relation(base_path, table.upserts)
    if not table.upserts:
        return f"SELECT {columns} FROM {base_relation}"
    is_latest = (
        f"_upsert_no = max(_upsert_no) OVER (PARTITION BY {', '.join(table.keys)})"
    )
    upserted_sql = f"SELECT {columns} FROM (SELECT *, {is_latest} AS _is_last FROM {upsert_relation}) WHERE _is_last AND NOT _deleted"
    join_condition = " AND ".join(
        f"settled.{key} <=> pending.{key}" for key in table.keys
    )
    unchanged_sql = f"SELECT {columns} FROM {base_relation} AS settled LEFT ANTI JOIN {upsert_relation} AS pending ON {join_condition}"
    return (
        f"{unchanged_sql} UNION ALL {upserted_sql}" if table.folders else upserted_sql
    )


def _build_parquet_relation(base_path: str, folders: list[str]) -> str:
    return "parquet." + _quote_identifier(base_path + "/{" + ",".join(folders) + "}")


def _format_column_ddl(column: StructField) -> str:
    comment = column.metadata.get("comment")
    return _quote_identifier(column.name) + (
        f" COMMENT {_text(comment)}" if comment else ""
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
