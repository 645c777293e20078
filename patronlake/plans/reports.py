"""Post-build summary reports, computed from the tables stored in the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from patronlake import tables as T
from patronlake.functions import money
from patronlake.operators.frames import union_with_labels, create_literal_df, union_all
from patronlake.sources.warehouse import Snapshot

_AMOUNT_COLUMNS = ("order_amount", "payment_amount", "total_spend")

# The total count, first date and last date columns of each gold table.
_GOLD_MEASURES = {
    T.GOLD_ORDERS: ("total_orders", "first_order_date", "last_order_date"),
    T.GOLD_TICKETS: ("ticket_counts", "first_ticket_date", "last_ticket_date"),
    T.GOLD_ENGAGEMENT: ("web_events", "first_event_date", "last_event_date"),
}


def bronze_report(snapshot: Snapshot) -> DataFrame:
    """Report row, null and distinct counts and total string length per bronze column, for source reconciliation."""
    columns, unpivoted_dfs = [], []
    for name in T.BRONZE_TABLES:
        df = snapshot.read(name)
        unpivoted_dfs.append(_unpivot_columns(df, first_column_no=len(columns)))
        columns += [
            (column_no, name, *column)
            for column_no, column in enumerate(df.dtypes, len(columns))
        ]
    frequency = col("count")
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(isnull("value"), frequency)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(length("value") * frequency).alias("total_chars"),
        )
    )
    return (
        create_literal_df(
            snapshot.spark,
            columns,
            "column_no int, table_name string, column_name string, data_type string",
        )
        .join(column_stats, "column_no", "left")
        .drop("column_no")
        .fillna(0)
        .withColumn(
            "total_chars", when(col("data_type") == "string", col("total_chars"))
        )
    )


def silver_report(snapshot: Snapshot) -> DataFrame:
    """Report the row count, distinct row count and distinct id count of each silver table."""

    def compute_counts(df: DataFrame) -> DataFrame:
        key_column = df.columns[0]
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(key_column)
            .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
            .agg(
                zeroifnull(F.sum("rows")).alias("row_count"),
                zeroifnull(F.sum("versions")).alias("distinct_rows"),
                count(key_column).alias("distinct_ids"),
            )
        )

    return union_with_labels(
        "table_name",
        {name: compute_counts(snapshot.read(name)) for name in T.SILVER_TABLES},
    )


def gold_report(snapshot: Snapshot) -> DataFrame:
    """Report the customer count, total item count and date range of each gold table."""
    stats_by_table = {
        name: snapshot.read(name).agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum(total_column)).alias("item_count"),
            F.min(first_date_column).alias("first_date"),
            F.max(last_date_column).alias("last_date"),
        )
        for name, (
            total_column,
            first_date_column,
            last_date_column,
        ) in _GOLD_MEASURES.items()
    }
    return union_with_labels("table_name", stats_by_table)


def refresh_report(snapshot: Snapshot) -> DataFrame:
    """Report row, column and null counts and the total amount for each of the sixteen core tables."""
    return compute_table_totals({name: snapshot.read(name) for name in T.CORE_TABLES})


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's layer, its row, column and null counts, and its total monetary amount."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        amount = next(
            (col(column) for column in _AMOUNT_COLUMNS if column in df.columns),
            lit(None),
        )
        return df.agg(
            lit(T.get_layer(name)).alias("layer"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            (count("*") * len(df.columns) - sum(map(count, df.columns))).alias(
                "null_cells"
            ),
            F.sum(money.to_exact_decimal(amount)).cast("double").alias("total_amount"),
        )

    return union_with_labels(
        "table_name", {name: compute_totals(name, df) for name, df in tables.items()}
    )


def consumer_report(
    spark: SparkSession, warehouse_dir: str, database: str
) -> DataFrame:
    """Report table totals as seen by a consumer using only the database name and the warehouse path."""
    view_names = [
        view.name for view in spark.catalog.listTables(database) if not view.isTemporary
    ]
    catalog_dfs = {name: spark.table(f"`{database}`.{name}") for name in view_names}
    parquet_dfs = {
        name: spark.read.parquet(f"{warehouse_dir}/{name}")
        for name in T.DATA_PRODUCT_TABLES
        if name in catalog_dfs
    }
    return union_with_labels(
        "read_by",
        {
            "NAME": compute_table_totals(catalog_dfs),
            "PATH": compute_table_totals(parquet_dfs),
        },
    ).drop("layer")


def _unpivot_columns(df: DataFrame, first_column_no: int) -> DataFrame:
    string_values = array(*(col(name).cast("string") for name in df.columns))
    exploded_df = df.select(posexplode(string_values).alias("place", "value"))
    return exploded_df.select(
        (col("place") + first_column_no).alias("column_no"), "value"
    )
