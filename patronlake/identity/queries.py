"""Predefined identity resolution queries over the archive in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.identity import clusters, linkage
from patronlake.period import REPORT_DATE
from patronlake.plans.lineage import plan_tables
from patronlake.sources.warehouse import open_warehouse


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into people or households by transitively linking shared emails and phones."""
    return clusters.build_identity_clusters(
        plan_tables(spark, data_dir).read(T.SILVER_CUSTOMERS_DEDUP)
    )


def merged_profiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return one profile per identity cluster, classified by its combined spend and activity."""
    tables = plan_tables(spark, data_dir, as_of)
    customers = tables.keep(T.SILVER_CUSTOMERS_DEDUP)
    return clusters.merge_cluster_profiles(
        clusters.build_identity_clusters(customers), customers, tables.read(T.PROFILE)
    )


def similar_name_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: customers in the same state whose names are within one edit."""
    return clusters.find_similar_name_customers(
        plan_tables(spark, data_dir).read(T.SILVER_CUSTOMERS_DEDUP)
    )


def probabilistic_customer_match(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each likely duplicate account with its best match, using unsupervised record linkage."""
    customers = plan_tables(spark, data_dir).read(T.SILVER_CUSTOMERS_DEDUP)
    return linkage.match_customers(
        open_warehouse(spark, warehouse_dir), customers, threshold
    )
