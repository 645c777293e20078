"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, one row per document: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of the documents: doc_id, quality and toxic. Each label is 0, 1 or null."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: page_id, url and html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
