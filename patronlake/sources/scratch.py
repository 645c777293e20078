"""Scratch space in the shared folder that the cluster names in spark.checkpoint.dir.

Every scratch folder is new and has a random name. It is removed when the application ends.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from patronlake.sources.files import hadoop_path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    folder = f"{_get_shared_root(spark).rstrip('/')}/patronlake-{purpose}-{uuid4().hex}"
    fs, fs_path = hadoop_path(spark, folder)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return folder


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back with `reader` (by default, the DataFrame's own session).

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return _materialize_to_parquet(
        reader or rows.sparkSession,
        rows,
        create_scratch_folder(rows.sparkSession, "rows"),
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows`, read them back with `spark` and delete the staged files when the context exits."""
    folder = create_scratch_folder(spark, "batch")
    try:
        yield _materialize_to_parquet(spark, rows, folder)
    finally:
        fs, fs_path = hadoop_path(spark, folder)
        fs.delete(fs_path, True)
        fs.cancelDeleteOnExit(fs_path)


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronlake-"))
    return sc.getCheckpointDir()
