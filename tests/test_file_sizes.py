"""Tests for the on-disk size of warehouse tables and scratch deliveries."""

from pathlib import Path

from patronlake.feeds import CUSTOMERS
from patronlake.plans.trial import create_csv_feeds
from patronlake.sources import csv_files
from patronlake.sources.archive import Archive
from patronlake.sources.files import total_bytes
from tests.archives import customer, write_archive
from tests.compare import assert_same_rows


def test_warehouse_table_is_under_half_the_size_of_default_parquet(
    spark, warehouse, tmp_path
):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "format_string('E%010d', id) AS event_id"
    )
    df.write.parquet(str(tmp_path / "plain"))
    assert_same_rows(warehouse.replace("events", df), df)
    assert (
        total_bytes(spark, warehouse.versions_of("events"))
        < total_bytes(spark, str(tmp_path / "plain")) / 2
    )


def test_scratch_delivery_round_trips_through_gzip_with_max_records_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(csv_files._GZIP_OPTIONS, "maxRecordsPerFile", 3)
    # Synthetic names that cover CSV edge cases.
    names = [" a ", "NULL", 'a,"b"', "a\nb", "a\r\nb", "\r", "\\", "澪", None]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, customers=[customer(first_name=name) for name in names]
        ),
    )
    source = create_csv_feeds(archive)
    assert (
        len(list(Path(source.path(CUSTOMERS).removeprefix("file:")).glob("*.csv.gz")))
        == 3
    )
    assert_same_rows(source.rows(CUSTOMERS), archive.rows(CUSTOMERS))
    assert source.count_records(CUSTOMERS) == len(names)
