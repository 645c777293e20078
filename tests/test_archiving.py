"""Tests for adding synthetic CSV deliveries to an archive."""

import pytest

from patronlake.feeds import FEEDS, ORDERS, TICKETS
from patronlake.landing.archiving import add_deliveries, export_daily_deliveries
from patronlake.sources.archive import Archive
from patronlake.sources.csv_files import CsvFeeds
from tests.archives import days_ago
from tests.compare import assert_same_rows


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def delivery(spark, tmp_path_factory):
    def write_delivery(
        *order_ids: str, tickets: str = ",".join(TICKETS.columns)
    ) -> CsvFeeds:
        delivery_dir = tmp_path_factory.mktemp("delivery")
        lines = [
            ",".join(ORDERS.columns),
            *(f"{order_id},C1,2026-06-01,1.50," for order_id in order_ids),
        ]
        (delivery_dir / "orders.csv").write_text("\n".join(lines))
        (delivery_dir / "tickets.csv").write_text(tickets)
        return CsvFeeds(spark, str(delivery_dir))

    return write_delivery


def test_reloading_delivery_overwrites_only_its_partition(archive, delivery):
    def read_archived_orders():
        return archive.deliveries(ORDERS)["order_id", "load_date"]

    add_deliveries(archive, delivery("O1", "O1"), days_ago(2))
    add_deliveries(archive, delivery("O1", "O2"), days_ago(1))
    add_deliveries(archive, delivery("O1", "O3"), days_ago(1))
    assert_same_rows(
        read_archived_orders(),
        [
            ("O1", days_ago(2)),
            ("O1", days_ago(2)),
            ("O1", days_ago(1)),
            ("O3", days_ago(1)),
        ],
    )
    add_deliveries(archive, delivery(), days_ago(2))
    assert_same_rows(read_archived_orders(), [("O1", days_ago(1)), ("O3", days_ago(1))])
    assert archive.deliveries(TICKETS).collect() == []


@pytest.mark.parametrize(
    "tickets, complaint",
    [
        ("ticket_id\nT1", "header"),
        (",".join(TICKETS.columns) + "\nT1,C1,soon,,", "Unreadable"),
    ],
)
def test_one_malformed_file_rejects_entire_delivery(
    archive, delivery, tickets, complaint
):
    with pytest.raises(Exception, match=complaint):
        add_deliveries(archive, delivery("O1", tickets=tickets), days_ago(1))
    assert not archive.has(ORDERS)


def test_rejects_missing_load_date_and_unpartitioned_archive(
    spark, archive, delivery, empty_dir
):
    with pytest.raises(ValueError, match="Give the load date"):
        add_deliveries(archive, delivery("O1"))
    with pytest.raises(ValueError, match="not partitioned"):
        add_deliveries(Archive(spark, empty_dir), delivery("O1"), days_ago(1))


def test_export_writes_one_file_per_load_date_regardless_of_input_partitioning(
    spark, empty_dir, tmp_path
):
    input_archive = Archive(spark, str(tmp_path / "scattered"))
    orders = spark.range(0, 160, 1, 8).selectExpr(
        "string(id) AS order_id", "date_from_unix_date(id % 20) AS load_date"
    )
    for feed in FEEDS:
        feed_df = (
            orders if feed == ORDERS else Archive(spark, empty_dir).deliveries(feed)
        )
        feed_df.write.parquet(input_archive.path(feed.source_table))
    source = export_daily_deliveries(input_archive, str(tmp_path / "days"))
    assert len(list((tmp_path / "days" / "orders").rglob("*.csv"))) == 20
    assert_same_rows(source.rows(ORDERS), input_archive.rows(ORDERS))
