"""Test that task count, not task size, grows with the input. Spark counts every file as at least 4 MB."""

import pytest

from patronlake.feeds import WEB_EVENTS
from patronlake.incremental import snapshots
from patronlake.period import REPORT_DATE, month_ends
from patronlake.sources.archive import Archive
from patronlake.sources.warehouse import Warehouse
from patronlake.streaming.inbox import Inbox
from tests.archives import customer, write_archive


@pytest.fixture
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "1")
    return new_session


@pytest.fixture
def sixteen_files(spark):
    return spark.range(0, 16, 1, 16).selectExpr("string(id) AS event_id")


def test_archive_is_read_in_small_partitions_unless_overridden_by_session(
    session, sixteen_files, tmp_path
):
    sixteen_files.write.parquet(str(tmp_path / "feed_web_events.parquet"))
    assert Archive(session, str(tmp_path)).rows(WEB_EVENTS).rdd.getNumPartitions() == 4
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert Archive(session, str(tmp_path)).rows(WEB_EVENTS).rdd.getNumPartitions() == 1


def test_aggregation_partitions_scale_with_snapshot_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "_ROW_SNAPSHOTS_PER_TASK", 100)
    archive = Archive(
        spark, write_archive(tmp_path, customers=[customer(f"C{i}") for i in range(50)])
    )
    for months in (6, 12):
        snapshots_df = snapshots.build_profile_snapshots(
            archive, month_ends(REPORT_DATE, months)
        )
        assert snapshots_df.rdd.getNumPartitions() == months / 2


def test_warehouse_table_is_read_in_small_partitions(session, sixteen_files, warehouse):
    warehouse.replace("events", sixteen_files)
    assert Warehouse(session, warehouse.root).read("events").rdd.getNumPartitions() == 4


def test_stream_backlog_is_read_in_small_partitions(session, sixteen_files, tmp_path):
    inbox = Inbox(session, str(tmp_path))
    task_counts = []
    inbox.deliver(WEB_EVENTS, sixteen_files)
    writer = inbox.rows(WEB_EVENTS).writeStream.foreachBatch(
        lambda df, _: task_counts.append(df.rdd.getNumPartitions())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert task_counts == [4]
