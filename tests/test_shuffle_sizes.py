"""Test that shuffle partitions scale up with input size. Each shuffle task writes one output file."""

import pytest

from patronlake import tables as T
from patronlake.feeds import WEB_EVENTS
from patronlake.models import queries as models
from patronlake.models.features import build_examples
from patronlake.plans import refresh
from patronlake.plans.trial import build_product_warehouse
from patronlake.session import clone_session, get_shuffle_partitions, shuffles_for
from patronlake.sources.archive import Archive
from patronlake.sources.warehouse import open_warehouse
from patronlake.streaming import events
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.runner import Sink
from tests.archives import days_ago, customer, make_event, make_order, write_archive


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr("patronlake.session._ROWS_PER_PARTITION", 20)
    no_coalesce_config = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(
        spark, no_coalesce_config | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def archive(session, tmp_path):
    ids = [f"C{i}" for i in range(40)]
    archive_dir = write_archive(
        tmp_path / "archive",
        customers=list(map(customer, ids)),
        orders=[
            make_order(f"O{cid}", customer_id=cid, order_date=days_ago(90))
            for cid in ids
        ],
        web_events=[
            make_event(
                f"E{cid}",
                customer_id=cid,
                event_date=days_ago(90),
                load_date=days_ago(90),
            )
            for cid in ids
        ],
    )
    return Archive(session, archive_dir)


def count_rows_and_files(df) -> tuple[int, int]:
    return df.count(), len(df.inputFiles())


def test_overlapping_contexts_use_max_partition_count_and_restore_session_config(
    session,
):
    large_context = shuffles_for(session, 81)
    large_context.__enter__()
    with pytest.raises(ZeroDivisionError), shuffles_for(session, 60), shuffles_for(
        session, 0
    ):
        assert get_shuffle_partitions(session) == 5
        large_context.__exit__(None, None, None)
        assert get_shuffle_partitions(session) == 3
        raise ZeroDivisionError
    assert get_shuffle_partitions(session) == 1


def test_daily_traffic_dedup_scales_shuffle_partitions_with_batch_and_stored_ids(
    session, archive, tmp_path
):
    inbox = Inbox(session, str(tmp_path / "inbox"))
    warehouse = open_warehouse(session)
    first_batch_df = archive.deliveries(WEB_EVENTS)
    second_batch_df = first_batch_df.withColumn(
        "event_id", first_batch_df["customer_id"]
    )
    for batch_df, expected in (
        (first_batch_df, (80, 4)),
        (second_batch_df, (120, 4 + 8)),
    ):
        inbox.deliver(WEB_EVENTS, batch_df)
        events.count_daily_traffic(inbox, Sink(warehouse)).awaitTermination()
        assert (
            count_rows_and_files(warehouse.read(events.DAILY_TRAFFIC_IDS)) == expected
        )
    assert warehouse.read(events.DAILY_TRAFFIC).collect() == [
        (days_ago(90), "WEB", 80, 40)
    ]


def test_features_and_retention_priorities_scale_shuffle_partitions(session, archive):
    assert count_rows_and_files(build_examples(archive, days_ago(0)).scoring) == (40, 4)
    assert count_rows_and_files(
        models.retention_priorities(session, archive.folder)
    ) == (40, 4)


def test_churn_model_scales_shuffle_partitions(session, archive):
    assert count_rows_and_files(models.churn_model(session, archive.folder)) == (40, 4)


def test_spend_forecast_scales_shuffle_partitions(session, archive):
    assert count_rows_and_files(models.spend_forecast(session, archive.folder)) == (
        40,
        4,
    )


def test_product_build_from_archive_scales_shuffle_partitions(archive):
    assert count_rows_and_files(build_product_warehouse(archive).read(T.PROFILE)) == (
        40,
        6,
    )


def test_stored_event_aggregation_scales_shuffle_partitions(session, archive):
    warehouse = open_warehouse(session)
    refresh.build_tables(
        warehouse,
        [WEB_EVENTS.bronze_table, T.SILVER_WEB_EVENTS, T.GOLD_ENGAGEMENT],
        archive,
    )
    assert count_rows_and_files(warehouse.read(T.GOLD_ENGAGEMENT)) == (40, 2)
