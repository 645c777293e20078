"""Test streaming jobs under failures, restarts and out-of-order arrival, using small synthetic datasets."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from patronlake import tables as T
from patronlake.feeds import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PROFILE_FEEDS,
    TICKETS,
    WEB_EVENTS,
)
from patronlake.incremental.merges import STATE_TABLES
from patronlake.operators.frames import create_literal_df
from patronlake.period import REPORT_DATE
from patronlake.plans.lineage import PlannedTables
from patronlake.plans.refresh import write_planned_tables
from patronlake.session import clone_session
from patronlake.sources import files
from patronlake.sources.archive import Archive
from patronlake.sources.warehouse import Warehouse
from patronlake.sql_text import render_statement
from patronlake.streaming import customers, events, orders
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.runner import STATE_STORE_CONFIG, Sink
from tests.archives import (
    days_ago,
    customer,
    make_event,
    make_feed_df,
    make_order,
    make_payment,
    make_ticket,
)
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def session(spark):
    return clone_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(session, tmp_path):
    return Inbox(session, str(tmp_path / "inbox"))


@pytest.fixture
def sink(session, tmp_path):
    return Sink(Warehouse(session, str(tmp_path / "warehouse")))


@pytest.fixture
def deliver(inbox):
    return lambda feed, *rows: inbox.deliver(
        feed, make_feed_df(inbox.spark, feed, list(rows), True).coalesce(1)
    )


def alert_on_one_vip(inbox, sink):
    rows = [("C1", "ana@shop.test", "VIP", 1e5), ("C2", "bo@shop.test", "REGULAR", 3e4)]
    schema = (
        "customer_id string, email string, customer_segment string, total_spend double"
    )
    return customers.alert_on_tickets(
        inbox, sink, create_literal_df(inbox.spark, rows, schema)
    )


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    "job, table, expected",
    [
        (
            events.maintain_engagement,
            T.GOLD_ENGAGEMENT,
            [("C1", 3, days_ago(5), days_ago(1), 0, 3, 0, 0, 0, 1, 0, 3)],
        ),
        (
            events.count_daily_traffic,
            events.DAILY_TRAFFIC,
            [(days_ago(1), "WEB", 3, 1), (days_ago(5), "EMAIL", 1, 1)],
        ),
        (
            alert_on_one_vip,
            customers.TICKET_ALERTS,
            [(f"T{n}", "C1", "ana@shop.test", "VIP", 1e5) for n in "123"],
        ),
    ],
    ids=[
        "remembering in silver tables",
        "remembering in a table of ids",
        "remembering in a state store",
    ],
)
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    inbox, sink, deliver, monkeypatch, job, table, expected, committed
):
    deliver(WEB_EVENTS, make_event())
    deliver(TICKETS, make_ticket())
    job(inbox, sink).awaitTermination()
    deliver(TICKETS, make_ticket(), make_ticket("T2"))
    deliver(
        WEB_EVENTS,
        make_event(),
        make_event(channel="email", event_date=days_ago(5)),
        make_event("E2"),
    )
    original_commit = files.create_text

    def failing_commit(*args):
        if committed:
            original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(files, "create_text", failing_commit)
        job(inbox, sink).awaitTermination()
    assert sink.warehouse.snapshot().version == 1 + committed

    deliver(WEB_EVENTS, make_event("E2"), make_event("E3"))
    deliver(TICKETS, make_ticket("T2"), make_ticket("T3"))
    job(inbox, sink).awaitTermination()
    assert_same_rows(sink.warehouse.read(table), expected)


def test_concurrent_streams_share_warehouse_and_use_rocksdb_state_store(
    inbox, sink, deliver
):
    deliver(WEB_EVENTS)
    deliver(TICKETS, make_ticket())
    interval_sink = Sink(sink.warehouse, every="100 milliseconds")
    streams = [
        job(inbox, interval_sink)
        for job in (events.ingest_events, alert_on_one_vip, events.count_daily_traffic)
    ]
    try:
        for rows in (
            [make_event(None, event_date=None)],
            [make_event(None, event_date=None, channel=" web"), make_event()],
        ):
            deliver(WEB_EVENTS, *rows)
            for stream in streams:
                stream.processAllAvailable()
        metrics = streams[1].recentProgress[0].stateOperators[0].customMetrics
    finally:
        for stream in streams:
            stream.stop()
    assert_same_rows(
        sink.warehouse.read(events.DISTINCT_EVENTS).select("event_id"),
        [(None,), ("E1",)],
    )
    assert sink.warehouse.read(events.DAILY_TRAFFIC).first().event_count == 1
    assert any(name.startswith("rocksdb") for name in metrics)
    assert not STATE_STORE_CONFIG.keys() & inbox.spark.conf.getAll.keys()


def test_backlog_is_split_into_micro_batches(inbox, sink, deliver):
    for event_id in ("E1", "E2", "E1"):
        deliver(WEB_EVENTS, make_event(event_id))
    stream = events.maintain_engagement(
        Inbox(inbox.spark, inbox.folder, most_bytes_per_batch=1), sink
    )
    stream.awaitTermination()
    assert [progress.numInputRows for progress in stream.recentProgress] == [1, 1, 1]
    assert sink.warehouse.read(T.GOLD_ENGAGEMENT).first().web_events == 2


def test_stream_rejects_existing_aggregates_without_dedup_state(inbox, sink, deliver):
    deliver(WEB_EVENTS, make_event())
    for table in (events.DAILY_TRAFFIC, T.GOLD_ENGAGEMENT):
        sink.warehouse.replace(table, inbox.spark.range(1))
    with pytest.raises(ValueError, match="own warehouse"):
        events.count_daily_traffic(inbox, sink)
    with pytest.raises(StreamingQueryException, match=f"lacks {T.SILVER_WEB_EVENTS}"):
        events.maintain_engagement(inbox, sink).awaitTermination()


def test_profile_stream_continues_from_batch_refresh(inbox, sink, odd_dir):
    earlier, later = Archive(inbox.spark, odd_dir).split([days_ago(40)])
    write_planned_tables(
        sink.warehouse, PlannedTables(earlier, days_ago(40)), STATE_TABLES
    )
    for feed in PROFILE_FEEDS:
        inbox.deliver(
            feed,
            later.deliveries(feed).union(earlier.after(days_ago(60)).deliveries(feed)),
        )
    customers.maintain_profile(inbox, sink, REPORT_DATE).awaitTermination()
    assert_matches_sql(
        sink.warehouse.read(T.PROFILE), odd_dir, render_statement("customer_profile")
    )


def test_daily_traffic_counts_events_up_to_a_week_late_regardless_of_file_order(
    inbox, sink, deliver
):
    def make_dated_event(event_id, event_days_ago, load_days_ago):
        return make_event(
            event_id,
            event_date=days_ago(event_days_ago),
            load_date=days_ago(load_days_ago),
        )

    batches = [
        [
            make_dated_event("old", 60, 60),
            make_dated_event("first", 17, 17),
            make_dated_event("future", -300, 10),
            make_dated_event("today", 10, 10),
        ],
        [make_dated_event("first", 17, 10), make_dated_event("stale", 18, 10)],
        [make_dated_event("first", 17, 10), make_dated_event("week late", 17, 10)],
        [make_dated_event("old", 60, 55), make_dated_event("held up", 60, 53)],
    ]
    for rows in batches:
        deliver(WEB_EVENTS, *rows)
        events.count_daily_traffic(inbox, sink).awaitTermination()
    assert_same_rows(
        sink.warehouse.read(events.DAILY_TRAFFIC),
        [
            (days_ago(60), "WEB", 2, 1),
            (days_ago(17), "WEB", 2, 1),
            (days_ago(10), "WEB", 1, 1),
        ],
    )
    assert_same_rows(
        sink.warehouse.read(events.OFF_TIME_EVENTS).select("event_id"),
        [("future",), ("stale",)],
    )


def test_daily_traffic_matches_sql_with_one_unordered_file_per_batch(
    inbox, sink, small_dir
):
    inbox.deliver(
        WEB_EVENTS,
        Archive(inbox.spark, small_dir).deliveries(WEB_EVENTS).repartition(4),
    )
    stream = events.count_daily_traffic(
        Inbox(inbox.spark, inbox.folder, most_bytes_per_batch=1), sink
    )
    stream.awaitTermination()
    assert len(stream.recentProgress) == 4
    assert_matches_sql(
        sink.warehouse.read(events.DAILY_TRAFFIC),
        small_dir,
        render_statement("stream_daily_traffic"),
    )


def test_warehouse_with_missing_or_mismatched_checkpoint_is_rejected(
    inbox, sink, deliver, tmp_path
):
    deliver(WEB_EVENTS, make_event())
    other_sink, copied_sink = (
        Sink(Warehouse(inbox.spark, str(tmp_path / name))) for name in ("other", "copy")
    )
    for target_sink in (sink, other_sink):
        events.ingest_events(inbox, target_sink).awaitTermination()
    shutil.copytree(
        sink.warehouse.root,
        copied_sink.warehouse.root,
        ignore=shutil.ignore_patterns("_streams"),
    )
    with pytest.raises(ValueError, match="not the checkpoint"):
        events.ingest_events(inbox, copied_sink)
    shutil.copytree(
        f"{other_sink.warehouse.root}/_streams",
        f"{copied_sink.warehouse.root}/_streams",
    )
    with pytest.raises(ValueError, match="not the checkpoint"):
        events.ingest_events(inbox, copied_sink)


def test_alerts_keep_state_only_for_high_value_customers(inbox, sink, deliver):
    deliver(
        TICKETS,
        make_ticket(),
        make_ticket("T2", customer_id="C2"),
        make_ticket("T3", customer_id="C9"),
    )
    alert_on_one_vip(inbox, sink).awaitTermination()
    (checkpoint,) = Path(sink.warehouse.root).glob("_streams/*/*")
    state_df = inbox.spark.read.format("statestore").load(str(checkpoint))
    assert_same_rows(state_df.select("key.ticket_id"), [("T1",)])


def test_payments_match_in_any_arrival_order_and_unpaid_orders_become_overdue(
    inbox, sink, deliver
):
    def compute_payment_states(as_of):
        orders.match_payments(inbox, sink, as_of).awaitTermination()
        return dict(
            sink.warehouse.read(orders.PAYMENT_STATES)[
                "order_id", "payment_state"
            ].collect()
        )

    deliver(
        ORDERS,
        *(
            make_order(order_id, order_date=days_ago(20))
            for order_id in ("slow", "silent", "cancelled")
        ),
    )
    deliver(
        PAYMENTS,
        make_payment(order_id="prepaid"),
        make_payment(order_id="silent", payment_status="FAILED"),
    )
    assert compute_payment_states(days_ago(13)) == dict.fromkeys(
        ("slow", "silent", "cancelled"), "WAITING"
    )
    deliver(
        ORDERS, make_order("prepaid"), make_order("cancelled", order_status="CANCELLED")
    )
    deliver(PAYMENTS, make_payment(order_id="slow", payment_date=days_ago(12)))
    assert compute_payment_states(REPORT_DATE) == {
        "prepaid": "ON_TIME",
        "slow": "LATE",
        "silent": "OVERDUE",
    }


def test_profile_stream_handles_late_arriving_customer_and_retracts_corrected_spend(
    inbox, sink, deliver
):
    def update_profile():
        customers.maintain_profile(inbox, sink, REPORT_DATE).awaitTermination()
        return sink.warehouse.read(T.PROFILE)[
            "customer_id", "customer_segment", "open_tickets_count", "web_events"
        ]

    deliver(CUSTOMERS, customer())
    deliver(ORDERS, make_order(amount="100000", order_date=days_ago(5)))
    deliver(TICKETS, make_ticket(customer_id="C2"))
    deliver(WEB_EVENTS, make_event(customer_id="C2"))
    assert_same_rows(update_profile(), [("C1", "VIP", 0, 0)])
    deliver(CUSTOMERS, customer("C2"))
    deliver(ORDERS, make_order(amount="25000", customer_id="C2"))
    assert_same_rows(
        update_profile(), [("C1", "OCCASIONAL", 0, 0), ("C2", "REGULAR", 1, 1)]
    )
