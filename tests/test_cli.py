"""End-to-end CLI tests, from synthetic CSV input to query results."""

import re

import pytest

from patronlake import cli
from patronlake.feeds import FEEDS, ORDERS, WEB_EVENTS
from patronlake.registry import discover_queries
from patronlake.streaming.inbox import Inbox
from tests.archives import (
    customer,
    make_event,
    make_feed_df,
    make_order,
    make_valid_tables,
)


def write_feeds(folder, tables: dict[str, list[dict]]) -> str:
    for feed in FEEDS:
        lines = [
            feed.columns,
            *(
                [str(row[name]) for name in feed.columns]
                for row in tables.get(feed.name, [])
            ),
        ]
        (folder / feed.name).mkdir(parents=True)
        (folder / feed.name / "part.csv").write_text("\n".join(map(",".join, lines)))
    return str(folder)


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args: str, code: int = 0) -> str:
        assert cli.main([*args, "--warehouse", warehouse.root]) == code
        captured = capsys.readouterr()
        return re.sub(r" *\| *", "|", captured.out + captured.err)

    return run_command


def test_builds_each_layer_and_queries_data_product(run, tmp_path):
    source_args = ("--source", write_feeds(tmp_path / "first", make_valid_tables()))
    as_of_args = ("--as-of", "2026-08-15")
    assert "Run a refresh first" in run("explore", code=2)
    assert "|bronze_orders|1|5|" in run("bronze", *source_args)
    assert "|silver_orders_active|1|5|" in run("silver")
    assert "|gold_customer_tickets|1|1|" in run("gold")
    assert "|OCCASIONAL|1|" in run("product", *as_of_args)
    assert run("check", *source_args).count("|true|") == 41

    run("product", "--strict", *as_of_args)
    assert "|C1|Ana|Lee|ana@shop.test|OCCASIONAL|AT_RISK|" in run(
        "explore", "ANA L", "--strict", "--status", "AT_RISK"
    )
    assert "not a regular expression" in run("explore", "(", code=2)
    assert "spend_text|$100.00" in run("lookup", "C1")
    assert "|total_spend|8|double|Summed amount" in run("catalog", "customer_profile")
    assert "export-000001" in run("export", str(tmp_path / "exports"))

    incremental_dir = write_feeds(
        tmp_path / "second",
        {"orders": [make_order("O2"), make_order("O3", customer_id="C9")]},
    )
    assert "Applied day two" in run(
        "apply", "day two", "--source", incremental_dir, *as_of_args
    )
    assert run("compact", "customer_profile").count("/customer_profile/write=") == 2
    assert "|total_spend|8|double|Summed amount" in run("catalog", "customer_profile")
    assert "|200.0|" in run("sql", "SELECT total_spend FROM customer_profile")
    assert "|orphan_orders|1|false|" in run("check", "--only", "quick", code=1)


def test_publish_exits_nonzero_when_quality_gate_fails(run, warehouse, tmp_path):
    source_dir = write_feeds(tmp_path / "feeds", make_valid_tables() | {"payments": []})
    assert "|41|1|1|false|1|0|0.0|" in run("publish", "--source", source_dir, code=1)
    assert not warehouse.snapshot().tables


def test_archive_quarantine_facets_and_erasure_end_to_end(
    run, spark, warehouse, tmp_path
):
    feeds = make_valid_tables()
    feeds["customers"].append(customer("C2"))
    feeds["orders"].append(make_order("O2", customer_id="C9"))
    archive_args = ("--archive", str(tmp_path / "archive"))
    inbox_dir = str(tmp_path / "inbox")
    as_of_args = ("--as-of", "2026-06-30")
    source_args = ("--source", write_feeds(tmp_path / "feeds", feeds))
    assert (
        cli.main(
            [
                "archive",
                *source_args,
                *archive_args,
                "--load-date",
                "2026-06-30",
                "--inbox",
                inbox_dir,
            ]
        )
        == 0
    )
    assert "|41|0|0|true|2|2|100.0|" in run(
        "quarantine", *archive_args, *as_of_args, "--database", "from_csv"
    )
    assert spark.table("from_csv.customer_profile").count() == 2
    assert "|from_csv|customer_profile|" in run("share")

    overview = run("overview")
    assert (
        "|customer_segment|OCCASIONAL|2|C1|C1 \N{EM DASH} Ana Lee|$100.00|" in overview
    )
    assert (
        "|customer_activity_status|DORMANT|0|NULL|NULL|NULL|" in overview
        and "|table|bronze_orders|2|" in overview
    )
    assert "|customer_status|ACTIVE|1|" in run(
        "query", "facet_values", "--archive", "unread"
    )

    requests_path = tmp_path / "requests.csv"
    requests_path.write_text("request_id,customer_id,request_date\n1, c1,\n")
    erase_output = run("erase", str(requests_path), code=1)
    assert (
        "|customer_profile|2|1|" in erase_output
        and "Still to rebuild: reports/" in erase_output
    )
    assert spark.table("from_csv.customer_profile").first().customer_id == "C2"
    run("stream", "traffic", "--inbox", inbox_dir)
    assert warehouse.read("daily_traffic").count() == 1


def test_ingest_and_stream_commands(run, spark, warehouse, tmp_path):
    assert "|orders|LOADED|1|" in run(
        "ingest", write_feeds(tmp_path / "delivery", make_valid_tables())
    )
    assert warehouse.read(ORDERS.bronze_table).count() == 1
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    inbox.deliver(
        WEB_EVENTS, make_feed_df(spark, WEB_EVENTS, [make_event()], delivered=True)
    )
    run("stream", "traffic", "--inbox", inbox.folder)
    assert "|2026-06-29|WEB|1|1|" in run("sql", "TABLE daily_traffic")


def test_registered_query_persists_tables_and_result(
    run, spark, warehouse, small_dir, tmp_path
):
    run(
        "query",
        "customer_history",
        "--archive",
        small_dir,
        "--output",
        str(tmp_path / "result"),
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == warehouse.read("customer_history").count()
        > 0
    )
    assert "takes no warehouse_dir" in run(
        "query", "source_profile", "--archive", small_dir, code=2
    )


def test_lists_all_queries_with_descriptions(spark, capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_inspect_does_not_require_warehouse(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "inspect",
                "relationships",
                "--source",
                write_feeds(tmp_path, make_valid_tables()),
            ]
        )
        == 0
    )
    assert "feed_payments" in capsys.readouterr().out
