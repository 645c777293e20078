"""Builders for test archives. All names, addresses, numbers and malformed lines are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronlake.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PAYMENTS,
    TICKETS,
    WEB_EVENTS,
    Feed,
)
from patronlake.period import REPORT_DATE
from patronlake.rules import DOMAINS

_OTHER_SCHEMAS = {
    "landing_lines": pa.schema(
        [
            ("feed", pa.string()),
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line", pa.string()),
        ]
    ),
    "erasure_requests": pa.schema(
        [
            ("request_id", pa.int64()),
            ("customer_id", pa.string()),
            ("request_date", pa.date32()),
        ]
    ),
    "saved_searches": pa.schema(
        [
            ("search_id", pa.int64()),
            ("term", pa.string()),
            ("is_literal", pa.bool_()),
            ("segments", pa.list_(pa.string())),
            ("statuses", pa.list_(pa.string())),
        ]
    ),
}


def days_ago(days: int) -> date:
    """Return the date `days` days before the report date."""
    return REPORT_DATE - timedelta(days=days)


def customer(customer_id="C1", **values) -> dict:
    defaults = (
        customer_id,
        "Ana",
        "Lee",
        "ana@shop.test",
        "0123456789",
        "North",
        days_ago(700),
        "ACTIVE",
    )
    return _make_row(CUSTOMERS, defaults, values)


def make_order(order_id="O1", amount="100", **values) -> dict:
    return _make_row(
        ORDERS,
        (order_id, "C1", days_ago(1), amount and Decimal(amount), "COMPLETED"),
        values,
    )


def make_payment(payment_id="P1", amount="100", **values) -> dict:
    return _make_row(
        PAYMENTS,
        (payment_id, "O1", days_ago(1), amount and Decimal(amount), "SUCCESS"),
        values,
    )


def make_ticket(ticket_id="T1", **values) -> dict:
    return _make_row(TICKETS, (ticket_id, "C1", days_ago(1), "ACCOUNT", "OPEN"), values)


def make_event(event_id="E1", **values) -> dict:
    return _make_row(WEB_EVENTS, (event_id, "C1", days_ago(1), "LOGIN", "WEB"), values)


def make_valid_tables() -> dict[str, list[dict]]:
    """Return a minimal set of rows per feed that passes every data quality check."""
    return {
        "customers": [customer()],
        "orders": [make_order()],
        "payments": [make_payment()],
        "tickets": [make_ticket()],
        "web_events": [make_event()],
    }


def make_feed_df(
    spark: SparkSession, feed: Feed, rows: list[dict], delivered: bool = False
) -> DataFrame:
    """Create a DataFrame from feed rows, including the load date if `delivered` is true."""
    schema = feed.delivered_schema if delivered else feed.schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet archive from rows keyed by feed or table name. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    schemas = {
        (feed.name, feed.source_table): to_arrow_schema(feed.delivered_schema)
        for feed in FEEDS
    }
    schemas |= {(name, name): schema for name, schema in _OTHER_SCHEMAS.items()}
    for (name, table), schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{table}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from small pools of edge-case values, so ties, conflicts and boundary values are common."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_id(prefix: str, cardinality: int):
        clean = f"{prefix}{rng.randrange(cardinality):08d}"
        dirty = pick(
            None,
            "",
            " ",
            f" {clean}",
            f"{clean}\N{NO-BREAK SPACE}",
            f"{clean}\t",
            clean.lower(),
        )
        return (
            dirty
            if rng.random() < 0.15
            else pick(clean, clean, clean, f"{prefix}00000042")
        )

    def random_category(column: str):
        clean = pick(*DOMAINS[column])
        dirty = pick(
            None,
            "",
            "  ",
            "OTHER",
            f"\N{EM SPACE}{clean.lower()} ",
            f"{clean}\t",
            "a.b`c",
            "WEB",
        )
        return dirty if rng.random() < 0.25 else clean

    def random_dates(column: str) -> dict:
        boundary = days_ago(
            pick(
                -3,
                0,
                6,
                7,
                8,
                29,
                30,
                31,
                89,
                90,
                91,
                97,
                180,
                181,
                365,
                366,
                372,
                729,
                800,
            )
        )
        event_date = pick(
            boundary,
            boundary,
            days_ago(rng.randrange(120)),
            days_ago(rng.randrange(500)),
        )
        load_date = min(
            event_date + timedelta(days=pick(0, 0, 0, 1, 7, 8, 40, -2)), days_ago(-5)
        )
        if rng.random() < 0.08:
            event_date = pick(None, None, date(1970, 1, 1), date(1, 1, 1))
        return {column: event_date, "load_date": load_date}

    def random_amount():
        return pick(
            None,
            "-0.01",
            "0",
            "0.12",
            "0.13",
            "0.14",
            "100",
            "100",
            "24999.99",
            "25000",
            "25000",
            "50000",
        )

    def with_redeliveries(rows: list[dict]) -> list[dict]:
        redelivered = [
            row | {"load_date": row["load_date"] + timedelta(days=pick(0, 3, 45))}
            for row in rows[::6]
        ]
        return rng.sample(rows + redelivered, len(rows) + len(redelivered))

    first_names = (
        "Ana",
        "ana ",
        "Anna",
        "Aña",
        "Aa",
        "A\N{SLIGHTLY SMILING FACE}a",
        "NULL",
        'Bo "B", Jr.',
        " ",
        None,
    )
    last_names = (
        "Wick",
        "Wick",
        "Wikc",
        "Wic",
        "Dorn",
        "Dorn\nc/o \\Annex",
        "Ek" * 60,
        "Ek" * 60 + "s",
        "",
        None,
    )
    customers = [
        customer(
            random_id("C", 90),
            first_name=pick(*first_names),
            last_name=pick(*last_names),
            email=pick(
                f" U{rng.randrange(60)}@Example.test",
                f"u{rng.randrange(60)}@example.test",
                "a@@b",
                "@x",
                None,
            ),
            phone=pick(
                f"012345{rng.randrange(60)}",
                f"(012) 345-{rng.randrange(60)}",
                "0000000",
                "n/a",
                "",
                None,
            ),
            state=pick("North", " north", "North", "Sörmark", "", None),
            customer_status=random_category("customer_status"),
            **random_dates("registration_date"),
        )
        for _ in range(170)
    ]
    orders = [
        make_order(
            random_id("O", 300),
            random_amount(),
            customer_id=random_id("C", 70),
            order_status=random_category("order_status"),
            **random_dates("order_date"),
        )
        for _ in range(700)
    ]
    payments = [
        make_payment(
            random_id("P", 300),
            random_amount(),
            order_id=random_id("O", 320),
            payment_status=random_category("payment_status"),
            **random_dates("payment_date"),
        )
        for _ in range(600)
    ]
    tickets = [
        make_ticket(
            random_id("T", 150),
            customer_id=random_id("C", 100),
            category=random_category("category"),
            ticket_status=random_category("ticket_status"),
            **random_dates("ticket_date"),
        )
        for _ in range(350)
    ]
    events = [
        make_event(
            random_id("E", 900),
            customer_id=random_id("C", 50),
            event_type=random_category("event_type"),
            channel=random_category("channel"),
            **random_dates("event_date"),
        )
        for _ in range(1500)
    ]
    # Add two dormant VIP customers with the same spend and email address.
    for vip_id in ("C00000101", "C00000102"):
        customers.append(
            customer(vip_id, email="twins@example.test", load_date=days_ago(400))
        )
        orders.append(
            make_order(
                f"O{vip_id}",
                "100000",
                customer_id=vip_id,
                order_date=days_ago(100),
                load_date=days_ago(100),
            )
        )
    feeds = dict(
        zip(
            (feed.name for feed in FEEDS),
            (customers, orders, payments, tickets, events),
        )
    )
    return {name: with_redeliveries(rows) for name, rows in feeds.items()} | {
        "landing_lines": _make_edge_case_lines(rng),
        "saved_searches": _make_edge_case_searches(),
        "erasure_requests": [
            {
                "request_id": i,
                "customer_id": random_id("C", 100),
                "request_date": pick(None, days_ago(0), days_ago(-1)),
            }
            for i in range(40)
        ],
    }


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    header = ",".join(ORDERS.columns)
    headers_by_file = {
        ("orders", "plain.csv"): header,
        ("orders", "quoted.csv"): ",".join(f'"{name}"' for name in ORDERS.columns),
        ("orders", "reordered.csv"): ",".join(reversed(ORDERS.columns)),
        ("orders", "trailing.csv"): header + ",",
        ("orders", "shouting.csv"): header.upper() + ",x,x",
        ("orders", "unclosed.csv"): '"' + header,
        ("orders", "blank.csv"): "",
        ("orders", "headless.csv"): None,
        ("payments", "plain.csv"): ",".join(PAYMENTS.columns),
        ("tickets", "plain.csv"): ",".join(TICKETS.columns),
        ("returns", "plain.csv"): header,
    }
    texts = (
        "O1",
        "",
        '""',
        '"a,""b"""',
        " x ",
        '""""',
        "\\",
        "0123",
        "x" * 5000,
        '"' + 'y""' * 2000 + '"',
    )
    dates = ("2026-07-01",) * 8 + (
        "",
        "2024-02-29",
        "2026-02-29",
        "2026-7-1",
        "2026-07-01 ",
        "2026",
        "0000-01-01",
    )
    amounts = ("12.5",) * 6 + (
        "",
        '"-0.01"',
        "9" * 16 + ".99",
        "1" * 17,
        "1.234",
        "1.",
        "+1",
        "1e3",
        '"1,000"',
    )
    bad_lines = (
        "",
        header,
        "a,b",
        "a,b,c,d,e,f",
        'a"b,,,,',
        '"a"b,,,,',
        '"a,,,,',
        ",,,,",
    )

    def random_line() -> str:
        fields = (
            rng.choice(pool)
            for pool in (texts, ("7", "-12", "0", ""), dates, amounts, ("1.5", "3"))
        )
        return rng.choice(bad_lines) if rng.random() < 0.2 else ",".join(fields)

    rows = [
        (feed, file_name, line_no, line)
        for (feed, file_name), file_header in headers_by_file.items()
        for line_no, line in enumerate(
            [file_header, *(random_line() for _ in range(50))], 1
        )
        if line is not None
    ]
    typed_lines = (
        "n,zero,real,day,none,huge",
        "1,0123,1.5,2026-07-01,," + "9" * 19,
        "-0,1,2,2024-02-29,,1",
    )
    rows += [
        ("customers", "typed.csv", line_no, line)
        for line_no, line in enumerate(typed_lines, 1)
    ]
    rows.append(("customers", "bare.csv", 1, ",".join(CUSTOMERS.columns)))
    return [dict(zip(_OTHER_SCHEMAS["landing_lines"].names, row)) for row in rows]


def _make_edge_case_searches() -> list[dict]:
    searches = [
        (None, None, None, None),
        ("\N{NO-BREAK SPACE} WICK\t", False, [], ["ACTIVE"]),
        ("a.a", False, None, []),
        ("a.a", True, None, []),
        ("dorn.c/o", None, [], []),
        ("(", False, [], []),
        ("\\", True, [], []),
        ("AÑA w", True, ["OCCASIONAL", None, "OCCASIONAL", "REGULAR"], None),
        ("  ", False, [None], []),
        ("", True, ["vip"], []),
        ("^c\\d+2 ", False, [], ["ACTIVE", "DORMANT"]),
    ]
    return [
        dict(zip(_OTHER_SCHEMAS["saved_searches"].names, (i, *row)))
        for i, row in enumerate(searches, 1)
    ]


def _make_row(feed: Feed, defaults: tuple, values: dict) -> dict:
    row = dict(zip(feed.columns, defaults, strict=True)) | {"load_date": days_ago(0)}
    assert values.keys() <= row.keys()
    return row | values
