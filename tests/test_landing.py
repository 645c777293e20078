"""Tests for line-by-line ingestion of delivered files. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

from patronlake.feeds import ORDERS
from patronlake.landing import ingest
from patronlake.landing.lines import read_delivery
from patronlake.operators.frames import create_literal_df
from patronlake.session import clone_session
from patronlake.sources.archive import LANDING_LINES_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import FORCE_SHUFFLE_CONFIG

HEADER = ",".join(ORDERS.columns)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        ("orders", "a b+c%.csv"): [f"line {n}" if n % 7 else "" for n in range(1, 400)],
        ("x", "a.csv"): ["only"],
    }
    for (feed, file_name), lines in files.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / file_name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    session = clone_session(
        spark, FORCE_SHUFFLE_CONFIG | {"spark.sql.files.maxPartitionBytes": "500"}
    )
    expected = [
        (*file, line_no, line)
        for file, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_delivery(session, str(tmp_path)), expected)


def test_ingest_loads_each_file_once_and_quarantines_invalid_lines(spark, warehouse):
    def make_landing_rows(file_name, *lines):
        return [
            ("orders", file_name, line_no, line)
            for line_no, line in enumerate(lines, 1)
        ]

    first_batch = make_landing_rows(
        "a.csv", HEADER, 'O1,"",2026-07-01,1.5," x"', "O2,C1,2026-13-01,1,X"
    ) + make_landing_rows("b.csv", "id", "O3")
    second_batch = make_landing_rows("c.csv", HEADER, "O4,C1,,,X")
    ingest.ingest(
        warehouse, create_literal_df(spark, first_batch, LANDING_LINES_SCHEMA)
    )
    outcomes_df = ingest.ingest(
        warehouse,
        create_literal_df(spark, first_batch + second_batch, LANDING_LINES_SCHEMA),
    )

    assert_same_rows(outcomes_df["file_name", "outcome"], [("c.csv", "LOADED")])
    bronze_df = warehouse.read(ORDERS.bronze_table)
    assert bronze_df.schema == ORDERS.schema
    assert_same_rows(
        bronze_df,
        [
            ("O1", None, date(2026, 7, 1), Decimal("1.5"), " x"),
            ("O4", "C1", None, None, "X"),
        ],
    )
    assert_same_rows(
        warehouse.read(ingest.QUARANTINE),
        [
            ("orders", "a.csv", 3, "BAD_DATE", "O2,C1,2026-13-01,1,X"),
            ("orders", "b.csv", 2, "BAD_HEADER", "O3"),
        ],
    )
