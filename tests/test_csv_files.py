"""Tests for CSV reading and writing, using synthetic edge-case and malformed input."""

import csv
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import cycle, product
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id, struct, substring_index
from pyspark.sql.types import StructType

from patronlake.feeds import CUSTOMERS, ORDERS, TICKETS
from patronlake.operators.frames import create_literal_df
from patronlake.plans.refresh import build_tables
from patronlake.session import clone_session
from patronlake.sources.csv_files import (
    CsvFeeds,
    get_latest_export,
    export_csv,
    read_csv,
    write_csv,
)
from patronlake.sources.csv_scan import DIALECT, FILE_COLUMN, scan_csv
from tests.compare import assert_same_rows

HEADER = ",".join(ORDERS.columns)


def test_csv_round_trip_preserves_strings_and_reads_empty_as_null(spark, tmp_path):
    texts = [
        "0123",
        " a ",
        "\t",
        "NULL",
        "a,b",
        '"',
        '""',
        'a"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "澪",
        None,
    ]
    df = create_literal_df(
        spark,
        [(text, text) for text in [*texts, "x" * 100_000, ""]],
        "a string, b string",
    )
    write_csv(df, str(tmp_path / "out"))
    expected = [(text, text) for text in [*texts, "x" * 100_000, None]]
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), expected)


@pytest.mark.parametrize(
    "categories", [("a", '"b", c'), ("a", "b\n\nc", '"d"\r\ne,', "\r", "long\n" * 9000)]
)
def test_large_file_is_split_across_partitions_with_or_without_multiline_fields(
    spread_spark, tmp_path, categories
):
    def get_category(index: int) -> str:
        return (
            categories[index % len(categories)]
            if index % 251 == 0
            else categories[index % 2]
        )

    rows = [
        (f"T{index}", "C1", date(2026, 1, 2), get_category(index), "OPEN")
        for index in range(5000)
    ]
    with open(tmp_path / "tickets.csv", "w", newline="") as file:
        csv.writer(file).writerows([TICKETS.columns, *rows[:9], [], *rows[9:]])
    source = CsvFeeds(
        clone_session(spread_spark, {"spark.sql.files.maxPartitionBytes": "16k"}),
        str(tmp_path),
    )
    tickets_df, record_count = source.counted_rows(TICKETS)
    rows_with_partition_id = tickets_df.select(
        struct("*"), spark_partition_id()
    ).collect()
    assert record_count == 5000
    assert_same_rows([row for row, _ in rows_with_partition_id], rows)
    rows_per_partition = Counter(
        partition_id for _, partition_id in rows_with_partition_id
    )
    assert len(rows_per_partition) >= 8 and max(rows_per_partition.values()) < 1500


def test_unquoted_file_bypasses_csv_parser_and_matches_its_output(
    spark, tmp_path, capsys
):
    texts = [
        b"",
        b" ",
        b" a ",
        b"\t",
        b"#",
        b"\\",
        b"NULL",
        b"\x00",
        b"'",
        b"\xff\xc3",
        "\ufeff澪\u2028\uffff".encode(),
    ]
    lines = [b"", b"a,b", b"", b" \t", *map(b",".join, product(texts, repeat=2))]
    content = b"".join(
        line + line_ending
        for line, line_ending in zip(lines, cycle([b"\n", b"\r\n", b"\r"]))
    )
    (tmp_path / "plain.csv").write_bytes(content + b"last,")
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "256"})
    schema = "a string, b string"
    df = read_csv(session, str(tmp_path), StructType.fromDDL(schema))
    assert_same_rows(
        df, spark.read.options(**DIALECT, mode="FAILFAST").csv(str(tmp_path), schema)
    )
    assert df.count() == len(texts) ** 2 + 1 and df.rdd.getNumPartitions() > 1
    df.explain()
    assert "FileScan csv" not in capsys.readouterr().out


def test_scan_reads_each_record_once_across_plain_quoted_and_multiline_files(
    spark, tmp_path
):
    record_by_file = {
        **{f"plain{index}.csv": ("x", str(index)) for index in range(4)},
        "like_its_header.csv": ("a", "b"),
        "quoted.csv": ("x,y", "z"),
        "two_lines.csv": ("x\ny", "z"),
    }
    for name, record in record_by_file.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([("a", "b"), record])
    (tmp_path / "blank.csv").write_text(" \n")
    scan = scan_csv(spark, str(tmp_path), StructType.fromDDL("a string, b string"))
    df = scan.rows().select(substring_index(FILE_COLUMN, "/", -1), "a", "b")
    assert_same_rows(df, [(name, *record) for name, record in record_by_file.items()])
    assert (scan.count_records().total(), len(scan.plain)) == (7, 4)


def test_reads_single_files_with_custom_names_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(
        f"{HEADER}\r\nO1,,2026-01-02,1.5,PENDING\r\n".encode("utf-8-sig")
    )
    (tmp_path / "helpdesk.csv").write_text(",".join(TICKETS.columns))
    source = CsvFeeds(spark, str(tmp_path), {"tickets": "helpdesk.csv"})
    assert_same_rows(
        source.rows(ORDERS),
        [("O1", None, date(2026, 1, 2), Decimal("1.50"), "PENDING")],
    )
    assert source.rows(TICKETS).collect() == []
    with pytest.raises(FileNotFoundError, match="customers.csv"):
        source.rows(CUSTOMERS)


@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            "customer_id,order_id,order_date,order_amount,order_status\nC1,O1,2026-01-02,1,X",
            "header",
        ),
        (f"{HEADER.upper()}\nO1,C1,2026-01-02,1,X", "header"),
        (f"{HEADER},store\n", "header"),
        ("O1,C1,2026-01-02,1,X", "header"),
        (f"{HEADER}\nO1,C1,2026-01-02,1", "MALFORMED"),
        (f"{HEADER}\nO1,C1,2026-01-02,1,X,Y", "MALFORMED"),
        (f'{HEADER}\nO1,"C\n1",2026-01-02,1', "MALFORMED"),
        (f'{HEADER}\nO1,C1,2026-01-02,1,"X\nO2,C1,2026-01-02,1,X', "MALFORMED"),
        (f"{HEADER}\nO1,C1,2026-02-30,1,X", "Unreadable order_date: 2026-02-30"),
        (f"{HEADER}\nO1,C1,2026-01-02,1.005,X", "Unreadable order_amount: 1.005"),
    ],
)
def test_malformed_file_fails_load(spark, warehouse, tmp_path, content, complaint):
    (tmp_path / "orders.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        build_tables(warehouse, [ORDERS.bronze_table], CsvFeeds(spark, str(tmp_path)))
    assert not warehouse.snapshot().tables


def test_get_latest_export_skips_incomplete_exports(spark, tmp_path):
    export_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_export(spark, export_dir)
    export_csv(spark.range(1), export_dir)
    second_export = export_csv(spark.range(2), export_dir)
    (tmp_path / "export-000003").mkdir()
    assert get_latest_export(spark, export_dir) == second_export
    assert Path(export_csv(spark.range(3), export_dir)).name == "export-000004"
    assert (
        read_csv(
            spark, get_latest_export(spark, export_dir), spark.range(0).schema
        ).count()
        == 3
    )
