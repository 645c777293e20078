"""Tests for column expressions. All names, numbers and malformed lines are synthetic."""

import csv
import sys
import unicodedata
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patronlake.functions import contacts, fields, money, text
from patronlake.functions.dates import date_text
from patronlake.functions.labels import activity_status, spend_segment
from patronlake.operators.frames import create_literal_df
from patronlake.period import month_ends, month_start, previous_month_end
from patronlake.rules import STRICT_ACTIVITY, SpendBands

# Each Hypothesis example triggers a Spark job, so batch many cases into each one.
FEW_LARGE_EXAMPLES = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def check(spark):
    def assert_maps(column_fn, expected: dict, data_type: str = "string"):
        df = create_literal_df(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn(col("value"))).collect()) == expected

    return assert_maps


def test_space_separators_match_unicode_zs_category():
    zs_chars = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    ]
    assert list(text.SPACE_SEPARATORS) == zs_chars


def test_trimming_preserves_tabs_line_breaks_and_inner_spaces(check):
    padded = f"{text.SPACE_SEPARATORS}a b{text.SPACE_SEPARATORS}"
    check(text.trimmed, {padded: "a b", " \ta\n ": "\ta\n", "   ": "", None: None})


def test_case_conversion_uses_full_unicode_mapping(check):
    check(text.upper_trimmed, {" straße": "STRASSE", "ǆ": "Ǆ", "ı": "I"})
    check(text.lower_trimmed, {"ΟΔΟΣ ": "οδος", "İ": "İ".lower()})


def test_phone_normalization_and_validation(check):
    check(contacts.phone_or_unknown, {" 012 ": " 012 ", "": "", None: "UNKNOWN"})
    check(
        contacts.normalized_phone,
        {
            "+99 (012) 3": "990123",
            "n/a": "UNKNOWN",
            "٣": "UNKNOWN",
            "UNKNOWN": "UNKNOWN",
            None: "UNKNOWN",
        },
    )
    check(
        contacts.usable_phone,
        {"000-0001": "0000001", "123456": None, "777 7777": None, "": None, None: None},
    )


def test_email_validation(check):
    check(
        contacts.usable_email,
        {
            "a@b": "a@b",
            "a@\n": "a@\n",
            "@b": None,
            "a@": None,
            "a@b@c": None,
            "a": None,
        },
    )


def test_segment_lower_bounds_are_inclusive(check):
    lower_bounds = {
        25_000.0: "REGULAR",
        50_000.0: "FREQUENT",
        75_000.0: "HIGH_VALUE",
        100_000.0: "VIP",
    }
    just_below = {
        24_999.99: "OCCASIONAL",
        49_999.99: "REGULAR",
        74_999.99: "FREQUENT",
        99_999.99: "HIGH_VALUE",
    }
    check(spend_segment, lower_bounds | just_below | {None: "OCCASIONAL"}, "double")
    check(
        lambda spend: spend_segment(spend, SpendBands((("BIG", 5),), "SMALL")),
        {5: "BIG", 4: "SMALL"},
        "int",
    )


def test_standard_and_strict_activity_status_boundaries(check):
    standard = {
        -1: "ACTIVE",
        90: "ACTIVE",
        91: "DORMANT",
        365: "DORMANT",
        366: "CHURNED",
        None: "NO_ACTIVITY",
    }
    strict = {
        -1: "ACTIVE",
        29: "ACTIVE",
        30: "AT_RISK",
        89: "AT_RISK",
        90: "INACTIVE",
        None: "INACTIVE",
    }
    check(activity_status, standard, "int")
    check(lambda days: activity_status(days, STRICT_ACTIVITY), strict, "int")


def test_currency_and_date_formatting(check):
    check(
        money.dollar_text,
        {0.0: "$0.00", 1234.5: "$1,234.50", 1e12: "$1,000,000,000,000.00"},
        "double",
    )
    check(date_text, {date(987, 1, 2): "0987-01-02", None: "N/A"}, "date")


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(st.integers(0, 10**11), min_size=1, max_size=4),
        min_size=40,
        max_size=60,
    )
)
@example(
    [[12, 13], [13, 14], [267, 268], [100, 101], [1, 0, 0], [123456788, 123456789]]
)
def test_mean_rounds_half_even_to_cents(spark, groups):
    rows = [
        (group_id, Decimal(cents) / 100)
        for group_id, amounts in enumerate(groups)
        for cents in amounts
    ]
    means_df = (
        create_literal_df(spark, rows, "id int, amount decimal(18,2)")
        .groupBy("id")
        .agg(money.round_to_cents(money.mean("amount")))
    )
    assert dict(means_df.collect()) == {
        group_id: float(
            (Decimal(sum(amounts)) / len(amounts)).quantize(1, ROUND_HALF_EVEN) / 100
        )
        for group_id, amounts in enumerate(groups)
    }


def test_split_line(check):
    long_field = 'a"' * 50_000
    check(
        fields.split_line,
        {
            "a, b,,": ["a", " b", None, None],
            '"a,b","","""",\\': ["a,b", None, '"', "\\"],
            '"{}"'.format(long_field.replace('"', '""')): [long_field],
            "": [None],
            '"open,b': None,
            'a"b': None,
            '"a"b': None,
            ' "a"': None,
            '"a"\n': None,
        },
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=50,
    )
)
def test_split_line_parses_csv_writer_output(check, records):
    class EchoBuffer:
        write = str

    writer = csv.writer(EchoBuffer(), lineterminator="")
    check(
        fields.split_line,
        {
            writer.writerow(record): [field or None for field in record]
            for record in records
        },
    )


def test_dates_and_amounts_are_parsed_strictly(check):
    invalid_dates = (
        "2026-02-29",
        "2026-7-01",
        "2026",
        "2026-07-01 ",
        "2026-07-01\n",
        "2026-07-01T0",
        "0000-01-01",
    )
    check(
        fields.read_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    invalid_amounts = ("1.234", "1.", ".5", "+1", "1e3", "1,000", " 1", "1" * 17, "٣")
    check(
        fields.read_amount,
        {"-007.5": Decimal("-7.50")} | dict.fromkeys(invalid_amounts),
    )


def test_calendar_arithmetic():
    assert month_start(date(2026, 1, 15), 1) == date(2025, 12, 1)
    assert previous_month_end(date(2024, 3, 31)) == date(2024, 2, 29)
    assert month_ends(date(2026, 2, 28), 2) == [date(2026, 1, 31), date(2026, 2, 28)]
    assert month_ends(date(2026, 2, 27), 2) == [date(2025, 12, 31), date(2026, 1, 31)]
