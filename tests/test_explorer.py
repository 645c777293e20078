"""Tests for customer search and ad hoc SQL on a small synthetic profile table."""

import pytest
from pyspark.errors import AnalysisException

from patronlake.explorer import adhoc, search
from patronlake.explorer.search import Search
from patronlake.operators.frames import create_literal_df
from patronlake.sources.archive import SAVED_SEARCHES_SCHEMA
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def profile(spark):
    rows = [
        ("C1", "Abc", None, "ana@shop.test", "VIP", "ACTIVE", 9.0),
        ("C2", "a.c", "Lee", None, "REGULAR", "DORMANT", 9.0),
        (None, "Émile", "Lee", None, "VIP", "CHURNED", 9.0),
    ]
    string_columns = (
        *search.SEARCHED_COLUMNS,
        "customer_segment",
        search.STATUS_COLUMN,
    )
    return create_literal_df(
        spark,
        rows,
        "".join(f"{name} string, " for name in string_columns) + "total_spend double",
    )


@pytest.mark.parametrize(
    "request_, expected",
    [
        (Search("a.c"), ["C1", "C2"]),
        (Search("a.c", is_literal=True), ["C2"]),
        (Search(" ABC ANA@\n"), ["C1"]),
        (Search("^éMILE"), [None]),
        (Search(" ", [], []), ["C1", "C2", None]),
        (Search(segments=["VIP"], statuses=["ACTIVE", "DORMANT"]), ["C1"]),
        (Search(segments=[None]), []),
    ],
)
def test_search(profile, request_, expected):
    assert [
        row.customer_id for row in search.find_customers(profile, request_).collect()
    ] == expected
    assert search.count_matches(profile, request_).first() == (len(expected), 3)


def test_invalid_regex_fails_fast(profile):
    with pytest.raises(ValueError, match="not a regular expression"):
        search.find_customers(profile, Search("(a"))
    assert search.find_customers(profile, Search("(a", is_literal=True)).collect() == []


def test_counts_saved_searches_across_multiple_scans(spark, profile, monkeypatch):
    monkeypatch.setattr(search, "SEARCHES_PER_SCAN", 2)
    terms = ["(?<=c )lee", "[", "émile", "nobody", "lee"]
    saved_df = create_literal_df(
        spark,
        [(n, term, None, None, None) for n, term in enumerate(terms)],
        SAVED_SEARCHES_SCHEMA,
    )
    assert_same_rows(
        search.count_saved_searches(profile, saved_df).drop("total_customers"),
        [
            (0, True, 1, "C2"),
            (1, False, 0, None),
            (2, True, 1, None),
            (3, True, 0, None),
            (4, True, 2, "C2"),
        ],
    )


def test_run_sql_drops_temp_views_and_never_replaces_existing_views(spark):
    session = spark.newSession()
    result_df = adhoc.run_sql(
        session, "SELECT '{x}', sum(id) FROM numbers", {"numbers": session.range(4)}
    )
    with pytest.raises(AnalysisException):
        adhoc.run_sql(
            session, "SELECT missing FROM numbers", {"numbers": session.range(4)}
        )
    assert not session.catalog.tableExists("numbers")
    assert result_df.first() == ("{x}", 6)

    session.range(1).createTempView("mine")
    with pytest.raises(AnalysisException):
        adhoc.run_sql(session, "SELECT * FROM mine", {"mine": session.range(4)})
    assert session.table("mine").count() == 1
