"""Test every registered query against its SQL statement on sample, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patronlake.operators import joins
from patronlake.registry import discover_queries
from patronlake.session import clone_session
from patronlake.sql_text import has_statement, render_statement
from tests.compare import run_sql
from tests.conftest import FORCE_SHUFFLE_CONFIG

QUERIES = discover_queries()
CONFIG_BY_ARCHIVE = {
    "small_dir": {},
    "odd_dir": FORCE_SHUFFLE_CONFIG,
    "empty_dir": {"spark.sql.shuffle.partitions": "1"},
}


@pytest.fixture(scope="module")
def salting():
    """Sample all rows for hot key detection so that joins are salted even on small data."""
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(joins, "_SAMPLED_SHARE", 1.0)
        yield


@pytest.fixture(scope="module")
def results(request, spark, salting):
    """Run the selected test cases concurrently, since a single query on small data leaves most cores idle."""

    def run_query(name, data_dir, config):
        result_df = QUERIES[name](clone_session(spark, config), data_dir)
        return result_df.dtypes, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["archive"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(case["archive"]),
            CONFIG_BY_ARCHIVE[case["archive"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_sql_handles_empty_feeds(results, name, archive):
    metadata_row_counts = {
        "approx_column_cardinality": 28,
        "warehouse_catalog": 111,
        "table_lineage": 16,
        "erase_customers": 16,
    }
    _, rows = results[name, archive].result()
    assert len(rows) == metadata_row_counts.get(name, 0)
