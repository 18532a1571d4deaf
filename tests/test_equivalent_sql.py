"""Compare each query that has a SQL equivalent with DuckDB on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from epimart.equivalent_sql import load_equivalent_sql
from epimart.errors import MissingInputError
from epimart.named_queries import named_queries
from tests.support import assert_matches_sql, connect_duckdb

STATEMENTS = load_equivalent_sql()
QUERIES = named_queries()

SNAPSHOT_DEPENDENT_QUERIES = {
    "curate_flu_weekly",
    "curate_flu_weekly_mmwr",
    "curate_hospital_daily",
    "scan_latest_snapshot",
}


def compare(spark, name, folder, data_dir):
    if folder == "empty" and name in SNAPSHOT_DEPENDENT_QUERIES:
        with pytest.raises(MissingInputError):
            QUERIES[name](spark, data_dir)
    else:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), connect_duckdb(data_dir), STATEMENTS[name]
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {
        folder: request.getfixturevalue(f"{folder}_dir") for _, folder in cases
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(compare, spark, *case, data_dirs[case[1]]) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_equivalent_sql_handle_empty_tables(spark, empty_dir, name):
    expected_count = 1 if name == "approx_snapshot_cardinality" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count
