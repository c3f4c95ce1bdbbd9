"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries import get_named_queries, load_sql_statements
from tests.checks import assert_same_rows, run_sql

QUERIES = get_named_queries()
STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def results(request, spark, data_folders):
    """Run the selected cases concurrently, as one query on small tables leaves most cores idle."""

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, data_folders[folder]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_folders, name, folder):
    expected = run_sql(data_folders[folder], STATEMENTS[name])
    actual = results[name, folder].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows or folder == "empty"


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_reference_sql_accept_empty_tables(results, name, folder):
    expected_row_counts = {"compact_folders_with_receipts": 3, "sheet_upload_ranges": 1}
    assert results[name, folder].result().num_rows == expected_row_counts.get(name, 0)
