"""Check each named query that has expected SQL against the result of running that SQL in DuckDB."""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from plantdesk.plans.catalogue import load_expected_sql, discover_queries
from plantdesk.schemas import TICKET_FIELDS
from tests.comparing import assert_results_equal, run_sql

QUERIES = discover_queries()
QUERIES_WITH_EXPECTED_SQL = [
    name for name, query in QUERIES.items() if load_expected_sql(query)
]

# Columns the expected SQL cannot reproduce, as they depend on write time or JSON escaping.
UNCHECKED_COLUMNS = {
    "sensor_stream_fan_out": ["data_loaded_at"],
    "publish_tickets": ["payload"],
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected queries, run concurrently as small jobs mostly wait on Spark."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_result_equals_its_statement
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_result_equals_its_statement(results, request, name, tables):
    result = results[name, tables].result()
    expected = run_sql(
        load_expected_sql(QUERIES[name]), request.getfixturevalue(tables)
    )

    assert_results_equal(result, expected, ignoring=UNCHECKED_COLUMNS.get(name, ()))
    assert result.num_rows or tables == "empty_dir"
    assert not any(
        result[column].null_count for column in UNCHECKED_COLUMNS.get(name, ())
    )
    if name == "publish_tickets":
        for row in result.to_pylist():
            assert list(json.loads(row["payload"]).items()) == [
                (k, row[k]) for k in TICKET_FIELDS
            ]
