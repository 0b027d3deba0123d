"""Compare every query that has reference SQL against DuckDB on sample, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from meterworks.queries.index import all_queries
from tests.helpers import assert_rows_equal, get_physical_plan, run_sql

QUERIES = all_queries()
# These queries need at least one pickup date to determine a time range.
FAILS_WHEN_EMPTY = {"document_time_range", "backfill_documents"}


def get_reference_sql(name):
    sql_module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), name.upper(), None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently in separate sessions, since small jobs spend most of their time waiting."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, results, name, data):
    if data == "empty_dir" and name in FAILS_WHEN_EMPTY:
        with pytest.raises(PySparkException, match="No document has a date"):
            results[name, data].result()
        return
    actual, plan = results[name, data].result()
    expected = run_sql(request.getfixturevalue(data), get_reference_sql(name))
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
