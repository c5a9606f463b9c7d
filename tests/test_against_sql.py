"""Check every query that has reference SQL against the result of that SQL on DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from spinledger.crosscheck import has_check_sql
from spinledger.operators.skew import MAX_GROUP_ROWS_KEY
from spinledger.registry import discover_queries
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_sample_tables_path,
    session_settings,
)

# Disable automatic broadcast joins, use a time zone with DST, and lower the skew threshold.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    MAX_GROUP_ROWS_KEY: 10,
}


def assert_scalable_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


def compare(spark, query, folder):
    result_df = query(spark, folder)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, query, folder)


@pytest.fixture(scope="module", autouse=True)
def check_the_plan_of_every_written_frame():
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def sample_store():
    return get_sample_tables_path("sf0.001")


@pytest.fixture(scope="module", params=["sample_store", "awkward_store", "empty_store"])
def comparisons(request, spark):
    """Return a future for each selected query's comparison on one store.

    The queries are small, so running them concurrently is faster.
    """
    folder = request.getfixturevalue(request.param)
    settings = LARGE_CLUSTER_CONF if request.param == "awkward_store" else {}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare, spark, query, folder)
            for query in selected_queries
        }


@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if has_check_sql(query)],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
