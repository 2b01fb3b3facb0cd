"""Test that every catalog query with reference SQL exactly matches the DuckDB result."""

import pytest

from hotzones.plans.catalog import all_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = {name: query for name, query in all_queries().items() if query.sql}

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name].run(spark, data_dir)
    assert_matches_sql(result, QUERIES[name].sql, data_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name].run(spark, empty_dir), QUERIES[name].sql, empty_dir
    )
