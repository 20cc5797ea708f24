"""Test catalog queries against their reference SQL and on empty tables."""

import inspect

import pytest

from clickledger.plans.catalog import all_queries
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    write_tables(directory, {})
    return str(directory)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, REFERENCE_SQL[name], data_dir)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result)
    assert not spark.streams.active


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    grand_total_rows = 1 if name == "cost_breakdown" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == grand_total_rows


def test_streaming_query_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        QUERIES["stream_running_totals"](spark, str(tmp_path))
