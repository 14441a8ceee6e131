"""Test that every query with a SQL definition returns the same rows as that SQL and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from auditsift.catalog import discover_queries
from auditsift.definitions import build_definition_sql, definitions
from tests.compare import assert_same_rows, connect, physical_plan, collect_rows

QUERIES_WITH_DEFINITIONS = {
    name: query for name, query in discover_queries().items() if name in definitions()
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because small queries leave most cores idle."""

    def run_query(name):
        result = QUERIES_WITH_DEFINITIONS[name](spark, data_dir)
        return result, collect_rows(result)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(runs, data_dir, name):
    expected = connect(data_dir).sql(build_definition_sql(name))
    result, rows = runs[name].result()
    plan = physical_plan(result)

    assert result.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert rows, "the test tables should give this query something to find"
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert expensive_operator not in plan
    assert not re.search(
        "ReadSchema: .*creationDate", plan
    ), "no query needs the whole identity"
