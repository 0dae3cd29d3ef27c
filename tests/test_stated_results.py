"""Check that every plan with a reference SQL query matches DuckDB's result, including on edge-case rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyloom.plans import find_plans
from tallyloom.plans.statements import list_statement_names
from tests.support import assert_same_rows, run_reference_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in find_plans().items() if name in list_statement_names()
}


@pytest.fixture(scope="module")
def outcomes(spark, data, request) -> Iterator[dict[str, Future]]:
    """Yield futures for the result rows and physical plan of each selected plan.

    Plans run concurrently because that is faster on tiny tables.
    """

    def run_plan(name: str):
        result_df = PLANS_WITH_SQL[name](spark, data)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_plan, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(name, outcomes, data):
    actual, physical_plan = outcomes[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_reference_sql(data, name))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan
