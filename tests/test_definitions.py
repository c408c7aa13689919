"""Check that every job with a reference SQL definition matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from climbout.catalog import get_all_jobs
from climbout.definitions import has_definition
from tests.support import assert_matches_reference_sql, get_physical_plan

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_definition(name)]

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected comparisons to a thread pool, since a job uses only about one core on small tables."""

    def run_comparison(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        assert_matches_reference_sql(result_df, name, data_dir)
        return get_physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("dataset", ["small_dir", "messy_dir", "empty_dir"])
def test_job_matches_reference_sql_without_slow_operators(comparisons, dataset, name):
    plan = comparisons[name, dataset].result()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
