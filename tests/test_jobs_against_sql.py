"""Tests that every job with a DuckDB reference query returns the same rows as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from casetally.operators.timeline import SLICE_ROWS_SETTING
from casetally.plans.catalogue import JOBS
from tests.support import assert_matches_sql, get_physical_plan, scale_dir, settings

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}
ORDERS_JOB = "mapped_source_report"

# Force large-table query plans on small inputs: slice cases and handle skewed keys separately.
LARGE_TABLE_SETTINGS = {
    SLICE_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def check(spark, name, data_dir):
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, SQL_BY_JOB[name], data_dir)
    plan = get_physical_plan(result)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark):
    """Check the selected jobs concurrently, as inputs are small, and return completed futures."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    conf_overrides = LARGE_TABLE_SETTINGS if request.param == "awkward" else {}
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    job_names = {item.callspec.params["name"] for item in selected_tests}
    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, spark, name, data_dir)
            for name in sorted(job_names)
        }


@pytest.mark.parametrize("name", [name for name in SQL_BY_JOB if name != ORDERS_JOB])
def test_job_matches_sql_on_case_tables(checks, name):
    checks[name].result()


def test_job_matches_sql_on_order_tables(spark):
    check(spark, ORDERS_JOB, scale_dir("sf0.01"))
