"""Check that jobs with reference SQL match it on typical, edge-case and empty tables."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from featurelab.cli import jobs
from tests.support import assert_same_table, physical_plan, run_sql

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|BatchEval|Window.*\n(.*(Sort|Stage).*\n)*.*SinglePartition"
)


def _find_jobs_with_reference_sql():
    for name, job in jobs().items():
        sql_module_name = job.__module__.rpartition(".")[0] + ".sql"
        sql_module = find_spec(sql_module_name) and import_module(sql_module_name)
        if hasattr(sql_module, name.upper()):
            yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize(("job", "sql"), list(_find_jobs_with_reference_sql()))
def test_job_matches_sql(spark, request, executed_plans, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(job(spark, data_dir), run_sql(sql, data_dir))
    assert executed_plans
    assert not [
        plan for plan in executed_plans if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ]
