"""Check that every job with a reference SQL query returns the same result as that query."""

import re

import pytest

from swapshelf.plain_sql import statement_for
from swapshelf.registry import all_jobs
from tests.support import assert_matches_sql, get_query_plan

JOBS = {name: job for name, job in all_jobs().items() if statement_for(job)}
CASES = [(name, export) for export in ("medium", "crowded") for name in JOBS]

# Cases run concurrently and share the catalog, so each uses unique database names.
DATABASES = {
    "dataset_install": ["database"],
    "dataset_provision": ["live", "blank"],
    "sql_desk_session": ["database"],
}


def check_case(spark, exports, job_name, export_name):
    job, folder = JOBS[job_name], exports[export_name]
    databases = {
        option: f"{job_name}_{export_name}_{option}"
        for option in DATABASES.get(job_name, [])
    }
    result_df = job(spark, folder, **databases)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )
    assert assert_matches_sql(result_df, folder, statement_for(job)) > 0


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(run_case, case):
    run_case(case)
