"""Test that iterative, sampling and model-fitting jobs complete on empty input."""

import pytest

from swapshelf.plain_sql import statement_for
from swapshelf.registry import all_jobs

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if statement_for(job) is None and not job.__module__.startswith("swapshelf.plans")
}


def check_case(spark, exports, job_name):
    rows = JOBS[job_name](spark, exports["empty"]).collect()
    if job_name == "repair_orphans":
        assert [row[1:] for row in rows] == [(0, 0, 0, 0)] * 9
    else:
        assert rows == []


@pytest.mark.parametrize("case", [(name,) for name in JOBS], ids="".join)
def test_empty_export_returns_empty_result(run_case, case):
    run_case(case)
