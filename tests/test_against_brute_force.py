"""Check jobs against sequential or brute-force reference implementations."""

import pytest

from swapshelf.registry import all_jobs
from swapshelf.schema import DEFAULT_CLOCK
from tests import brute_force
from tests.support import assert_rows, sort_rows, read_export, collect_sorted_rows


def make_guard_failure_reference(guard: str):
    return lambda export: [
        (statement, seq, member)
        for statement, outcome, seq, member in brute_force.guard_statements(export)
        if outcome == guard
    ]


EXPECTED = {
    "ledger_replay": lambda export: brute_force.replay(export, DEFAULT_CLOCK)[0],
    "donor_influence": lambda export: brute_force.pagerank(
        brute_force.supply_edges(export)
    ),
    "guard_statements": brute_force.guard_statements,
    "guard_reserve": make_guard_failure_reference("reserve"),
    "guard_receive": make_guard_failure_reference("receive"),
    "stream_admission": brute_force.admission,
    "stream_ledger_postings": brute_force.postings,
    "wish_allocation": brute_force.allocation,
    "exchange_circles": brute_force.circles,
    "misspelt_title_pairs": brute_force.misspelt_pairs,
    "duplicate_title_clusters": brute_force.title_clusters,
    "merge_duplicate_titles": brute_force.merged_titles,
}
CASES = [(name, export) for name in EXPECTED for export in ("medium", "crowded")]


def check_case(spark, exports, job_name, export_name):
    expected = sort_rows(EXPECTED[job_name](read_export(exports[export_name])))
    assert expected
    assert_rows(
        collect_sorted_rows(all_jobs()[job_name](spark, exports[export_name])), expected
    )


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_brute_force(run_case, case):
    run_case(case)
