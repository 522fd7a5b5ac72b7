"""Test that sketch estimates stay within their error bounds."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from swapshelf.estimates import jobs
from swapshelf.estimates.sketches import find_heavy_hitters
from tests.support import connect, collect_sorted_rows

ISSUES_SQL = """
    SELECT DISTINCT s.id, id_categories, received_by, registred_at, updated_at
    FROM books_on_stock s JOIN books_links USING (id_books)
    WHERE received_by IS NOT NULL
        AND id_categories IN (SELECT id FROM lookups WHERE kind = 'category')
"""


@pytest.fixture(params=["large", "crowded"])
def source(request, exports):
    return exports[request.param]


@pytest.fixture
def issues(source):
    with connect(source) as connection:
        return [row[1:] for row in connection.execute(ISSUES_SQL).fetchall()]


def test_active_takers_are_within_five_percent(spark, source, issues):
    recipients = defaultdict(list)
    for category, recipient_id, _, issued_at in issues:
        for period in (f"{issued_at:%Y-%m}", "all") if issued_at else ():
            recipients[category, period].append(recipient_id)
    rows = collect_sorted_rows(jobs.approx_active_takers(spark, source))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(ids)) for key, ids in recipients.items()
    )
    for category, period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(recipients[category, period])), rel=0.05
        )


def test_category_overlaps_are_within_five_percent(spark, source, issues):
    recipients = defaultdict(set)
    for category, recipient_id, *_ in issues:
        recipients[category].add(recipient_id)
    rows = collect_sorted_rows(jobs.approx_category_overlap(spark, source))
    assert [row[:2] for row in rows] == list(combinations(sorted(recipients), 2))
    for a, b, union_estimate, intersection_estimate in rows:
        union_size = len(recipients[a] | recipients[b])
        assert union_estimate == pytest.approx(union_size, rel=0.05)
        assert intersection_estimate == pytest.approx(
            len(recipients[a] & recipients[b]), abs=0.05 * union_size
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_shelf_time_quantile_rank_error_is_within_half_a_percent(spark, source, issues):
    shelf_times = defaultdict(list)
    for category, _, registered_at, issued_at in issues:
        if registered_at and issued_at and issued_at >= registered_at:
            shelf_times[category].append(
                int((issued_at - registered_at).total_seconds())
            )
    rows = collect_sorted_rows(jobs.approx_shelf_time_quantiles(spark, source))
    assert [row[:2] for row in rows] == sorted(
        (key, len(times)) for key, times in shelf_times.items()
    )
    for category, count, *estimates in rows:
        sorted_times = sorted(shelf_times[category])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert sorted_times[min_rank - 1] <= estimate <= sorted_times[max_rank - 1]


def test_finds_heavy_hitter_at_exact_threshold_among_unique_values(spark):
    copies_df = spark.range(50_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 1021 = 1 THEN -2 ELSE id END AS id_books",
        "CAST(NULL AS bigint) AS received_from",
        "IF(id = 5, 9L, NULL) AS received_by",
    )
    assert collect_sorted_rows(find_heavy_hitters(copies_df)) == [
        ("taker", 9, 1, 1),
        ("title", -1, 50, 50_000),
    ]
