"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest

from swapshelf import open_exchange
from swapshelf.catalog.jobs import user_comments, view_books
from swapshelf.insights.jobs import title_shortage
from swapshelf.ledger.counters import POINTS
from swapshelf.ledger.jobs import user_points
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.reports.jobs import report_top_wished_categories
from tests.support import get_query_plan


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast disabled and a 1 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


def test_hot_key_uses_skew_join_when_joined_to_own_aggregate(as_if_large):
    df = as_if_large.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id < 99, id, 7) AS key"
    )
    joined_df = look_up(df, aggregate(df, ["key"], lowest="min(id)"), "key")
    spans_df = aggregate(joined_df, ["key"], span="max(id - lowest)")
    assert dict(spans_df.collect())[7] == 99_992
    assert "skew=true" in get_query_plan(spans_df)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, exports):
    points_plan = get_query_plan(user_points(spark, exports["small"]))
    assert (
        "ReadSchema: struct<id:bigint>" in points_plan
        and "registred_at" not in points_plan
    )
    shortage_plan = get_query_plan(title_shortage(spark, exports["small"]))
    assert (
        "IsNull(received_by)" in shortage_plan
        and "GreaterThan(wish_count,0)" in shortage_plan
    )
    assert "anotation" not in shortage_plan


def test_incremental_refresh_filters_ledger_before_shuffle(spark, exports):
    refreshed_df = POINTS.refreshed(
        open_exchange(spark, exports["small"]), None, spark.range(3)
    )
    aggregate_subtree = (
        get_query_plan(refreshed_df).split("\n\n")[0].partition("HashAggregate")[2]
    )
    assert re.search("BroadcastHashJoin LeftSemi.*Generate", aggregate_subtree, re.S)


def test_top_n_report_avoids_global_sort(spark, exports):
    plan = get_query_plan(report_top_wished_categories(spark, exports["small"]))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_view_books_list_aggregations_share_one_shuffle(spark, exports):
    plan_tree = get_query_plan(view_books(spark, exports["small"])).split("\n\n")[0]
    aggregate_subtree = plan_tree.partition("ObjectHashAggregate")[2]
    assert (
        aggregate_subtree.count("Exchange")
        - aggregate_subtree.count("BroadcastExchange")
        == 1
    )


def test_user_comments_filters_titles_before_aggregating_authors(spark, exports):
    plan_tree = get_query_plan(user_comments(spark, exports["small"], member=5)).split(
        "\n\n"
    )[0]
    assert "LeftSemi" in plan_tree.rpartition("ObjectHashAggregate")[2]
