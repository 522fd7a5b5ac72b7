"""Streaming sessionization of each member's desk requests into visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from swapshelf.operators.frames import aggregate
from swapshelf.sources.dataset import Dataset
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace

SESSION_GAP = "INTERVAL '30' MINUTE"

_COUNT_EXPRS = {
    "requests": "count(*)",
    "donations": "count_if(op = 'donate')",
    "reservations": "count_if(op = 'reserve')",
    "issues": "count_if(op = 'issue')",
}
_VISITS_SCHEMA = (
    "id_users bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in _COUNT_EXPRS)
)


def stream_member_visits(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally update `member_visits`. A late request can extend a visit or merge two."""
    feed = Feed(spark, source, "stock_requests", target, pace)
    requests = feed.rows.where("id_users IS NOT NULL").dropDuplicates(["seq"])
    return feed.run("member_visits", requests, _upsert_visits).get(
        "member_visits", _VISITS_SCHEMA
    )


def _upsert_visits(dataset: Dataset, requests: DataFrame) -> None:
    # Requests in the same 30-minute slot always belong to the same visit. Pre-aggregating them
    # bounds a member's row count by the number of slots, regardless of request volume.
    slot = expr(
        f"(requested_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {SESSION_GAP}"
    )
    partial_sessions = aggregate(
        requests,
        ["id_users", slot.alias("slot")],
        first_at="min(requested_at)",
        last_at="max(requested_at)",
        **_COUNT_EXPRS,
    ).drop("slot")
    dataset.bucket("member_visits", "id_users", ddl=_VISITS_SCHEMA)
    existing_sessions = dataset.tables.rows_for(
        "member_visits", requests.select("id_users")
    )
    dataset.upsert(
        "member_visits",
        _merge_sessions(partial_sessions.unionByName(existing_sessions)),
        ["id_users"],
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each member's sessions that overlap or are at most `SESSION_GAP` apart."""
    window_sql = "PARTITION BY id_users ORDER BY first_at, last_at"
    prior_end_sql = f"max(last_at) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flag = sessions.selectExpr(
        "*", f"first_at > {prior_end_sql} + {SESSION_GAP} AS after_pause"
    )
    return aggregate(
        with_gap_flag.selectExpr(
            "*", f"count_if(after_pause) OVER ({window_sql}) AS visit"
        ),
        ["id_users", "visit"],
        first_at="min(first_at)",
        last_at="max(last_at)",
        **{name: f"sum({name})" for name in _COUNT_EXPRS},
    ).drop("visit")
