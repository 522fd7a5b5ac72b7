"""Streaming job that matches reservations to their pickups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, when

from swapshelf.functions.dates import descending_time_sql, seconds_between, stamp
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import Dataset, to_ddl
from swapshelf.sources.scratch import materialize
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace

HOLD_PERIOD = "INTERVAL '7' DAY"

_CLAIM_KEY = ["id_copy", "id_users"]
_RESERVATIONS_SCHEMA = (
    "seq bigint, id_copy bigint, id_users bigint, requested_at timestamp_ntz, issue_seq bigint, "
    "issued_at timestamp_ntz"
)


def stream_reservation_pickups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = CATCH_UP,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Match `reservations` to their pickups, and flag those not collected within a week.

    The overdue status depends on `clock`, so it is computed at read time.
    """
    feed = Feed(spark, source, "stock_requests", target, pace)
    claims = feed.rows.where("op IN ('reserve', 'issue')").dropna(subset=_CLAIM_KEY)
    claims = claims.select("seq", "op", *_CLAIM_KEY, "requested_at").dropDuplicates(
        ["seq"]
    )
    db = feed.run("reservations", claims, _match_pickups)
    reservations = db.get("reservations", _RESERVATIONS_SCHEMA)
    status = (
        when(isnotnull("issue_seq"), "picked_up")
        .when(expr(f"requested_at + {HOLD_PERIOD}") < stamp(clock), "overdue")
        .otherwise("waiting")
    )
    wait_seconds = seconds_between("requested_at", "issued_at")
    return reservations.select(
        "seq",
        *_CLAIM_KEY,
        status.alias("status"),
        "issue_seq",
        wait_seconds.alias("wait_seconds"),
    )


def _match_pickups(dataset: Dataset, arrived: DataFrame) -> None:
    """Recompute pickup matches for every (copy, member) key in the micro-batch.

    A running aggregate in descending time order finds the next issue, which avoids a many-to-many
    join between reservations and issues.
    """
    dataset.bucket("claims", *_CLAIM_KEY, ddl=to_ddl(arrived))
    dataset.bucket("reservations", *_CLAIM_KEY, ddl=_RESERVATIONS_SCHEMA)
    existing_claims = dataset.tables.rows_for("claims", arrived.select(_CLAIM_KEY))
    matched = with_running_aggregates(
        materialize(arrived.unionByName(existing_claims)),
        _CLAIM_KEY,
        [descending_time_sql("requested_at"), "op = 'reserve'", "seq"],
        nearest=RunningAggregate("min", "IF(op = 'issue', (requested_at, seq), NULL)"),
    )
    pickup_sql = (
        f"IF(nearest.requested_at <= requested_at + {HOLD_PERIOD}, nearest, NULL)"
    )
    reservations = matched.where("op = 'reserve'").selectExpr(
        "seq",
        *_CLAIM_KEY,
        "requested_at",
        f"{pickup_sql}.seq AS issue_seq",
        f"{pickup_sql}.requested_at AS issued_at",
    )
    dataset.write(append={"claims": arrived}, upsert={"reservations": reservations})
