"""Streaming replication of the ledger from requests committed upstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit

from swapshelf.ledger.changes import (
    UPDATED_COLUMNS,
    build_donated_copies,
    get_last_writes,
)
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.operators.key_sets import anti_join_keys
from swapshelf.operators.running import with_new_ids
from swapshelf.schema import LEDGER
from swapshelf.sources.dataset import Dataset
from swapshelf.sources.scratch import materialize, materialize_with_metric
from swapshelf.sources.table_files import TableFiles
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace

MIRROR_TABLE = "ledger_mirror"

_LAST_ID_KEY = f"last id of {MIRROR_TABLE}"
_INITIAL_LAST_ID_KEY = f"last id that {MIRROR_TABLE} started with"
_LATEST_UPDATES_SCHEMA = (
    "id_copy bigint, op string, id_users bigint, seq bigint, requested_at timestamp_ntz"
)


def stream_ledger_upsert(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert donations, reservations and issues into `ledger_mirror` without applying guards.

    Requests that have no effect because their operation or copy is unknown are appended to
    `ignored_requests`. The first micro-batch buckets the merged ledger, and later ones rewrite
    only the buckets of the affected copies.
    """
    feed = Feed(spark, source, "stock_requests", target, pace)
    db = feed.run(MIRROR_TABLE, feed.rows.dropDuplicates(["seq"]), _merge_requests)
    return db[MIRROR_TABLE] if MIRROR_TABLE in db else db.ledger


def _merge_requests(dataset: Dataset, requests: DataFrame) -> None:
    progress = dataset.progress
    if MIRROR_TABLE not in dataset.tables:
        dataset.attach(MIRROR_TABLE, dataset.files(LEDGER.name))
        progress[_LAST_ID_KEY] = progress[_INITIAL_LAST_ID_KEY] = dataset.last_id(
            LEDGER.name
        )
    dataset.bucket("mirrored_updates", "id_copy", ddl=_LATEST_UPDATES_SCHEMA)
    db = dataset.tables

    donations_with_ids = with_new_ids(
        requests.where("op = 'donate'"), "seq", lit(progress[_LAST_ID_KEY])
    )
    donations, donation_count = materialize_with_metric(donations_with_ids)
    progress[_LAST_ID_KEY] += donation_count
    new_copies = build_donated_copies(donations, col("requested_at"))

    updates = requests.where(requests["op"].isin(*UPDATED_COLUMNS))
    copy_ids = updates.where(f"id_copy <= {progress[_INITIAL_LAST_ID_KEY]}").selectExpr(
        "id_copy AS id"
    )
    matched, matched_count = materialize_with_metric(
        db.rows_for(MIRROR_TABLE, copy_ids)
    )
    existing_copies = matched.withColumnRenamed("id", "id_copy")
    updates = look_up(updates, existing_copies, "id_copy", "semi")
    existing_updates = db.rows_for(
        "mirrored_updates", existing_copies.select("id_copy")
    )
    latest = materialize(_latest_updates(existing_updates, updates))
    copies = get_last_writes(
        latest.join(existing_copies, "id_copy"), "seq", latest="max(requested_at)"
    )
    updated_copies = copies.withColumn("updated_at", greatest("updated_at", "latest"))
    merged = new_copies.union(updated_copies[LEDGER.columns])
    if (files := dataset.files(MIRROR_TABLE)).key != ["id"]:
        # Load all copies into empty buckets together, so the ledger is shuffled and written once.
        unchanged = anti_join_keys(
            db[MIRROR_TABLE], matched.select("id"), matched_count
        )
        merged = unchanged.unionByName(merged)
        dataset.attach(MIRROR_TABLE, TableFiles(files.ddl, []))
    dataset.bucket(MIRROR_TABLE, "id")
    dataset.write(
        append={"ignored_requests": _find_ignored_requests(requests, matched)},
        upsert={MIRROR_TABLE: merged, "mirrored_updates": latest},
    )


def _find_ignored_requests(requests: DataFrame, copies: DataFrame) -> DataFrame:
    """Return requests that are neither donations nor updates to `copies` with a non-null `seq`."""
    is_update = col("op").isin(*UPDATED_COLUMNS) & isnotnull("seq")
    join_condition = is_update & (col("id_copy") == col("id"))
    return requests.where("op <> 'donate'").join(
        copies.select("id"), join_condition, "anti"
    )


def _latest_updates(existing_updates: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate by copy and operation, keeping the highest `seq` regardless of batch order."""
    return aggregate(
        updates.select(existing_updates.columns).union(existing_updates),
        ["id_copy", "op"],
        id_users="max_by(id_users, seq)",
        seq="max(seq)",
        requested_at="max(requested_at)",
    )
