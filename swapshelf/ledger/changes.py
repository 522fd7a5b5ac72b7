"""Convert desk requests into ledger inserts and updates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from swapshelf.functions.dates import resolve_updated_at
from swapshelf.operators.frames import aggregate, look_up, mark_matches
from swapshelf.operators.key_sets import prefilter_by_keys, mark_ids
from swapshelf.operators.running import with_new_ids
from swapshelf.schema import LEDGER
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize

# Maps each update operation to the ledger column that it sets to the requesting member.
UPDATED_COLUMNS = {"reserve": "reserved_by", "issue": "received_by"}


def with_dangling_flag(db: Exchange, requests: DataFrame) -> DataFrame:
    """Add `dangling`: whether the request references an unknown member or donates an unknown title."""
    flagged = mark_ids(requests, db.ids_for("users", requests), "known_member")
    return mark_ids(flagged, db.ids_for("books", requests), "known_title").selectExpr(
        *requests.columns,
        """id_users IS NOT NULL AND NOT known_member
            OR op = 'donate' AND id_books IS NOT NULL AND NOT known_title AS dangling""",
    )


def validate_donations(db: Exchange, donations: DataFrame) -> DataFrame:
    """Add `ok` and the new copy's `id`. An unknown member or title fails the entire statement."""
    flagged = with_dangling_flag(db, donations)
    failed_statements = flagged.where("dangling").select("statement_id").distinct()
    validated = mark_matches(donations, failed_statements, "failed").selectExpr(
        *donations.columns, "NOT failed AS ok"
    )
    return with_new_ids(
        materialize(validated), "seq", db.highest_id(LEDGER.name), where="ok"
    )


def build_donated_copies(donations: DataFrame, donated_at: Column) -> DataFrame:
    """Build ledger rows, timestamped `donated_at`, for donations that already have an `id`."""
    null_member_id = expr("CAST(NULL AS bigint)")
    values = {
        "received_from": col("id_users"),
        "registred_at": donated_at,
        "updated_at": donated_at,
        **dict.fromkeys(UPDATED_COLUMNS.values(), null_member_id),
    }
    return donations.withColumns(values).select(LEDGER.columns)


def with_stored_copy(
    db: Exchange, requests: DataFrame, request_count: int = 0
) -> DataFrame:
    """Inner join reserve and issue requests to the ledger rows of their copies.

    For a large set of materialized requests, pass `request_count` to prefilter the ledger and avoid
    shuffling unreferenced copies.
    """
    updates = requests.where(requests["op"].isin(*UPDATED_COLUMNS)).drop("id_books")
    copy_ids = updates.selectExpr("id_copy AS id")
    copies = prefilter_by_keys(
        db.pruned(LEDGER.name, copy_ids), copy_ids, request_count
    )
    return look_up(updates, copies.withColumnRenamed("id", "id_copy"), "id_copy")


def get_stored_copies(updates: DataFrame) -> DataFrame:
    """Return the distinct ledger rows that `with_stored_copy` joined to `updates`."""
    return updates.withColumnRenamed("id_copy", "id").select(LEDGER.columns).distinct()


def get_earliest_claims(db: Exchange, operation: str) -> DataFrame:
    """Return each copy's earliest request by a known member, with one statement per member."""
    requests = db["stock_requests"].where(f"op = '{operation}'")
    earliest = aggregate(
        look_up(requests, db.ids_for("users", requests), "id_users", "semi"),
        ["id_copy", "op"],
        id_users="min_by(id_users, seq)",
        seq="min(seq)",
    )
    return earliest.selectExpr("*", "id_users AS statement_id")


def resolve_claims(claims: DataFrame, operation: str, clock: datetime) -> DataFrame:
    """Return each claim (one per copy) with its `outcome` and the resulting ledger row."""
    column = UPDATED_COLUMNS[operation]
    is_changed = expr(f"outcome = 'ok' AND NOT {column} <=> id_users")
    values = {
        "id": col("id_copy"),
        column: when(is_changed, col("id_users")).otherwise(col(column)),
        "updated_at": resolve_updated_at(is_changed, clock),
    }
    return claims.withColumns(values).select(
        "seq", "op", "id_users", "outcome", *LEDGER.columns
    )


def get_last_writes(updates: DataFrame, order_by: str, **agg_exprs: str) -> DataFrame:
    """Return each copy in `updates` with its latest reserver and recipient, plus `agg_exprs`."""
    for operation, column in UPDATED_COLUMNS.items():
        latest_expr = f"max_by(id_users, {order_by}) FILTER (WHERE op = '{operation}')"
        agg_exprs[f"new_{column}"] = (
            f"IF(bool_or(op = '{operation}'), {latest_expr}, {column})"
        )
    copies = aggregate(
        updates.selectExpr("*", "id_copy AS id"), LEDGER.columns, **agg_exprs
    )
    renames = {f"new_{column}": column for column in UPDATED_COLUMNS.values()}
    return copies.drop(*renames.values()).withColumnsRenamed(renames)


def apply_copy_updates(
    updates: DataFrame, clock: datetime, order_by: str = "seq"
) -> DataFrame:
    """Return the affected ledger rows after `updates`, setting `updated_at` if any changed a value."""
    changed_expr = "NOT id_users <=> IF(op = 'reserve', reserved_by, received_by)"
    copies = get_last_writes(updates, order_by, changed=f"bool_or({changed_expr})")
    timestamped = copies.withColumn(
        "updated_at", resolve_updated_at(col("changed"), clock)
    )
    return timestamped.select(LEDGER.columns)
