"""Primary key updates for members and titles, with ON UPDATE CASCADE semantics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from swapshelf import schema
from swapshelf.functions.rules import quoted_list
from swapshelf.integrity.checks import mentions
from swapshelf.operators.frames import (
    aggregate,
    look_up,
    mark_matches,
    only_for,
    union_all,
)
from swapshelf.sources.exchange import Exchange

REKEYABLE_TABLES = ("users", "books")

_COUNTED_TABLES = {
    "ledger_refs": (schema.LEDGER.name, schema.ARCHIVE.name),
    "wish_refs": (schema.WISHES.name,),
    "vote_refs": (schema.VOTES.name,),
    "comment_refs": (schema.COMMENTS.name,),
    "link_refs": (schema.LINKS.name,),
}


def validate_id_changes(db: Exchange) -> DataFrame:
    """Validate rekey requests, returning `request_id`, `parent`, `old_id`, `new_id` and `outcome`.

    Requests apply simultaneously, so two that share an old or new id in the same `parent` table
    are both marked 'conflict', and an id freed by one request cannot be reused by another.
    """
    requests = db.requests("catalog_requests", "rekey").selectExpr(
        "request_id",
        "IF(id_users IS NULL, 'books', 'users') AS parent",
        "coalesce(id_users, id_books) AS old_id",
        "IF(id_users IS NULL, new_id_books, new_id_users) AS new_id",
    )
    existing_keys = union_all(
        db[name].selectExpr(f"'{name}' AS parent", "id") for name in REKEYABLE_TABLES
    )
    flagged_requests = requests
    for column in ("old_id", "new_id"):
        duplicate_keys = (
            requests.groupBy("parent", column).count().where("count > 1").drop("count")
        )
        flagged_requests = mark_matches(
            flagged_requests, existing_keys.toDF("parent", column), f"{column}_stored"
        )
        flagged_requests = mark_matches(
            flagged_requests, duplicate_keys, f"{column}_contested"
        )
    return flagged_requests.selectExpr(
        *requests.columns,
        """CASE
            WHEN NOT old_id_stored THEN 'unknown'
            WHEN new_id IS NULL OR new_id < 0 OR new_id_stored THEN 'conflict'
            WHEN old_id_contested OR new_id_contested THEN 'conflict'
            ELSE 'ok'
        END AS outcome""",
    )


def with_remapped_ids(
    df: DataFrame, parent_by_column: Mapping[str, str], id_changes: DataFrame
) -> DataFrame:
    """Apply accepted id changes to `df`; `parent_by_column` maps id columns to parent tables."""
    columns = df.columns
    for column, parent in parent_by_column.items():
        id_mapping = id_changes.where(f"outcome = 'ok' AND parent = '{parent}'")
        df = (
            look_up(
                df,
                id_mapping.selectExpr(f"old_id AS {column}", "new_id"),
                column,
                "left",
            )
            .withColumn(column, coalesce("new_id", column))
            .drop("new_id")
        )
    return df.select(columns)


def rekey_tables(db: Exchange, id_changes: DataFrame) -> dict[str, DataFrame]:
    """Return the stored tables containing member or title ids, with accepted changes applied."""
    tables = {}
    for table in db.stored_tables:
        parent_by_column = {
            "id": table.name,
            **{field.name: field.parent for field in table.foreign_keys},
        }
        rekeyable_cols = {
            column: parent
            for column, parent in parent_by_column.items()
            if parent in REKEYABLE_TABLES
        }
        if rekeyable_cols:
            tables[table.name] = with_remapped_ids(
                db[table.name], rekeyable_cols, id_changes
            )
    return tables


def count_rewrites_per_request(db: Exchange, id_changes: DataFrame) -> DataFrame:
    """Return each request's outcome and its count of updated foreign keys per referencing table."""
    accepted_changes = id_changes.where("outcome = 'ok'").selectExpr(
        "request_id", "parent", "old_id AS id"
    )
    reference_counts = union_all(
        aggregate(mentions(db, parent), ["table_name", "id"], mentions="count(*)")
        .transform(
            only_for, accepted_changes.where(f"parent = '{parent}'").select("id")
        )
        .join(accepted_changes.where(f"parent = '{parent}'"), "id")
        for parent in REKEYABLE_TABLES
    )
    agg_exprs = {
        name: f"sum(mentions) FILTER (WHERE table_name IN ({quoted_list(tables)}))"
        for name, tables in _COUNTED_TABLES.items()
    }
    counts = aggregate(reference_counts, ["request_id"], **agg_exprs)
    return (
        id_changes.select("request_id", "outcome")
        .join(counts, "request_id", "left")
        .fillna(0)
    )
