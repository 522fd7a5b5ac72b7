"""Row deletion with ON DELETE CASCADE and ON DELETE SET NULL semantics.

Cascade targets are never referenced by foreign keys, so one pass over each table is enough.
Deletes do not update `updated_at` timestamps or refresh cached counters.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swapshelf import schema
from swapshelf.ledger.balances import compute_member_accounts
from swapshelf.operators.frames import aggregate, look_up, mark_matches, union_all
from swapshelf.schema import OnDelete, Table
from swapshelf.sources.exchange import Exchange

DELETABLE = ("users", "books", "authors", *schema.LOOKUP_KINDS)


def get_requested_deletions(db: Exchange) -> DataFrame:
    """Return the distinct (`parent` table, `id`) keys of existing rows with a delete request."""
    requests = db["catalog_requests"].where("op = 'delete'")
    requested_ids = requests.selectExpr(
        *(f"id_{parent} AS {parent}" for parent in DELETABLE)
    )
    requested_keys = requested_ids.unpivot([], list(DELETABLE), "parent", "id")
    existing_keys = union_all(
        db.declared(parent).selectExpr(f"'{parent}' AS parent", "id")
        for parent in DELETABLE
    )
    return existing_keys.join(
        requested_keys.where("id IS NOT NULL").distinct(), ["parent", "id"], "semi"
    )


def _get_set_null_columns(table: Table) -> list[str]:
    return [
        field.name
        for field in table.foreign_keys
        if field.on_delete is OnDelete.SET_NULL
    ]


class DeletionPlan:
    """Effects of a batch delete, given `delete_keys` as distinct (`parent`, `id`) pairs."""

    def __init__(self, db: Exchange, delete_keys: DataFrame):
        self._doomed = delete_keys
        self._marked = {
            table: self._mark(db[table.name], table) for table in db.stored_tables
        }

    def remaining_tables(self) -> dict[str, DataFrame]:
        """Return every stored table with the deletes and SET NULL actions applied."""
        tables = {}
        for table, flagged_rows in self._marked.items():
            set_null_exprs = {
                name: expr(f"IF(lost_{name}, NULL, {name})")
                for name in _get_set_null_columns(table)
            }
            remaining_rows = flagged_rows.where("NOT deleted").withColumns(
                set_null_exprs
            )
            tables[table.name] = remaining_rows.select(table.columns)
        return tables

    def blanked_values(self) -> DataFrame:
        """Return the old value of each foreign key that is set to null in a remaining row."""
        results = []
        for table, flagged_rows in self._marked.items():
            if columns := _get_set_null_columns(table):
                old_values = flagged_rows.where("NOT deleted").selectExpr(
                    f"'{table.name}' AS table_name",
                    "id AS row_id",
                    "updated_at",
                    *(f"IF(lost_{name}, {name}, NULL) AS {name}" for name in columns),
                )
                results.append(
                    old_values.unpivot(
                        old_values.columns[:3], columns, "column_name", "old_value"
                    )
                )
        return (
            union_all(results)
            .where("old_value IS NOT NULL")
            .select("table_name", "row_id", "column_name", "old_value", "updated_at")
        )

    def _mark(self, df: DataFrame, table: Table) -> DataFrame:
        """Flag references to deleted keys as `lost_<column>` and rows to remove as `deleted`."""
        if table is schema.LOOKUPS:
            lookup_keys = self._doomed.where(
                self._doomed["parent"].isin(*schema.LOOKUP_KINDS)
            )
            lookup_keys = lookup_keys.replace(schema.LOOKUP_KINDS, subset="parent")
            return mark_matches(
                df, lookup_keys.selectExpr("id", "parent AS kind"), "deleted"
            )
        parent_by_column = {field.name: field.parent for field in table.foreign_keys}
        if table.name in DELETABLE:
            parent_by_column["id"] = table.name
        for column, parent in parent_by_column.items():
            ids = self._doomed.where(f"parent = '{parent}'").selectExpr(
                f"id AS {column}"
            )
            df = mark_matches(df, ids, f"lost_{column}")
        delete_flags = [
            f"lost_{column}"
            for column in parent_by_column
            if column not in _get_set_null_columns(table)
        ]
        return df.selectExpr("*", f"{' OR '.join(delete_flags)} AS deleted")


def deletion_summary(
    before: Exchange, after: Exchange, nullified_values: DataFrame
) -> DataFrame:
    """Return per-table row counts: before, deleted, updated by SET NULL, and after."""
    row_counts = union_all(
        db[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"count(*) AS {column}"
        )
        for db, column in ((before, "old_rows"), (after, "new_rows"))
        for table in before.stored_tables
    )
    nullified_counts = aggregate(
        nullified_values, ["table_name"], blanked="count(DISTINCT row_id)"
    )
    return aggregate(
        union_all([row_counts, nullified_counts]),
        ["table_name"],
        rows_before="sum(old_rows)",
        rows_deleted="sum(old_rows) - sum(new_rows)",
        rows_blanked="coalesce(sum(blanked), 0)",
        rows_after="sum(new_rows)",
    )


def compute_donor_point_losses(db: Exchange, deleted_users: DataFrame) -> DataFrame:
    """Compute the points remaining donors lose when copies taken by `deleted_users` are removed.

    `deleted_users` must contain distinct `id_users` values.
    """
    deleted_copies = look_up(
        db.history, deleted_users.toDF("received_by"), "received_by", "semi"
    )
    return (
        deleted_copies.selectExpr("received_from AS id_users")
        .transform(aggregate, ["id_users"], copies_lost="count(*)")
        .join(db.ids("users"), "id_users", "semi")
        .join(deleted_users, "id_users", "anti")
        .join(compute_member_accounts(db), "id_users")
        .selectExpr(
            "id_users AS user_id",
            "copies_lost",
            "points AS points_before",
            "greatest(balance - copies_lost, 0) AS points_after",
        )
    )
