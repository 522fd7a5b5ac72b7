"""Entry points for integrity jobs. Each reads the export or dataset in the `source` directory."""

from pyspark.sql import DataFrame, SparkSession

from swapshelf.integrity import checks
from swapshelf.integrity.deletes import (
    DeletionPlan,
    deletion_summary,
    compute_donor_point_losses,
    get_requested_deletions,
)
from swapshelf.integrity.id_changes import (
    rekey_tables,
    count_rewrites_per_request,
    validate_id_changes,
)
from swapshelf.integrity.reach import AffectedFiles
from swapshelf.sources.dataset import Dataset, open_exchange


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """List nulls in required columns."""
    return checks.missing_values(open_exchange(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate composite keys and emails."""
    return checks.repeated_keys(open_exchange(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """List foreign key values that have no matching parent row."""
    return checks.orphans(open_exchange(spark, source)).drop("parent")


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    """List values that violate their length, range or allowed-label constraints."""
    return checks.values_out_of_range(open_exchange(spark, source))


def check_json(spark: SparkSession, source: str) -> DataFrame:
    """List author and publisher attributes that are not valid JSON."""
    return checks.malformed_json(open_exchange(spark, source))


def _write_deletion(dataset: Dataset, delete_keys: DataFrame, log: str) -> None:
    """Rewrite the affected files and log `<log>_ids`, `<log>_blanks` and `<log>_summary`."""
    before = dataset.tables
    delete_keys = dataset.log(f"{log}_ids", delete_keys)
    affected_files = AffectedFiles(dataset, delete_keys)
    plan = DeletionPlan(affected_files.tables, delete_keys)
    affected_files.rewrite(
        plan.remaining_tables(), log={f"{log}_blanks": plan.blanked_values()}
    )
    summary = deletion_summary(before, dataset.tables, dataset.logged(f"{log}_blanks"))
    dataset.log(f"{log}_summary", summary)


def apply_deletions(dataset: Dataset) -> DataFrame:
    """Apply the batch's delete requests idempotently and return a per-table summary."""
    if dataset.claim_requests("delete_cascade", "catalog_requests", "delete"):
        with dataset.transaction() as db:
            _write_deletion(dataset, get_requested_deletions(db), "deletion")
    return dataset.logged("deletion_summary")


def delete_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested rows, cascade to dependent rows and return a per-table summary."""
    return apply_deletions(Dataset(spark, source, target))


def delete_set_null(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested rows and list the foreign key values that were set to null."""
    dataset = Dataset(spark, source, target)
    apply_deletions(dataset)
    return dataset.logged("deletion_blanks")


def delete_points_impact(spark: SparkSession, source: str) -> DataFrame:
    """Preview which donors would lose points if the requested members were deleted."""
    db = open_exchange(spark, source)
    requested_ids = (
        db["catalog_requests"].where("op = 'delete'").select("id_users").distinct()
    )
    return compute_donor_point_losses(
        db, db.ids("users").join(requested_ids, "id_users", "semi")
    )


def repair_orphans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restore referential integrity by treating every missing parent row as deleted."""
    dataset = Dataset(spark, source, target)
    if dataset.claim("repair_orphans", "orphans"):
        with dataset.transaction() as db:
            missing_keys = (
                checks.orphans(db).selectExpr("parent", "missing_id AS id").distinct()
            )
            _write_deletion(dataset, missing_keys, "repair")
    return dataset.logged("repair_summary")


def apply_id_changes(dataset: Dataset) -> DataFrame:
    """Apply the batch's rekey requests idempotently and return a per-request summary."""
    if dataset.claim_requests("update_key_cascade", "catalog_requests", "rekey"):
        with dataset.transaction() as db:
            id_changes = dataset.log("id_changes", validate_id_changes(db))
            affected_files = AffectedFiles(
                dataset,
                id_changes.where("outcome = 'ok'").selectExpr("parent", "old_id id"),
            )
            summary = {
                "id_change_summary": count_rewrites_per_request(
                    affected_files.tables, id_changes
                )
            }
            affected_files.rewrite(
                rekey_tables(affected_files.tables, id_changes), log=summary
            )
    return dataset.logged("id_change_summary")


def update_key_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the requested member and title ids and all references to them in one transaction."""
    return apply_id_changes(Dataset(spark, source, target))
