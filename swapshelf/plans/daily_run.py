"""The daily pipeline: apply one batch of the three feeds to the stored tables and publish reports.

Each step commits its tables together with a completion marker. After an interruption, rerunning
the same command skips the completed steps and produces the same ids and rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swapshelf.catalog.jobs import apply_additions
from swapshelf.integrity import checks
from swapshelf.integrity.id_changes import with_remapped_ids
from swapshelf.integrity.jobs import apply_deletions, apply_id_changes
from swapshelf.ledger.counters import COUNT_CHANGED_SQL, COUNTERS, write_recounts
from swapshelf.ledger.posting import post_statements
from swapshelf.loading.jobs import apply_load
from swapshelf.operators.frames import aggregate, table_sizes, union_all
from swapshelf.plans.publish import standard_outputs
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import Dataset

CHECKS = {
    "check_not_null": checks.missing_values,
    "check_unique": checks.repeated_keys,
    "check_foreign_keys": checks.orphans,
    "check_domains": checks.values_out_of_range,
    "check_json": checks.malformed_json,
}


def exchange_daily_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Apply the feeds in `source` to the `target` dataset, then validate it and publish reports.

    Returns a run summary with the row count for each step and item, in step order.
    """
    dataset = Dataset(spark, source, target)
    steps = {
        "load": apply_load(dataset, clock).selectExpr("outcome", "1L"),
        "add titles": apply_additions(dataset, clock).selectExpr(
            "coalesce(reason, 'ok')", "1L"
        ),
        "delete": apply_deletions(dataset).select("table_name", "rows_deleted"),
        "change ids": apply_id_changes(dataset).selectExpr("outcome", "1L"),
        "desk statements": _replay_desk_log(dataset, clock).selectExpr("outcome", "1L"),
        "correct counters": _recompute_counters(dataset, clock).selectExpr(
            "entity", "1L"
        ),
        "publish": _publish(dataset, clock).select("output_name", "row_count"),
    }
    step_counts = union_all(
        counts.toDF("item", "amount").selectExpr(
            f"{step_no} AS step_no", f"'{step}' AS step", "*"
        )
        for step_no, (step, counts) in enumerate(steps.items(), 1)
    )
    summary = aggregate(
        step_counts, ["step_no", "step", "item"], row_count="sum(amount)"
    )
    return summary.orderBy("step_no", "item")


def _replay_desk_log(dataset: Dataset, clock: datetime) -> DataFrame:
    """Replay the desk log, remapping its ids first because it predates the id changes."""
    requests = with_remapped_ids(
        dataset.tables.requests("stock_requests"),
        {"id_users": "users", "id_books": "books"},
        dataset.logged("id_changes"),
    )
    post_statements(dataset, clock, requests)
    return dataset.logged("statement_outcomes")


def _recompute_counters(dataset: Dataset, clock: datetime) -> DataFrame:
    """Recompute all counters at the end of the run, since loads and cascades do not update them."""
    if dataset.claim("daily run", "counters"):
        with dataset.transaction() as db:
            recounts = union_all(counter.refreshed(db, clock) for counter in COUNTERS)
            write_recounts(
                dataset,
                dataset.log("corrected_counters", recounts.where(COUNT_CHANGED_SQL)),
            )
    return dataset.logged("corrected_counters")


def _publish(dataset: Dataset, clock: datetime) -> DataFrame:
    """Publish the reports and data quality check results. Violations do not fail the run."""
    if dataset.claim("daily run", "reports"):
        with dataset.transaction() as db:
            check_results = {name: check(db) for name, check in CHECKS.items()}
            outputs = {**check_results, **standard_outputs(db, clock)}
            dataset.write(replace=outputs)
            written_tables = dataset.tables
            sizes = table_sizes(
                {name: written_tables[name] for name in outputs}, "output_name"
            )
            dataset.log("published_outputs", sizes)
    return dataset.logged("published_outputs")
