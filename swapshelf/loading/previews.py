"""Dry-run previews of individual load stages, for debugging an input batch.

Previews write no data and never expose password hashes.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swapshelf.loading import cells
from swapshelf.loading.jobs import LOADABLE, SHOWN_FIELDS, for_targets
from swapshelf.loading.validation import vet_tuples
from swapshelf.schema import DEFAULT_CLOCK, Field
from swapshelf.sources.dataset import open_exchange
from swapshelf.sources.scratch import materialize


def _load_matched_tuples(spark: SparkSession, source: str) -> DataFrame:
    tuples = open_exchange(spark, source).requests("load_rows")
    return cells.match_cells(tuples, LOADABLE).where("fits")


def _explode_cells(
    df: DataFrame, predicate: Callable[[Field], str] = lambda _: "true"
) -> DataFrame:
    """Unpivot to one row per tuple and target column, filtered by the SQL from `predicate`."""
    stack_args = ", ".join(
        f"'{field.name}', {field.name}, {predicate(field)}" for field in SHOWN_FIELDS
    )
    return (
        df.selectExpr(
            "row_no",
            "target_table",
            f"stack({len(SHOWN_FIELDS)}, {stack_args}) AS (column_name, cell, wanted)",
        )
        .where(
            f"wanted AND array_contains({cells.target_columns(LOADABLE)}, column_name)"
        )
        .drop("wanted")
    )


def matched_cells(spark: SparkSession, source: str) -> DataFrame:
    """Preview the cell-to-column mapping of well-formed tuples; omitted columns show DEFAULT."""
    return _explode_cells(_load_matched_tuples(spark, source))


def cells_with_defaults(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Preview each column's text value after defaults are applied."""
    return _explode_cells(
        cells.fill_defaults(_load_matched_tuples(spark, source), LOADABLE, clock)
    )


def mistyped_cells(spark: SparkSession, source: str) -> DataFrame:
    """List the cells that fail to parse as their column's integer, date or timestamp type."""
    return _explode_cells(
        _load_matched_tuples(spark, source),
        lambda field: f"{field.name} <> '{cells.DEFAULT}' AND {cells.typed_value(field)} IS NULL",
    )


def planned_ids(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Preview the id each valid tuple would be assigned, so the next batch can reference it."""
    db = open_exchange(spark, source)
    tables = [table for table in LOADABLE if table.has_id]
    parsed = cells.parse_tuples(
        for_targets(db["load_rows"], tables).distinct(), tables, clock
    )
    validated = vet_tuples(db, materialize(parsed.drop("col_names", "cells")), tables)
    return validated.where("outcome = 'loaded'").select("row_no", "target_table", "id")
