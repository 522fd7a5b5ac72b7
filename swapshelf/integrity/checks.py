"""Constraint checks on stored rows. Each check covers all columns of a table in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from swapshelf import schema
from swapshelf.functions.rules import outside_domain
from swapshelf.functions.text import collation_key
from swapshelf.operators.frames import aggregate, union_all
from swapshelf.operators.key_sets import mark_ids
from swapshelf.schema import Field, FieldKind, Table
from swapshelf.sources.exchange import Exchange

_RANGED_KINDS = (
    FieldKind.STRING,
    FieldKind.TEXT,
    FieldKind.COUNT,
    FieldKind.YEAR,
    FieldKind.LABEL,
)


def _find_rule_violations(
    db: Exchange, table: Table, rules: Mapping[str, str], output_exprs: Sequence[str]
) -> DataFrame:
    """Return one row per violation; `rules` maps column names to SQL that matches invalid rows."""
    violations_sql = ", ".join(
        f"IF({rule}, '{column}', NULL)" for column, rule in rules.items()
    )
    violations = (
        db[table.name]
        .where(" OR ".join(rules.values()))
        .selectExpr("*", f"explode(array({violations_sql})) AS column_name")
        .selectExpr(f"'{table.name}' AS table_name", "column_name", *output_exprs)
        .where("column_name IS NOT NULL")
    )
    return violations if table.has_id else violations.distinct()


def missing_values(db: Exchange) -> DataFrame:
    """Find nulls in required columns and link rows whose target ids are all null."""
    violations = []
    for table in (schema.AUTHORS, schema.USERS, schema.BOOKS):
        required_cols = [
            field.name for field in table.supplied_fields if field.required
        ]
        rules = {column: f"{column} IS NULL" for column in required_cols}
        violations.append(_find_rule_violations(db, table, rules, ["id AS row_id"]))
    no_target = (
        f"coalesce({', '.join(table.key[1] for table in schema.LINK_TABLES)}) IS NULL"
    )
    violations.append(
        _find_rule_violations(
            db, schema.LINKS, {"link": no_target}, ["id_books AS row_id"]
        )
    )
    return union_all(violations)


def repeated_keys(db: Exchange) -> DataFrame:
    """Find duplicate composite keys and emails. For emails, report the min and max member id."""
    rows_by_table = {table: db[table.name] for table in (schema.WISHES, schema.VOTES)}
    for table in schema.LINK_TABLES:
        rows_by_table[table] = db["books_links"].where(f"{table.key[1]} IS NOT NULL")
    counts_by_rule = {
        table.name: df.groupBy(*table.key).count().toDF("id_a", "id_b", "occurrences")
        for table, df in rows_by_table.items()
    }
    counts_by_rule["e_mail"] = aggregate(
        db.users.where("e_mail IS NOT NULL"),
        [collation_key("e_mail")],
        id_a="min(id)",
        id_b="max(id)",
        occurrences="count(*)",
    )
    return union_all(
        counts.where("occurrences > 1").selectExpr(
            f"'{rule}' AS rule", "id_a", "id_b", "occurrences"
        )
        for rule, counts in counts_by_rule.items()
    )


def values_out_of_range(db: Exchange) -> DataFrame:
    """Find values that violate their length, range or allowed-label constraints."""
    violations = []
    for table in db.stored_tables:
        fields = [field for field in table.fields if field.kind in _RANGED_KINDS]
        rules = {field.name: _domain_rule_sql(table, field) for field in fields}
        if rules:
            id_a, id_b = (*table.key, "CAST(NULL AS bigint)")[:2]
            violations.append(
                _find_rule_violations(
                    db, table, rules, [f"{id_a} AS id_a", f"{id_b} AS id_b"]
                )
            )
    return union_all(violations)


def _domain_rule_sql(table: Table, field: Field) -> str:
    if table is not schema.LOOKUPS or field.name != "entry_name":
        return outside_domain(field)
    category_rule, default_rule = (
        outside_domain(replace(field, length=lookup_table.fields[1].length))
        for lookup_table in (schema.CATEGORIES, schema.PUBLISHERS)
    )
    return f"IF(kind = 'category', {category_rule}, {default_rule})"


def malformed_json(db: Exchange) -> DataFrame:
    """Find attribute strings that are not exactly one valid JSON value."""
    return union_all(
        db[table.name]
        .where(outside_domain(field))
        .selectExpr(
            f"'{table.name}' AS table_name", "id AS row_id", f"{field.name} AS raw_text"
        )
        for table in db.stored_tables
        for field in table.fields
        if field.kind is FieldKind.JSON
    )


def mentions(db: Exchange, parent: str) -> DataFrame:
    """Return all non-null foreign keys to `parent` as (`table_name`, `column_name`, `id`)."""
    references = []
    for table in db.stored_tables:
        columns = [field.name for field in table.foreign_keys if field.parent == parent]
        if columns:
            values = db[table.name].unpivot([], columns, "column_name", "id")
            references.append(
                values.selectExpr(f"'{table.name}' AS table_name", "column_name", "id")
            )
    return union_all(references).where("id IS NOT NULL")


def orphans(db: Exchange) -> DataFrame:
    """Find orphaned foreign key values and the `parent` table each is missing from.

    References are checked against the packed parent id set, so only orphans are aggregated.
    """
    parents = sorted(
        {field.parent for table in db.stored_tables for field in table.foreign_keys}
    )
    return union_all(
        mark_ids(mentions(db, parent), db.ids(parent, "id"), "is_stored")
        .where("NOT is_stored")
        .transform(aggregate, ["table_name", "column_name", "id"], row_count="count(*)")
        .selectExpr(
            "table_name",
            "column_name",
            "id missing_id",
            "row_count",
            f"'{parent}' parent",
        )
        for parent in parents
    )
