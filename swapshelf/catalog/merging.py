"""Merge duplicate catalogue entries into the entry with the lowest id (the survivor).

`id_mapping` has one (`id_books`, `survivor_id`) row for every title in a duplicate cluster,
including the survivor. Only rows for those titles are regrouped; all others pass through unchanged.
Remapped rows keep their timestamps, and copy ownership is unchanged, so point balances are not
affected.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc_nulls_last, expr

from swapshelf import schema
from swapshelf.catalog.ratings import title_ratings
from swapshelf.integrity.reach import AffectedFiles
from swapshelf.ledger.balances import compute_title_stock
from swapshelf.ledger.counters import COPIES_ON_HAND
from swapshelf.operators.frames import aggregate, look_up, top_per_group
from swapshelf.sources.dataset import Dataset
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize

# Maps each table that is unique on (member, title) to the log of rows dropped on key conflicts.
DISPLACED_LOG_NAMES = {
    schema.WISHES.name: "displaced_wishes",
    schema.VOTES.name: "displaced_votes",
}
MERGED_TITLES = "merged_titles"

_USER_BOOK_KEY = ["id_users", "id_books"]


def write_merge(dataset: Dataset, id_mapping: DataFrame, clock: datetime) -> None:
    """Rewrite the files that reference merged titles and refresh the survivors' stock counters."""
    affected_files = AffectedFiles(
        dataset, id_mapping.selectExpr("'books' AS parent", "id_books AS id")
    )
    db = affected_files.tables
    removed = id_mapping.where("id_books <> survivor_id")
    displaced = {
        log_name: find_displaced_rows(db[name], id_mapping)
        for name, log_name in DISPLACED_LOG_NAMES.items()
    }
    dataset.write(log=displaced)

    tables = {
        "books": db.books.join(removed.selectExpr("id_books AS id"), "id", "anti")
    }
    for table in db.stored_tables:
        if "id_books" in table.columns:
            df = db[table.name]
            if table.name in DISPLACED_LOG_NAMES:
                df = df.join(
                    dataset.logged(DISPLACED_LOG_NAMES[table.name]),
                    _USER_BOOK_KEY,
                    "anti",
                )
            tables[table.name] = _remap_to_survivors(
                df, id_mapping, once=not table.has_id
            ).select(table.columns)
    affected_files.rewrite(tables, log={MERGED_TITLES: removed})

    refreshed_counts = COPIES_ON_HAND.refreshed(
        dataset.tables, clock, removed.select("survivor_id")
    )
    COPIES_ON_HAND.store(dataset, materialize(refreshed_counts))


def find_displaced_rows(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return the wishes or votes superseded by the merge, with their `survivor_id`.

    The most recently updated row per member and survivor is kept. Null timestamps count as oldest,
    and ties are broken by the lowest title id.
    """
    candidates = look_up(df, id_mapping, "id_books").select(*df.columns, "survivor_id")
    newest_first = [desc_nulls_last("updated_at"), "id_books"]
    latest_records = top_per_group(
        candidates, ["id_users", "survivor_id"], newest_first, 1
    )
    return candidates.join(
        latest_records.select(_USER_BOOK_KEY), _USER_BOOK_KEY, "anti"
    ).distinct()


def summarize_merged_titles(db: Exchange, removed: DataFrame) -> DataFrame:
    """Return metrics per title. `titles` counts the title plus its duplicates in `removed`."""
    link_columns = [table.key[1] for table in schema.LINK_TABLES]
    links = (
        db[schema.LINKS.name]
        .unpivot("id_books", link_columns, "kind", "linked")
        .dropna()
        .distinct()
    )
    summaries = (
        aggregate(removed, [expr("survivor_id AS id_books")], titles="count(*) + 1"),
        compute_title_stock(db.history).select("id_books", "copies", "on_hand"),
        aggregate(db.comments, ["id_books"], comments="count(*)"),
        aggregate(
            db.wishes("wish_count"),
            ["id_books"],
            wishes="count(*)",
            wished="sum(wish_count)",
        ),
        title_ratings(db.votes("rating")).selectExpr(
            "id_books", "votes", "legacy / 100 AS rating"
        ),
        aggregate(links, ["id_books"], links="count(*)"),
    )
    titles = db.ids("books")
    for summary in summaries:
        titles = titles.join(summary, "id_books", "left")
    count_columns = [
        name for name in titles.columns if name not in ("id_books", "rating")
    ]
    return (
        titles.fillna(1, "titles")
        .fillna(0, count_columns)
        .withColumnRenamed("id_books", "id")
    )


def _remap_to_survivors(df: DataFrame, id_mapping: DataFrame, once: bool) -> DataFrame:
    """Remap `id_books` to the survivor id. If `once` is set, deduplicate the remapped rows."""
    joined = look_up(df, id_mapping, "id_books", "left")
    remapped = joined.withColumn("id_books", coalesce("survivor_id", "id_books"))
    if not once:
        return remapped
    return remapped.where("survivor_id IS NULL").union(
        remapped.dropna(subset="survivor_id").distinct()
    )
