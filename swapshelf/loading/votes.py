"""Upsert logic for loaded votes, keyed by member and title."""

from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate, look_up
from swapshelf.schema import VOTES
from swapshelf.sources.exchange import Exchange


def vote_changes(db: Exchange, incoming: DataFrame) -> DataFrame:
    """Return the vote upserts for valid tuples, with `action` set to 'insert' or 'update'.

    Tuples are deduplicated by key, keeping the highest `row_no`. If its rating matches the stored
    one, the vote is left unchanged, including its timestamps.
    """
    key = list(VOTES.key)
    latest = aggregate(
        incoming, key, new="max_by((created_at, updated_at, rating), row_no)"
    )
    existing = look_up(db[VOTES.name], latest, key, "semi").distinct()
    return (
        latest.join(
            existing.selectExpr(*key, "(created_at, rating) AS old"), key, "left"
        )
        .where("old IS NULL OR NOT old.rating <=> new.rating")
        .selectExpr(
            *key,
            "IF(old IS NULL, new.created_at, old.created_at) AS created_at",
            "new.updated_at",
            "new.rating",
            "IF(old IS NULL, 'insert', 'update') AS action",
        )
    )
