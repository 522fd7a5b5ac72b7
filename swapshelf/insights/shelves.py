"""Inventory analytics: shortages, stock levels and top-rated titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from swapshelf.functions.dates import truncate_to_month
from swapshelf.functions.ratings import corrected_score
from swapshelf.ledger.balances import shelf_counts
from swapshelf.operators.frames import aggregate, top_per_group
from swapshelf.sources.exchange import Exchange


def find_shortages(db: Exchange) -> DataFrame:
    """Find titles whose demand exceeds the available copies, largest shortage first."""
    wishes = db.wishes("wish_count").where("wish_count > 0")
    stock_cols = ["free_copies", "reserved_copies"]
    return (
        aggregate(wishes, ["id_books"], wishers="count(*)", wished="sum(wish_count)")
        .join(shelf_counts(db.ledger), "id_books", "left")
        .fillna(0, stock_cols)
        .selectExpr("*", "id_books AS id", "wished - free_copies AS shortage")
        .where("shortage > 0")
        .join(db.books, "id")
        .select("id", "name_book", "wishers", "wished", *stock_cols, "shortage")
        .orderBy(desc("shortage"), "id")
    )


def compute_monthly_stock(db: Exchange) -> DataFrame:
    """Count copies received, issued and on hand per category for every month the ledger spans."""
    movements = (
        db.history.where("registred_at IS NOT NULL")
        .selectExpr(
            "id_books",
            """stack(2, registred_at, true,
                IF(received_by IS NULL, NULL, greatest(registred_at, updated_at)), false
            ) AS (moved_at, incoming)""",
        )
        .where("moved_at IS NOT NULL")
        .withColumn("month_start", truncate_to_month("moved_at"))
    )
    title_flows = aggregate(
        movements,
        ["id_books", "month_start"],
        came="count_if(incoming)",
        went="count_if(NOT incoming)",
    )
    group_cols = ["id_categories", "month_start"]
    category_flows = aggregate(
        title_flows.join(db.links("id_categories"), "id_books"),
        group_cols,
        handed_in="sum(came)",
        issued="sum(went)",
    )
    months = movements.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL '1' MONTH)"
    )
    cumulative_window = "OVER (PARTITION BY id_categories ORDER BY month_start)"
    return (
        db.ids("categories")
        .withColumn("months", months.scalar())
        .selectExpr("id_categories", "explode(months) AS month_start")
        .join(category_flows, group_cols, "left")
        .fillna(0)
        .selectExpr("*", f"sum(handed_in - issued) {cumulative_window} AS on_hand")
    )


def get_top_rated_in_stock(
    db: Exchange, top_n: int = 10, min_votes: int = 5
) -> DataFrame:
    """Return each category's `top_n` best-rated in-stock titles with at least `min_votes` votes."""
    scores = db.votes("rating").withColumn("score", corrected_score())
    candidates = (
        aggregate(scores, ["id_books"], votes="count(score)", mean_score="avg(score)")
        .where(f"votes >= {min_votes}")
        .join(db.ids("books"), "id_books")
        .join(shelf_counts(db.ledger), "id_books")
        .join(db.title_categories(), "id_books")
    )
    order_by = [desc("mean_score"), desc("votes"), "id_books"]
    top_titles = top_per_group(candidates, ["id_categories"], order_by, top_n)
    return top_titles.select(
        "id_categories", "place", "id_books", "votes", "mean_score", "on_hand"
    )
