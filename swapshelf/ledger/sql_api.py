"""SQL functions that look up points, reservations, stock and ratings by id.

They are SQL functions over aggregated views, so Spark turns any number of calls into one join.
"""

from swapshelf.catalog.ratings import title_ratings
from swapshelf.ledger.balances import compute_member_accounts, shelf_counts
from swapshelf.sources.exchange import Exchange

# Public SQL function name -> (return type, value expression, view, lookup key).
SQL_FUNCTIONS = {
    "f_book_rating": ("double", "max(legacy) / 100", "title_ratings", "id_books"),
    "f_user_points_calculate": (
        "bigint",
        "coalesce(max(points), 0)",
        "accounts",
        "id_users",
    ),
    "f_book_count_calculate": (
        "bigint",
        "coalesce(max(on_hand), 0)",
        "shelf_counts",
        "id_books",
    ),
    "f_user_reserved_count": (
        "bigint",
        "coalesce(max(reserved), 0)",
        "accounts",
        "id_users",
    ),
}


def register_functions(db: Exchange) -> None:
    """Register the four SQL functions in this session, replacing any existing definitions."""
    views = {
        "title_ratings": title_ratings(db.votes("rating")),
        "accounts": compute_member_accounts(db),
        "shelf_counts": shelf_counts(db.ledger),
    }
    for view, df in views.items():
        df.createOrReplaceTempView(f"swapshelf_{view}")
    for name, (sql_type, value_expr, view, key) in SQL_FUNCTIONS.items():
        db.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted bigint) RETURNS {sql_type}"
            f" RETURN (SELECT {value_expr} FROM swapshelf_{view} WHERE {key} = wanted)"
        )
