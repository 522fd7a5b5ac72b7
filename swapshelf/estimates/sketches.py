"""Approximate distinct counts, overlaps, quantiles and heavy hitters using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from swapshelf.functions.dates import truncate_to_month, seconds_between
from swapshelf.operators.frames import aggregate, look_up, union_all
from swapshelf.sources.exchange import Exchange

# 2^13 buckets or hashes per sketch give a standard error of about 1.1%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

ROLE_COLUMNS = {"title": "id_books", "donor": "received_from", "taker": "received_by"}


def get_issues_by_category(db: Exchange) -> DataFrame:
    """Return one row per issued copy and category of its title."""
    return look_up(
        db.history.where("received_by IS NOT NULL"), db.title_categories(), "id_books"
    )


def estimate_active_takers(db: Exchange) -> DataFrame:
    """Count issues and estimate distinct takers per category, by month and overall ('all')."""
    monthly_sketches = aggregate(
        get_issues_by_category(db).where("updated_at IS NOT NULL"),
        ["id_categories", truncate_to_month("updated_at").alias("month")],
        issues="count(*)",
        sketch=f"hll_sketch_agg(received_by, {SKETCH_BITS})",
    )
    return aggregate(
        monthly_sketches.selectExpr(
            "*", "explode(array(left(string(month), 7), 'all')) AS period"
        ),
        ["id_categories", "period"],
        issues="sum(issues)",
        takers="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def estimate_category_overlap(db: Exchange) -> DataFrame:
    """Estimate the size of the union and intersection of readers for each pair of categories.

    Joins one theta sketch per category instead of raw rows, so the cost per pair is constant.
    """
    sketches = aggregate(
        get_issues_by_category(db),
        ["id_categories"],
        sketch=f"theta_sketch_agg(received_by, {SKETCH_BITS})",
    )
    category_ids = (
        db.ids("categories").selectExpr("collect_list(id_categories)").scalar()
    )
    return (
        sketches.toDF("id_a", "a")
        .withColumn("categories", category_ids)
        .selectExpr("id_a", "a", "explode(filter(categories, id -> id > id_a)) AS id_b")
        .join(sketches.toDF("id_b", "b"), "id_b")
        .selectExpr(
            "id_a",
            "id_b",
            f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS})) AS readers_either",
            "least(theta_sketch_estimate(theta_intersection(a, b)), readers_either) readers_both",
        )
    )


def estimate_shelf_time_quantiles(db: Exchange) -> DataFrame:
    """Estimate the p50, p90 and p99 shelf time in seconds for each category."""
    issues = get_issues_by_category(db).where("updated_at >= registred_at")
    percentiles = (50, 90, 99)
    quantiles_sql = ", ".join(f"{pct / 100}D" for pct in percentiles)
    return aggregate(
        issues.withColumn("wait", seconds_between("registred_at", "updated_at")),
        ["id_categories"],
        copies="count(*)",
        waits=f"percentile_approx(wait, array({quantiles_sql}), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "id_categories",
        "copies",
        *(f"waits[{index}] AS p{pct}_seconds" for index, pct in enumerate(percentiles)),
    )


def find_heavy_hitters(copies: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find titles, donors and takers with at least 1 / `inverse_support` of their role's rows.

    A Misra-Gries summary yields a bounded candidate set with no false negatives. A second scan
    counts the candidates exactly, so the shuffle in both scans is bounded by the summary size.
    """
    role_counts = []
    for role, column in ROLE_COLUMNS.items():
        ids = copies.where(f"{column} IS NOT NULL").selectExpr(f"{column} AS id")
        summary = ids.freqItems(["id"], support=1 / (inverse_support + 1))
        candidates = summary.selectExpr("explode(id_freqItems) AS suspect")
        counts = aggregate(
            ids.join(broadcast(candidates), expr("id = suspect"), "left"),
            ["suspect"],
            copies="count(*)",
        )
        role_counts.append(
            counts.selectExpr(f"'{role}' AS role", "suspect AS id", "copies")
        )
    return (
        union_all(role_counts)
        .selectExpr("*", "sum(copies) OVER (PARTITION BY role) AS role_total")
        .where(f"id IS NOT NULL AND copies * {inverse_support} >= role_total")
    )
