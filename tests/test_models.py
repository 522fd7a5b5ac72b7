"""Test that the models beat simple baselines on held-out data, without label leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from swapshelf.models import jobs
from swapshelf.models.dirichlet import fit_topics
from swapshelf.models.segments import ACTIVITY_FEATURES
from swapshelf.models.text import classify
from tests.crowded import generate_crowded_tables
from tests.support import (
    assert_rows,
    connect,
    create_dataframe,
    sort_rows,
    read_export,
    collect_sorted_rows,
    write_export,
)

INTERACTIONS_SQL = """
    SELECT id_users, id_books, min(created_at) < DATE '2020-10-01' AS early
    FROM (SELECT id_users, id_books, created_at FROM users_wishlists
          UNION ALL SELECT id_users, id_books, created_at FROM books_rating
          UNION ALL SELECT received_by, id_books, updated_at FROM books_on_stock)
    WHERE created_at IS NOT NULL
        AND id_users IN (SELECT id FROM users) AND id_books IN (SELECT id FROM books)
    GROUP BY id_users, id_books
"""
DAILY_ISSUES_SQL = """
    SELECT id_categories, updated_at::DATE AS issue_date, count(DISTINCT s.id) AS issues
    FROM books_on_stock s JOIN books_links USING (id_books)
    WHERE received_by IS NOT NULL AND updated_at >= DATE '2020-11-06'
    GROUP BY ALL
"""


def query(export_dir: str, sql: str) -> pd.DataFrame:
    with connect(export_dir) as connection:
        return connection.execute(sql).df()


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def titles_by_member(df: pd.DataFrame) -> dict[int, set]:
    return df.groupby("id_users")["id_books"].agg(set).to_dict()


def test_recommendations_beat_popularity_baseline(spark, exports):
    interactions = query(exports["medium"], INTERACTIONS_SQL)
    train_titles = titles_by_member(interactions[interactions.early])
    holdout_titles = titles_by_member(interactions[~interactions.early])
    reader_counts = interactions[interactions.early].groupby("id_books").size()
    popular_titles = sorted(
        reader_counts.index, key=lambda title: (-reader_counts[title], title)
    )
    recommended = titles_by_member(
        jobs.recommend_titles(spark, exports["medium"]).toPandas()
    )

    eval_members = train_titles.keys() & holdout_titles.keys()
    hits = sum(
        bool(recommended[member] & holdout_titles[member]) for member in eval_members
    )
    baseline_hits = sum(
        bool(
            holdout_titles[member]
            & set(
                [
                    title
                    for title in popular_titles
                    if title not in train_titles[member]
                ][:10]
            )
        )
        for member in eval_members
    )
    assert len(eval_members) >= 500
    assert hits >= 1.2 * baseline_hits


def test_recommends_ten_unseen_titles_or_all_remaining(spark, exports):
    interactions = query(exports["crowded"], INTERACTIONS_SQL)
    train_titles = titles_by_member(interactions[interactions.early])
    all_titles = set(query(exports["crowded"], "SELECT id FROM books").id)
    recommendations = (
        jobs.recommend_titles(spark, exports["crowded"]).toPandas().sort_values("place")
    )

    assert set(recommendations.id_users) == {
        member for member in train_titles if all_titles - train_titles[member]
    }
    assert any(len(all_titles - seen) < 10 for seen in train_titles.values())
    for member, rows in recommendations.groupby("id_users"):
        unseen = all_titles - train_titles[member]
        assert rows.id_books.is_unique and set(rows.id_books) <= unseen
        assert list(rows.place) == list(range(1, min(10, len(unseen)) + 1))
        assert rows.score.is_monotonic_decreasing and np.isfinite(rows.score).all()


def test_vote_predictions_beat_mean_baseline(spark, exports):
    mean_rating = query(
        exports["medium"],
        """SELECT avg(list_position(['Awfull', 'Bad', 'Normal', 'Good', 'Perfect'], rating) - 1)
           FROM (SELECT DISTINCT * FROM books_rating) WHERE created_at < DATE '2020-10-01'""",
    ).iat[0, 0]
    predictions = jobs.predict_votes(spark, exports["medium"]).toPandas()
    assert len(predictions) >= 1000 and predictions.predicted.between(0, 4).all()
    error = np.linalg.norm(predictions.actual - predictions.predicted)
    assert error <= 0.92 * np.linalg.norm(predictions.actual - mean_rating)


def test_uptake_predictions_meet_auc_threshold(spark, exports):
    predictions = (
        jobs.predict_copy_uptake(spark, exports["medium"]).toPandas().sort_values("id")
    )
    expected_labels = query(
        exports["medium"],
        """SELECT id,
               (received_by IS NOT NULL AND updated_at <= registred_at + INTERVAL 30 DAY) IS TRUE
           FROM books_on_stock
           WHERE registred_at >= DATE '2020-09-01' AND registred_at < DATE '2020-12-01'
           ORDER BY id""",
    )
    assert (
        predictions[["id", "taken_in_30_days"]].values.tolist()
        == expected_labels.values.tolist()
    )
    assert predictions.probability.between(0, 1).all()
    assert (
        area_under_curve(predictions.probability, predictions.taken_in_30_days) >= 0.65
    )


def test_sentiment_predictions_meet_auc_threshold(spark, exports):
    predictions = jobs.comment_sentiment(spark, exports["large"]).toPandas()
    labeled = predictions.dropna(subset="liked")
    assert predictions.id.is_unique and predictions.probability.between(0, 1).all()
    assert 1000 <= len(labeled) < len(predictions)
    assert area_under_curve(labeled.probability, labeled.liked.astype(bool)) >= 0.8


def test_category_suggestions_meet_accuracy_threshold(spark, exports):
    links = query(
        exports["large"], "SELECT DISTINCT id_books id, id_categories FROM books_links"
    )
    suggestions = jobs.suggest_categories(spark, exports["large"]).toPandas()
    assert suggestions.id.is_unique and suggestions.confidence.between(0, 1).all()
    assert suggestions.has_category.sum() >= 1000
    assert len(suggestions.merge(links)) >= 0.55 * suggestions.has_category.sum()


def test_forecast_beats_trailing_mean_baseline(spark, exports):
    issues = query(exports["large"], DAILY_ISSUES_SQL)
    forecasts = jobs.forecast_category_issues(spark, exports["large"]).toPandas()
    forecasts = (
        forecasts.astype({"issue_date": "datetime64[us]"})
        .merge(issues, how="left")
        .fillna(0)
    )
    trailing_mean = (
        issues[issues.issue_date < "2020-12-04"].groupby("id_categories").issues.sum()
        / 28
    )

    assert len(forecasts) == 40 * 28 and forecasts.actual.sum() >= 5000
    assert (forecasts.actual == forecasts.issues).all() and (
        forecasts.forecast >= 0
    ).all()
    baseline_error = (
        (forecasts.actual - forecasts.id_categories.map(trailing_mean).fillna(0))
        .abs()
        .sum()
    )
    assert (forecasts.actual - forecasts.forecast).abs().sum() <= 0.85 * baseline_error


@pytest.mark.parametrize("export", ["medium", "large"])
def test_segments_have_low_within_cluster_variance(spark, exports, export):
    members = jobs.member_segments(spark, exports[export]).toPandas()
    features = np.log1p(members[list(ACTIVITY_FEATURES)])
    centroids = features.groupby(members.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(members)), members.segment]

    assert list(centroids.index) == list(range(6))
    assert (members.groupby(list(ACTIVITY_FEATURES)).segment.nunique() == 1).all()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean()) ** 2).values.sum()
    )


def test_topics_separate_two_vocabularies(spark, tmp_path):
    text_by_title = {1: "море парус волна якорь", 2: "печь тесто мука пирог"}
    comments = [
        {"id": 100 * title + i, "id_books": title, "user_comment": text}
        for title, text in text_by_title.items()
        for i in range(60)
    ]
    books = [{"id": title} for title in text_by_title]
    comments.append({"id": 1, "id_books": 1})
    source = write_export(tmp_path, books=books, users_comments=comments)
    topic_shares = jobs.comment_topics(spark, source, topics=2).toPandas()

    assert topic_shares.groupby("id_books").share.sum().tolist() == pytest.approx(
        [1, 1]
    )
    for title, text in text_by_title.items():
        top_topic = (
            topic_shares[topic_shares.id_books == title].nlargest(1, "share").iloc[0]
        )
        assert top_topic.share > 0.8 and top_topic.comments == 60
        assert set(top_topic.top_words.split(", ")[:4]) == set(text.split())


def test_fit_topics_counts_all_tokens_regardless_of_partitioning(spark):
    terms_expr = "array(int(id), 1000 + int(id % 2), 1000 + int(id % 2)) AS terms"
    weights = np.linspace(0.5, 1.5, 1002)
    topic_matrices = [
        fit_topics(
            spark.range(0, 1000, 1, num_partitions).selectExpr(terms_expr),
            weights,
            3,
            2,
            seed=0,
        )
        for num_partitions in (1, 5)
    ]
    # The prior adds one to every term.
    assert topic_matrices[0].sum(axis=1) - 1 == pytest.approx(
        weights * ([1] * 1000 + [1000] * 2)
    )
    assert topic_matrices[1] == pytest.approx(topic_matrices[0])


def test_topic_distributions_cover_all_commented_titles_with_large_vocabulary(
    spark, tmp_path
):
    texts = {
        n: " ".join(f"w{n}x{word}" for word in range(60)) for n in range(1_200)
    } | {-1: "?!"}
    comments = [
        {"id": n, "id_books": n, "user_comment": text} for n, text in texts.items()
    ]
    source = write_export(
        tmp_path, books=[{"id": n} for n in texts], users_comments=comments
    )
    topics_by_title = (
        jobs.comment_topics(spark, source, topics=3).toPandas().groupby("id_books")
    )
    assert topics_by_title.share.sum().to_dict() == pytest.approx(
        dict.fromkeys(texts, 1)
    )
    assert topics_by_title.comments.max().to_dict() == {n: int(n >= 0) for n in texts}


def test_classifier_uses_rare_terms_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(72_000))
    train_df = create_dataframe(
        spark,
        "answer int, text string",
        [(1, f"{common_text} ёж"), (2, f"{common_text} уж")],
    )
    test_df = create_dataframe(
        spark, "id int, text string", [(1, "w5 Ёж"), (2, "уж, уж w7"), (3, "новое")]
    )
    predictions = collect_sorted_rows(
        classify(train_df, test_df, smoothing=1).select("id", "guess", "confidence")
    )
    assert_rows(predictions, [(1, 1, 2 / 3), (2, 2, 4 / 5), (3, 2, 1 / 2)])


def test_forecast_includes_category_inactive_for_a_year(spark, tmp_path):
    issue = {
        "id": 1,
        "id_books": 1,
        "received_by": 1,
        "updated_at": datetime(2019, 12, 1),
    }
    source = write_export(
        tmp_path,
        lookups=[{"id": 1, "kind": "category"}],
        books_links=[{"id_books": 1, "id_categories": 1}],
        books_on_stock=[issue],
    )
    assert (
        0 < jobs.forecast_category_issues(spark, source).toPandas().forecast.sum() < 1
    )


def test_prediction_rows_and_labels_match_input(spark, exports):
    votes_sql = """(SELECT DISTINCT id_users, id_books, created_at AS voted_at,
                    list_position(['Awfull', 'Bad', 'Normal', 'Good', 'Perfect'], rating) - 1 score
                FROM books_rating)"""
    sentiment_sql = f"""SELECT id, nullif(score, 2) > 2
                   FROM users_comments LEFT JOIN {votes_sql} USING (id_users, id_books)
                   WHERE user_comment <> '' AND created_at >= DATE '2020-10-01'"""
    holdout_votes_sql = f"""SELECT id_users, id_books, score FROM {votes_sql}
                WHERE score IS NOT NULL AND voted_at >= DATE '2020-10-01'"""
    activity_sql = """SELECT id,
        (SELECT count(*) FROM books_on_stock WHERE received_from = u.id),
        (SELECT count(*) FROM books_on_stock WHERE received_by = u.id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM users_wishlists) WHERE id_users = u.id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM books_rating) WHERE id_users = u.id),
        (SELECT count(*) FROM users_comments WHERE id_users = u.id) FROM users u"""
    source = exports["medium"]
    with connect(source) as connection:
        for result_df, sql in (
            (
                jobs.comment_sentiment(spark, source).select("id", "liked"),
                sentiment_sql,
            ),
            (
                jobs.predict_votes(spark, source).select(
                    "id_users", "id_books", "actual"
                ),
                holdout_votes_sql,
            ),
            (jobs.member_segments(spark, source).drop("segment"), activity_sql),
        ):
            assert collect_sorted_rows(result_df) == sort_rows(
                connection.execute(sql).fetchall()
            )


def test_holdout_labels_do_not_leak_into_predictions(spark, exports, tmp_path):
    tables = read_export(exports["crowded"])
    for vote in tables["books_rating"]:
        if (
            vote["rating"] == "Good"
            and (vote["created_at"] or datetime.min) >= jobs.LAST_QUARTER
        ):
            vote["rating"] = "Bad"
    for copy in tables["books_on_stock"]:
        registered_at = copy["registred_at"] or datetime.min
        updated_at = copy["updated_at"] or datetime.max
        if registered_at >= jobs.AUTUMN_START and (
            copy["received_by"] is None or updated_at >= jobs.AUTUMN_START
        ):
            copy.update(received_by=1, updated_at=registered_at)
    modified_source = write_export(tmp_path, **tables)

    for job, label_col in (
        (jobs.predict_votes, "actual"),
        (jobs.predict_copy_uptake, "taken_in_30_days"),
        (
            lambda *args: jobs.forecast_category_issues(*args, start=jobs.AUTUMN_START),
            "actual",
        ),
    ):
        before_df = job(spark, exports["crowded"])
        after_df = job(spark, modified_source)
        assert collect_sorted_rows(before_df.select(label_col)) != collect_sorted_rows(
            after_df.select(label_col)
        )
        assert_rows(
            collect_sorted_rows(before_df.drop(label_col)),
            collect_sorted_rows(after_df.drop(label_col)),
        )


def test_text_models_handle_empty_training_data(spark, tmp_path):
    tables = generate_crowded_tables(seed=2)
    source = write_export(
        tmp_path, books=tables["books"], users_comments=tables["users_comments"]
    )
    suggestions = collect_sorted_rows(jobs.suggest_categories(spark, source))
    assert {row[1:] for row in suggestions} == {(False, None, None)}
    assert {
        row[1:] for row in collect_sorted_rows(jobs.comment_sentiment(spark, source))
    } == {(None, 0.5)}
