"""Text classification: categories from blurbs and sentiment from comments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode, isnotnull

from swapshelf.functions.dates import stamp
from swapshelf.functions.text import words
from swapshelf.operators.frames import (
    aggregate,
    look_up,
    mark_matches,
    get_shuffle_partitions,
)
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize, materialize_with_metric


def classify(training: DataFrame, df: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Train naive Bayes to predict `answer` from `text`, and add `guess` and `confidence` to `df`.

    `df` must have an `id` column. Both new columns are null if `training` is empty. The model is a
    table with one row per vocabulary word, applied by a join, so it scales to any vocabulary size.
    """
    # Append an empty token so that texts with only out-of-vocabulary words are still scored.
    word = explode(array_append(words("text"), "")).alias("word")
    counts = materialize(
        training.select("answer", word).groupBy("answer", "word").count()
    )
    evidence_sql = f"collect_list(struct(answer, log1p(count / {smoothing}D) AS score))"
    model, vocab_size = materialize_with_metric(
        aggregate(counts, ["word"], evidence=evidence_sql)
    )
    class_stats = aggregate(
        counts,
        ["answer"],
        prior="ln(sum(count) FILTER (WHERE word = ''))",
        per_word=f"ln({smoothing}D / (sum(count) + {smoothing * vocab_size}D))",
    ).selectExpr("collect_list(struct(answer, prior, per_word))")

    # Each in-vocabulary token adds the zero-count log-likelihood to every class, plus a correction
    # (`evidence`) to the classes it occurred with in training.
    tokens = look_up(df.select("id", word), model, "word").repartition(
        get_shuffle_partitions(df), "id"
    )
    lengths = aggregate(tokens, ["id"], words="count(*)").withColumn(
        "answers", class_stats.scalar()
    )
    baseline = lengths.selectExpr("id", "words", "inline(answers)")
    contributions = tokens.selectExpr("id", "inline(evidence)").union(
        baseline.selectExpr("id", "answer", "prior + words * per_word")
    )
    scores = aggregate(contributions, ["id", "answer"], score="sum(score)")
    best = aggregate(
        scores, ["id"], best="max((score, answer))", scores="collect_list(score)"
    )
    predictions = best.selectExpr(
        "id",
        "best.answer AS guess",
        "1 / aggregate(scores, 0D, (odds, score) -> odds + exp(score - best.score)) AS confidence",
    )
    return df.join(predictions, "id", "left")


def predict_categories_from_blurbs(db: Exchange, cutoff: datetime) -> DataFrame:
    """Predict a category for each title that has a blurb and is not in the training set."""
    categories = db.title_categories().toDF("id", "answer")
    blurbs = db.books.where("anotation <> ''").selectExpr(
        "id", "anotation AS text", "created_at"
    )
    titles = mark_matches(blurbs, categories.select("id").distinct(), "has_category")
    before_cutoff = col("created_at") < stamp(cutoff)
    to_score = titles.where(~(before_cutoff & col("has_category")).eqNullSafe(True))
    predictions = classify(blurbs.where(before_cutoff).join(categories, "id"), to_score)
    return predictions.selectExpr(
        "id", "has_category", "guess AS id_categories", "confidence"
    )


def predict_comment_sentiment(db: Exchange, cutoff: datetime) -> DataFrame:
    """Score comments from `cutoff` on, training on earlier ones labelled by their author's vote."""
    labels = db.votes("rating").selectExpr(
        "id_users",
        "id_books",
        """CASE WHEN rating IN ('Good', 'Perfect') THEN true
            WHEN rating IN ('Awfull', 'Bad') THEN false END AS answer""",
    )
    comments = (
        db.comments.where("user_comment <> ''")
        .join(labels, ["id_users", "id_books"], "left")
        .selectExpr("id", "user_comment AS text", "created_at", "answer")
    )
    before_cutoff = col("created_at") < stamp(cutoff)
    scored = classify(
        comments.where(before_cutoff & isnotnull("answer")),
        comments.where(~before_cutoff),
    )
    probability = "coalesce(IF(guess, confidence, 1 - confidence), 0.5D) AS probability"
    return scored.selectExpr("id", "answer AS liked", probability)
