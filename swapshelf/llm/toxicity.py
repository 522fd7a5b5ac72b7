"""Score a corpus for toxicity with a compression classifier trained on labelled rows."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from swapshelf.llm.batches import share, with_computed_columns
from swapshelf.llm.compression_classifier import (
    CUTOFF,
    CompressionClassifier,
    fit_classifier,
)
from swapshelf.llm.frames import ColumnScope
from swapshelf.operators.frames import aggregate, union_all
from swapshelf.sources.scratch import materialize


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_chars: int = 10_000_000,
) -> CompressionClassifier:
    """Train on the `documents` (doc_id, text) labelled 1 or 0 in `labels` (doc_id, toxic).

    Each class is sampled by hash, up to `max_examples` ids and `max_chars` characters of text in
    total. Null ids, labels and texts are ignored, texts are deduplicated, and an id or text with
    conflicting labels is treated as toxic.

    The class prior is the toxic fraction of all labels. The cost of a false negative relative to a
    false positive is chosen by cross-validation on the sample.
    """
    labels_df = aggregate(
        labels.dropna(subset=["doc_id", "toxic"]), ["doc_id"], toxic="max(toxic = 1)"
    )
    sampled_df = union_all(
        labels_df.where(class_filter)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for class_filter in ("toxic", "NOT toxic")
    )
    texts_df = ColumnScope(documents, "doc_id", "text").rows.where("text IS NOT NULL")
    joined_df = texts_df.join(broadcast(sampled_df), "doc_id").where(
        f"length(text) <= {max_chars}"
    )
    examples_df = materialize(
        joined_df.selectExpr("xxhash64(text) AS draw", "text", "toxic")
    )

    sizes = aggregate(
        examples_df, ["draw"], toxic="max(toxic)", chars="sum(length(text))"
    ).collect()
    selected, chars_per_class = {}, Counter()
    for text_hash, is_toxic, n_chars in sorted(sizes):
        if chars_per_class[is_toxic] + n_chars <= max_chars:
            selected[text_hash] = is_toxic
            chars_per_class[is_toxic] += n_chars
    hashes_sql = ", ".join(map(str, selected)) or "NULL"
    sample = dict(
        examples_df.where(f"draw IN ({hashes_sql})").select("draw", "text").collect()
    )
    class_texts = (
        [sample[h] for h in selected if selected[h] == label] for label in (True, False)
    )
    (prior_odds,) = labels_df.selectExpr(
        "(count_if(toxic) + 1) / (count_if(NOT toxic) + 1)"
    ).first()
    return fit_classifier(*class_texts, odds=prior_odds)


def score_toxicity(
    documents: DataFrame, classifier: CompressionClassifier, cutoff: float = CUTOFF
) -> DataFrame:
    """Add a 0 to 1 `score` for each full `text`, and `predicted`, which is 1 if `score >= cutoff`.

    Returns one row per input row, without a shuffle. The score depends only on the text. A null or
    empty text scores the same as a text where no window compresses better with the toxic
    dictionary. Empty input returns no rows. Texts are loaded in full, so memory use is proportional
    to the longest. Other columns pass through, unless overwritten by an output of the same name.
    """
    scope = ColumnScope(documents, "text")
    get_classifier = share(documents.sparkSession, classifier)

    def score_batch(texts: list[str]) -> list:
        return [[get_classifier().score(text) for text in texts]]

    scored_df = with_computed_columns(scope.rows, score_batch, "score double", "text")
    predicted = (col("score") >= cutoff).cast("int")
    return scope.result(
        scored_df.withColumn("predicted", predicted), "score", "predicted"
    )
