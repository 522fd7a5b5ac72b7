"""Jobs that run the corpus operators with production settings on a directory of input tables.

The directory contains `documents` (doc_id, text, lang, source), `benchmark` (item_id, text),
`labels` (doc_id, toxic), `pages` (page_id, url) and `embeddings` (vec_id, embedding, label), each
stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from swapshelf.llm.decontamination import find_contamination
from swapshelf.llm.frames import adaptive_left_join
from swapshelf.llm.identifiers import FORMATS
from swapshelf.llm.infilling import (
    Sentinels,
    plan_infilling,
    plan_restoration,
    render_pieces,
)
from swapshelf.llm.masked_model import score_documents, train_masked_model
from swapshelf.llm.mixing import plan_mix
from swapshelf.llm.personal_data import find_personal_data
from swapshelf.llm.piece_table import streamed_sha256
from swapshelf.llm.quality import judge_quality
from swapshelf.llm.repeats import find_repeats
from swapshelf.llm.sentence_pieces import encode_pieces
from swapshelf.llm.simhash import near_duplicate_groups
from swapshelf.llm.token_files import read_token_files, write_token_files
from swapshelf.llm.toxicity import score_toxicity, train_toxicity_classifier
from swapshelf.llm.url_filter import GlobRule, SiteRule, judge_urls
from swapshelf.llm.vector_codes import encode_vectors, train_codebooks
from swapshelf.operators.frames import aggregate
from swapshelf.sources.scratch import unique_path, materialize, get_checkpoint_dir

MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_rate": 2.0}

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
PIECE_MODEL_NAME = "piece_bpe_32k.model"

SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

# Block gambling, adult, drug spam and advertising hosts, and paths with no prose content.
BLOCKED_HOST_PARTS = (
    "casino poker -bets adult- porn xxx -pills viagra spam- ads-track".split()
)
BLOCKED_PATHS = (
    "**/wp-admin/** **/cgi-bin/** **/login **/cart */**.exe */**.zip */**.apk".split()
)
GLOB_RULES = (
    *(GlobRule("block", f"*{part}*/**") for part in BLOCKED_HOST_PARTS),
    *(GlobRule("block", glob) for glob in BLOCKED_PATHS),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document's quality metrics against others of the same language and source."""
    documents = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts_df = judge_quality(documents, keep_text=False)
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", _join_with_commas("failed_rules")
    )


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    documents = _read_texts(spark, source)
    return score_documents(documents, train_masked_model(documents))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and hash the matching item ids."""
    flagged_df = find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    digest = sha2(_join_with_commas("items"), 256).alias("items_sha256")
    n_items = size("items").cast("long").alias("n_items")
    return flagged_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the glob blocklist."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    verdicts_df = judge_urls(pages, SITE_RULES, GLOB_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "glob")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines and passages against earlier documents and report the removed spans."""
    repeats_df = find_repeats(_read_texts(spark, source))
    spans = transform("spans", lambda span: concat_ws(":", span.start, span.end))
    return repeats_df.withColumn("spans", array_join(spans, ",")).drop("text")


def token_checksums(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token files to `target`, then read them back and return checksums."""
    return tokenize_and_verify(_read_texts(spark, source), target, tokenizer_file)


def tokenize_and_verify(
    documents: DataFrame, target: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and CRC-32.

    By default, files are written to a new directory under the checkpoint directory, and the
    tokenizer is loaded from the directory set in the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    target = target or unique_path(get_checkpoint_dir(spark), "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(documents, target, tokenizer_file, EOS_TOKEN_ID)
    tokens_df = read_token_files(spark, target, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity. A third of the ids are `held_out` from training."""
    held_out = expr("(crc32(string(doc_id)) % 3) <=> 1")
    documents = _read_texts(spark, source)
    labels = read_table(spark, source, "labels").where(~held_out)
    scored_df = score_toxicity(documents, train_toxicity_classifier(documents, labels))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, source))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count the format-validated identifiers in each document and list all PII spans."""
    pii_df = find_personal_data(_read_texts(spark, source), keep_text=False)
    count_cols = (
        expr(f"bigint(size(filter(proven, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in FORMATS
    )
    return pii_df.withColumn(
        "proven", F.filter("spans", lambda span: span.proven)
    ).select(
        "doc_id",
        *count_cols,
        sha2(_format_spans_by_kind("proven"), 256).alias("base_sha256"),
        _format_spans_by_kind("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report each source's target size in the training mix and the words sampled per document."""
    planned_df = plan_mix(read_table(spark, source, "documents"), **MIX_CONFIG)
    return planned_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def infilling_checksums(spark: SparkSession, source: str) -> DataFrame:
    """Build a fill-in-the-middle example per document, and hash both it and the restored text.

    The restored text's digest is computed from the example and its form alone.
    """
    planned_df = plan_infilling(_read_texts(spark, source))
    examples = planned_df.withColumns(
        {"original": col("text"), "arranged": col("pieces"), "text": render_pieces()}
    )
    output_digest = streamed_sha256(
        col("arranged"), col("original"), Sentinels().buffer
    )
    return plan_restoration(examples).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        output_digest.alias("output_sha256"),
        streamed_sha256(col("pieces"), col("text")).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, source: str) -> DataFrame:
    """Quantize each valid embedding to 16 bytes and sum the quantization error per label."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    encoded_df = encode_vectors(vectors, codebooks)
    encoded_df = materialize(
        encoded_df.selectExpr("vec_id", "code", "error", "struct(label) AS label")
    )
    total_error = "IF(every(error IS NOT NULL), try_sum(error), NULL)"
    return adaptive_left_join(
        encoded_df, aggregate(encoded_df, ["label"], label_error=total_error), "label"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def piece_checksums(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, and hash both results.

    `covered_bytes` is the number of bytes of the original text spanned by the token offsets.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], PIECE_MODEL_NAME
    )
    return encode_pieces(
        _read_texts(spark, source), model_file, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(offsets, -1) - offsets[0]) AS covered_bytes",
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _join_with_commas(array_col: str) -> Column:
    return array_join(array_col, ",").alias(array_col)


def _format_spans_by_kind(spans_col: str) -> Column:
    """Join spans as kind:start:end, sorted by kind in `FORMATS` order and then by start."""

    def to_sortable_struct(span: Column) -> Column:
        position = array_position(lit(list(FORMATS)), span.kind)
        text = concat_ws(":", span.kind, span.start, span.end)
        return struct(
            position == 0, position, span.kind, span.start, text.alias("text")
        )

    return array_join(sort_array(transform(spans_col, to_sortable_struct))["text"], ",")
