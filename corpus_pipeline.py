"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from swapshelf.llm.decontamination import drop_contaminated
from swapshelf.llm.jobs import MIX_CONFIG, read_table, tokenize_and_verify
from swapshelf.llm.mixing import mix_sources
from swapshelf.llm.quality import drop_low_quality
from swapshelf.llm.simhash import drop_near_duplicates
from swapshelf.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null or empty text counts as too short. A null language or source forms its own group.
    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and ties are broken by text hash. Identical rows are reduced to one, and
    all null and blank texts are treated as a single cluster.
    """
    return drop_near_duplicates(docs, shingle=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept, and nothing is dropped if the benchmark is empty. Duplicate rows
    are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Copies keep the original document's id.

    A null source is treated as a separate source, and null text has size 0. Duplicate rows are
    counted individually and get the same number of copies.
    """
    return mix_sources(docs, **MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, read them back, and return each document's location and checksum.

    `spark.swapshelf.tokenFolder` sets the new output directory. Duplicate rows are all written,
    null ids sort last, and null or empty text is encoded as just the end-of-document token.
    """
    return tokenize_and_verify(
        docs, spark.conf.get("spark.swapshelf.tokenFolder", None)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
