"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.int32()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "quality": _FLAG, "toxic": _FLAG},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that is unlikely to share a word trigram with any other text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


EDGE_CASE_DOCUMENTS = [
    make_document(10_001, None),
    make_document(10_002, ""),
    make_document(10_003, " \t\n\x0b\x0c\r "),
    make_document(10_004, "One"),
    make_document(10_005, "Two WORDS", None, None),
    make_document(
        10_006, "ÉCOLE école no break\x1c 😀 \x00 <|endoftext|> ΟΔΟΣ İ it's.."
    ),
    make_document(10_007, "a\n\na\n \n \nb\r\nb\na a a a a #*$%&|<>"),
    make_document(10_008, generate_text(1, 120_000)),
    make_document(10_009, "x" * 100_000 + " @ " + "7" * 100_000),
    make_document(10_010, generate_text(2, 80), None, "é"),
    make_document(10_011, generate_text(3, 80), "en", None),
    *[make_document(10_012, generate_text(4, 80))] * 3,
    make_document(10_013, generate_text(5, 80)),
    make_document(10_013, generate_text(6, 80)),
    make_document(None, generate_text(7, 80)),
    make_document(None, None, None, None),
    make_document(-5, generate_text(8, 80), "en", ""),
    make_document(2**62 + 1, generate_text(9, 80)),
]


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write each of the four tables as three Parquet files. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(
                tables.get(name, [])[part::3], pa.schema(columns)
            )
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def create_dataframe(
    spark: SparkSession, rows: list[dict], table: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])))


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_dataframe(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
