"""Test that every operator handles empty tables and preserves unrelated columns."""

import inspect
import os

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from swapshelf.llm.decontamination import (
    cut_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from swapshelf.llm.infilling import fill_in_middle, plan_infilling, restore_texts
from swapshelf.llm.jobs import PIECE_MODEL_NAME, SITE_RULES, tokenize_and_verify
from swapshelf.llm.masked_model import score_documents, train_masked_model
from swapshelf.llm.mixing import mix_sources, plan_mix
from swapshelf.llm.personal_data import find_personal_data, redact_personal_data
from swapshelf.llm.quality import drop_low_quality, judge_quality
from swapshelf.llm.repeats import cut_repeats, find_repeats
from swapshelf.llm.sentence_pieces import decode_pieces, encode_pieces
from swapshelf.llm.simhash import drop_near_duplicates, near_duplicate_groups
from swapshelf.llm.toxicity import score_toxicity, train_toxicity_classifier
from swapshelf.llm.url_filter import drop_blocked, judge_urls
from tests.llm.corpus import (
    collect_row_counts,
    create_dataframe,
    numbered,
    generate_text,
)

# The operators' internal and output column names, plus some names that are problematic in SQL.
CONFLICTING_COLUMNS = """
    _given0 _given5 _words group key row place keeper size copies rate fences spans items n_words
    kept score host verdict component fingerprint mentions winners units known rare n_tokens col
    clean_text start Weight CONTAMINATED a.b select seeded cued found digest table pieces cuts ids
""".split()


@pytest.fixture(scope="module", autouse=True)
def executors_without_the_library():
    """Fail if a task pickles a swapshelf function or class by reference.

    Local workers can import the library, which would otherwise hide the executor dependency.
    """
    original_reducer = cloudpickle.Pickler.reducer_override

    def assert_pickled_by_value(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and (
            inspect.isfunction(value) or inspect.isclass(value)
        ):
            assert not value.__module__.startswith("swapshelf"), value
        return reduced

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.Pickler, "reducer_override", assert_pickled_by_value)
        yield


def _create_benchmark(rows):
    return create_dataframe(
        rows.sparkSession, [{"item_id": 1, "text": "found nowhere"}], "benchmark"
    )


def _train_and_score_toxicity(rows):
    labels = rows.selectExpr("doc_id", "doc_id % 2 AS toxic")
    return score_toxicity(rows, train_toxicity_classifier(rows, labels))


def _find_seeded_personal_data(rows):
    seeds = rows.sparkSession.createDataFrame(
        [("name", "Nobody Made-Up")], ["kind", "value"]
    )
    return find_personal_data(rows, seeds)


def _pieces(rows):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_NAME)
    return decode_pieces(encode_pieces(rows, model_file), model_file)


FILTERS = {
    "drop_low_quality": drop_low_quality,
    "drop_near_duplicates": drop_near_duplicates,
    "drop_contaminated": lambda rows: drop_contaminated(rows, _create_benchmark(rows)),
    "drop_blocked": lambda rows: drop_blocked(rows, site_rules=SITE_RULES),
    "mix_sources": lambda rows: mix_sources(rows, [1]),
    "cut_benchmark_spans": lambda rows: cut_benchmark_spans(
        rows, _create_benchmark(rows)
    ),
    "cut_repeats": cut_repeats,
    "restore_texts": lambda rows: restore_texts(fill_in_middle(rows)),
    "redact_personal_data": redact_personal_data,
}
REPORTS = {
    "judge_quality": judge_quality,
    "score_documents": lambda rows: score_documents(
        rows, train_masked_model(rows, averagings=1)
    ),
    "find_contamination": lambda rows: find_contamination(
        rows, _create_benchmark(rows)
    ),
    "judge_urls": judge_urls,
    "find_repeats": find_repeats,
    "tokenize_and_verify": tokenize_and_verify,
    "score_toxicity": _train_and_score_toxicity,
    "near_duplicate_groups": near_duplicate_groups,
    "find_personal_data": _find_seeded_personal_data,
    "plan_mix": lambda rows: plan_mix(rows, [1]),
    "plan_infilling": plan_infilling,
    "encode_pieces": _pieces,
}
# These operators do not pass extra input columns through.
SUMMARIES = ("tokenize_and_verify", "near_duplicate_groups")
# Conflicting columns that each report overwrites with its own output.
OVERWRITTEN_COLUMNS = {
    "judge_quality": {"n_words", "kept"},
    "score_documents": {"n_tokens"},
    "find_contamination": {"n_words", "items", "spans", "clean_text", "CONTAMINATED"},
    "judge_urls": {"host", "verdict"},
    "find_repeats": {"n_words", "spans", "clean_text"},
    "score_toxicity": {"score"},
    "find_personal_data": {"spans"},
    "plan_mix": {"size", "copies", "rate"},
    "plan_infilling": {"pieces"},
    "encode_pieces": {"ids"},
}


def check_case(spark, exports, name: str, n_docs: int) -> None:
    documents = numbered(
        spark, [generate_text(seed, 80) for seed in range(n_docs)]
    ).coalesce(1)
    extra_columns = (lit("mine").alias(column) for column in CONFLICTING_COLUMNS)
    df = documents.select("*", lit("http://example.org/").alias("url"), *extra_columns)
    result = (FILTERS | REPORTS)[name](df)
    if name in FILTERS:
        assert result.dtypes == df.dtypes and collect_row_counts(
            result
        ) == collect_row_counts(df)
    else:
        assert len({column.lower() for column in result.columns}) == len(result.columns)
        assert len(result_rows := result.collect()) == n_docs
        preserved = (
            set()
            if name in SUMMARIES
            else set(CONFLICTING_COLUMNS) - OVERWRITTEN_COLUMNS[name]
        )
        assert all(row[column] == "mine" for row in result_rows for column in preserved)


@pytest.mark.parametrize(
    "case", [(name, n_docs) for n_docs in (3, 0) for name in FILTERS | REPORTS], ids=str
)
def test_handles_conflicting_columns_and_empty_tables(run_case, case):
    run_case(case)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="lang"):
        judge_quality(numbered(spark, []).drop("lang"))
