from collections import Counter

import corpus_pipeline
from swapshelf.llm.jobs import read_table
from swapshelf.sources.scratch import materialize
from tests.llm.corpus import (
    collect_row_counts,
    make_document,
    generate_text,
    write_corpus,
)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(100, 30)
    long_text = generate_text(101, 3000)
    clean_docs = [
        make_document(n, generate_text(n, 100), source="ab"[n % 2]) for n in range(60)
    ]
    edge_case_docs = [
        make_document(60, long_text, source="b"),
        make_document(70, "too short"),
        make_document(71, generate_text(102, 100).upper()),
        make_document(80, clean_docs[0]["text"]),
        make_document(81, long_text + " again"),
        make_document(90, f"{generate_text(103, 100)} {benchmark_text}"),
    ]
    benchmark = [{"item_id": 1, "text": benchmark_text}]
    folder = write_corpus(
        tmp_path, documents=clean_docs + edge_case_docs, benchmark=benchmark
    )
    df = input_df = read_table(spark, folder, "documents")
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, folder))
        id_counts_by_stage.append(Counter(row.doc_id for row in df.collect()))
    filtered, deduplicated, decontaminated, mixed, encoded = id_counts_by_stage
    assert filtered == Counter([*range(61), 80, 81, 90])
    assert deduplicated == Counter([*range(61), 90])
    assert decontaminated == Counter(range(61))
    assert {mixed[n] for n in range(0, 60, 2)} == {2}
    assert {mixed[n] for n in range(1, 60, 2)} == {1, 2}
    assert encoded == mixed
    assert collect_row_counts(corpus_pipeline.run(spark, folder)) == collect_row_counts(
        df
    )


def test_pipeline_handles_edge_case_and_empty_corpora(spark, sample, tmp_path):
    ids = {row.doc_id for row in corpus_pipeline.run(spark, sample[0]).collect()}
    assert {10_008, 10_012, 10_013, None} <= ids and not ids & {10_001, 10_002, 10_003}
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
