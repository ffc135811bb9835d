from collections import Counter

import pytest
import tokenizers

import corpus_pipeline
from tablewright.llm import jobs
from tablewright.llm.bpe.columns import resolve_tokenizer_path
from tablewright.llm.tables import SCHEMAS, read_table
from tablewright.storage import create_local_table, materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

FOOTER = "Follow us everywhere"
CLEAN_DOCUMENTS = {n: f"{generate_text(n, 150)}\n{FOOTER}" for n in range(100, 220)}
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_DOCUMENTS = {
    n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(300, 340)
}
DUPLICATE_DOCUMENTS = {
    400: CLEAN_DOCUMENTS[101],
    401: CLEAN_DOCUMENTS[102].replace(" ", " changed ", 1),
}


def write_corpus(spark, folder, rows, labels) -> str:
    document_rows = [
        (doc_id, text, "xx", source, len(text or "")) for doc_id, text, source in rows
    ]
    for name, table_rows in (("documents", document_rows), ("labels", labels)):
        create_local_table(spark, table_rows, SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        (n, text, f"site{n % 6}")
        for n, text in (
            CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS | DUPLICATE_DOCUMENTS
        ).items()
    ]
    labels = [
        (n, int(n in CLEAN_DOCUMENTS), 0)
        for n in CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS
        if n % 2
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    filtered, stripped, deduplicated, mixed, tokenized = results

    assert {
        row.doc_id for row in filtered
    } == CLEAN_DOCUMENTS.keys() | DUPLICATE_DOCUMENTS.keys()
    assert [row.doc_id for row in stripped if FOOTER in row.text] == [
        min(CLEAN_DOCUMENTS)
    ]
    assert len(stripped) == len(filtered) and all(
        row.n_chars == len(row.text) for row in stripped
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(CLEAN_DOCUMENTS)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {f"site{n}": count for n, count in enumerate([40, 16.7, 33.3] * 2)}, abs=0.6
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(jobs.TOKENIZER))
    )
    expected = [
        (row.doc_id, len(reference_tokenizer.encode(row.text).ids)) for row in mixed
    ]
    assert sorted((row.doc_id, row.n_tokens) for row in tokenized) == sorted(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, name
):
    folder = write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS, [])
    docs = with_colliding_columns(
        read_table(spark, folder, "documents"), "score", "size", "n_lines_removed"
    )
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect()
    assert_colliding_columns_preserved(rows)
    assert {(row.score, row.size, row.n_lines_removed) for row in rows} == {
        ("mine",) * 3
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert "token_ids" in result.columns and result.collect() == []
