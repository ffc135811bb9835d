from tablewright import storage
from tablewright.llm import jobs, jobs_sql
from tablewright.llm.line_dedup import remove_boilerplate_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    with_colliding_columns,
)
from tests.support import assert_rows

ROWS = [
    (1, "first\nAccept cookies\n\nours", "a"),
    (2, "  Accept cookies\r\nsecond\n\nours\nAccept cookies", "b"),
    (3, "Accept cookies", None),
    (3, "Accept cookies", None),
    (3, "same id\n\nAccept cookies", "a"),
    (None, "ours\nours\naccept cookies", "a"),
]


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    result_df = remove_boilerplate_lines(documents(spark, ROWS), min_sites=3).drop(
        "source"
    )
    assert_rows(
        result_df,
        [
            (1, "first\n\nours", 1),
            (2, "second\n\nours", 2),
            (3, "", 1),
            (3, "", 1),
            (3, "same id\n", 1),
            (None, ROWS[-1][1], 0),
        ],
    )


def test_keep_first_preserves_line_in_first_document(spark):
    result_df = remove_boilerplate_lines(
        documents(spark, ROWS[:3]), min_sites=3, keep_first=True
    )
    assert_rows(result_df.select("doc_id", "n_lines_removed"), [(1, 0), (2, 2), (3, 1)])


def test_counts_near_threshold_are_exact_despite_sketch_error(spark, monkeypatch):
    monkeypatch.setattr(storage, "SMALL_TABLE_ROWS", 0)
    site_counts = [3, 100, *range(490, 511), 1500]
    rows = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), f"site{n}")
        for n in range(1500)
    ]
    result_df = remove_boilerplate_lines(
        documents(spark, rows), min_sites=500, sketch_bits=7
    )
    remaining_lines = {
        line for row in result_df.collect() for line in row.text.splitlines()
    }
    assert remaining_lines == {f"on {k}" for k in site_counts if k < 500}


def test_line_dedup_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.line_dedup(spark, sample_dir), sample_dir, jobs_sql.LINE_DEDUP
    )


def test_edge_case_documents_and_empty_tables_are_unchanged(odd_docs, no_docs):
    result_df = remove_boilerplate_lines(
        with_colliding_columns(odd_docs, "n_lines_removed")
    )
    assert_rows(result_df.select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS)
    assert_colliding_columns_preserved(result_df.collect())
    assert remove_boilerplate_lines(no_docs).collect() == []
