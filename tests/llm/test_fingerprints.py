import pytest
from pyspark.sql.functions import col

from tablewright.llm import fingerprints
from tablewright.llm.fingerprints import (
    fingerprint,
    merge_fingerprints,
    with_fingerprints,
)
from tablewright.storage import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").lower())
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def estimates(spark, pairs, k):
    pairs_df = create_local_table(spark, pairs, "a string, b string")
    sketches = pairs_df.select(
        *(fingerprint(col(name), k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    return sketches.select(
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        fingerprints.estimate_distinct_shingles(fingerprints.merge(a, b, k), k),
    ).collect()


@pytest.mark.parametrize(("unit", "error"), [(10, 1e-9), (600, 0.12)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(
    spark, unit, error
):
    pairs = [
        (
            f"{generate_text(n, n * unit)} {generate_text(20, unit)}",
            f"{generate_text(n, n * unit)} {generate_text(30, 2 * unit)}",
        )
        for n in range(8)
    ]
    for (text_a, text_b), actual in zip(
        pairs, estimates(spark, pairs, 256), strict=True
    ):
        a, b = shingles(text_a), shingles(text_b)
        assert actual[:2] == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=error
        )
        assert actual[2] == pytest.approx(len(a | b), rel=2 * error)


def test_empty_and_short_texts(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", ""),
        ("Two\twords", "two words"),
        ("a b", "b a"),
    ]
    assert estimates(spark, pairs, 8) == [
        (1, 1, 0),
        (0, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 2),
    ]


def test_merged_chunk_fingerprints_match_full_text_fingerprint(spark):
    words = generate_text(1, 5000).split()
    chunks = [(n, " ".join(words[n : n + 104]), None) for n in range(0, 5000, 100)]
    df = with_fingerprints(
        documents(spark, [*chunks, (0, " ".join(words), "all"), (0, "", "")])
    )
    merged = dict(merge_fingerprints(df, "source").collect())
    assert (
        merged[None] == merged["all"] == df.filter("source = 'all'").first().fingerprint
    )
    assert merged[""] == []


def test_edge_case_fingerprints_round_trip_through_hex(odd_docs, no_docs):
    hex_fingerprint = fingerprints.to_hex(col("fingerprint"))
    df = with_fingerprints(with_colliding_columns(odd_docs, "fingerprint"))
    rows = df.withColumn("read_back", fingerprints.from_hex(hex_fingerprint)).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert row.read_back == row.fingerprint
        assert row.n_shingles == pytest.approx(len(shingles(row.text)), rel=0.3)
    assert_colliding_columns_preserved(rows)
    assert with_fingerprints(no_docs).collect() == []
