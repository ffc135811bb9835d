import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tablewright.llm import jobs
from tablewright.llm.quality.classifier import fit_quality_model
from tablewright.llm.quality.network import fit_network, fit_temperature
from tablewright.llm.quality.word_vectors import (
    DIMENSIONS,
    WORD_ROWS,
    fit_word_vectors,
    pool,
)
from tablewright.llm.tables import read_table
from tablewright.llm.word_arrays import hash_strings
from tablewright.session import session_settings
from tablewright.storage import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_sample_rows,
    create_texts_table,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return {row.doc_id: row for row in jobs.quality_scores(spark, sample_dir).collect()}


def test_held_out_recall_meets_minimum_per_class(scores, sample_dir):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        held_out_rows = [
            scores[doc_id]
            for doc_id in labels
            if labels[doc_id] == label and scores[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, scores, sample_dir, tmp_path
):
    is_held_out = col("doc_id").isin(
        [doc_id for doc_id, row in scores.items() if row.held_out]
    )
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_rows = jobs.quality_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row for row in rerun_rows} == scores


def test_word_vectors_are_independent_of_shuffle_partition_count(spark):
    docs_df = create_texts_table(
        spark, [generate_text(n, 200) for n in range(24)]
    ).repartition(6)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        many_partition_vectors = fit_word_vectors(docs_df)
    assert np.array_equal(many_partition_vectors, fit_word_vectors(docs_df))


def test_words_in_the_same_context_get_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "buy pills now"] * 20
    vectors = fit_word_vectors(create_texts_table(spark, texts))
    cat, dog, pills = pool(pa.array(["cat", "dog", "pills"]), vectors)[:, :DIMENSIONS]
    assert cat @ dog > cat @ pills + 0.2

    doc_vector = pool(pa.array(["cat " * 30_000 + "dog " * 10_000]), vectors)[
        0, :DIMENSIONS
    ]
    assert doc_vector == pytest.approx(0.75 * cat + 0.25 * dog, abs=1e-3)


def test_words_in_the_same_hash_bucket_get_distinct_vectors(spark):
    words = pa.array([f"word{n}" for n in range(300_000)])
    buckets = (hash_strings(words) % WORD_ROWS).astype(int)
    colliding_words = words.filter(buckets == np.bincount(buckets).argmax())
    vectors = fit_word_vectors(
        create_texts_table(
            spark, [f"cat {colliding_words[0]}", f"dog {colliding_words[1]}"]
        )
    )
    assert (
        len(np.unique(pool(colliding_words, vectors)[:, :DIMENSIONS], axis=0))
        == len(colliding_words)
        > 10
    )

    cat_vector, dog_vector = vectors[hash_strings(pa.array(["cat", "dog"])) % WORD_ROWS]
    assert not np.allclose(cat_vector, dog_vector)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.RandomState(0).uniform(-1, 1, (1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:1000], labels[:1000], seed=1)
    assert np.mean((network.probabilities(points[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.RandomState(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.uniform(size=20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_scoring_handles_edge_case_documents_and_labels(spark, odd_docs):
    labels = [
        (0, None),
        (3, 1),
        (3, 1),
        (7, 0),
        (8, 1),
        (8, 7),
        (-(2**63), 1),
        (None, 0),
        (99, 0),
    ]
    docs_df = with_colliding_columns(odd_docs, "score")
    model = fit_quality_model(
        docs_df, create_local_table(spark, labels, "doc_id long, quality int")
    )
    rows = model.score(docs_df).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    scores_by_id = {row.doc_id: row.score for row in rows}
    assert (
        scores_by_id[0] == scores_by_id[1] == scores_by_id[2]
        and scores_by_id[7] < scores_by_id[8]
    )
    assert_colliding_columns_preserved(rows)


def test_scores_default_to_one_half_without_labels(spark, odd_docs, no_docs):
    model = fit_quality_model(
        no_docs, create_local_table(spark, [], "doc_id long, quality int")
    )
    assert {row.score for row in model.score(odd_docs).collect()} == {0.5}
    assert model.score(no_docs).collect() == []
