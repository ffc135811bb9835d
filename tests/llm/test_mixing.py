import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright import storage
from tablewright.llm import jobs
from tablewright.llm.mixing import (
    Mixer,
    repeat_rows,
    allocate_targets,
    with_cyclic_weights,
)
from tablewright.storage import create_local_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows

RATIOS = {
    "shrinks": 0.05,
    "halves": 0.5,
    "grows": 1.4,
    "nearly": 1.995,
    "over": 3.0,
    None: 0.8,
}


def create_documents_and_targets(spark):
    rng = random.Random(0)
    sources = rng.choices([*RATIOS, "unwanted"], [10, 1, 1, 1, 1, 1, 1], k=3000)
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.2))) for n, source in enumerate(sources)
    ]
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size
    targets = [
        (source, ratio * source_sizes[source]) for source, ratio in RATIOS.items()
    ]
    return (
        create_local_table(
            spark, [*rows, (-1, "grows", None)], "doc_id long, source string, size long"
        ),
        create_local_table(spark, targets, "source string, target double"),
    )


def group_by_source(rows) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def assert_near_targets(rows) -> None:
    assert all(row.copies == 0 for row in rows if not row.size)
    for source_rows in group_by_source(row for row in rows if row.size).values():
        target_size = min(source_rows[0].target, 2 * source_rows[0].source_size)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target_size, rel=1e-6, abs=0.6
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - target_size)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert all(
            abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in source_rows
        )


def test_excess_from_capped_sources_is_redistributed(spark):
    sizes = [("a", 10), ("B", 100), ("é", 40), (None, 50), ("z", 0)]
    sources_df = create_local_table(spark, sizes, "source string, source_size long")
    result_df = allocate_targets(
        with_cyclic_weights(sources_df, [3, 1, 2]), 1.5, 2
    ).drop("source_size")
    capped_rows = [("a", 1.0, 20.0), ("z", 2.0, 0.0), ("é", 3.0, 80.0)]
    assert_rows(result_df, [*capped_rows, ("B", 3.0, 150.0), (None, 1.0, 50.0)])


def test_sampling_rates_are_exponential_in_size_and_copies_meet_targets(spark):
    docs_df, targets_df = create_documents_and_targets(spark)
    mixed_df = Mixer().apply(
        with_colliding_columns(docs_df, "rate"), Mixer().fit(docs_df, targets_df)
    )
    rows = mixed_df.collect()
    assert_near_targets(rows)
    assert_colliding_columns_preserved(rows)
    for source in ("halves", "grows", "nearly"):
        uncapped_rows = [
            row for row in group_by_source(rows)[source] if 0 < row.rate < 2
        ]
        tilts = [np.log(row.rate) / row.size for row in uncapped_rows]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))

    rerun_df = Mixer().apply(docs_df, Mixer().fit(docs_df.repartition(5), targets_df))
    copy_counts = Counter(row.doc_id for row in repeat_rows(rerun_df).collect())
    assert copy_counts == Counter({row.doc_id: row.copies for row in rows})


def test_keep_lengths_samples_uniformly_when_sources_exceed_small_table_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(storage, "SMALL_TABLE_ROWS", 2)
    (docs_df, targets_df), mixer = create_documents_and_targets(spark), Mixer(
        keep_lengths=True
    )
    rows = mixer.apply(docs_df, mixer.fit(docs_df, targets_df)).collect()
    assert_near_targets(rows)
    assert {
        round(row.rate, 3) for row in group_by_source(rows)["grows"] if row.size
    } == {1.4}


def test_source_mix_job_targets_150_percent_of_corpus_size(spark, sample_dir):
    rows = jobs.source_mix(spark, sample_dir).collect()
    docs = read_sample_rows(sample_dir, "documents")
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in docs}
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_near_targets(rows)


def test_mixing_handles_edge_case_documents_and_empty_tables(odd_docs, no_docs):
    rows = jobs.mixed_documents(
        with_colliding_columns(odd_docs, "size", "copies")
    ).collect()
    assert all(
        split_words(row.text) and row.size == row.copies == "mine" for row in rows
    )
    assert Counter(row.source for row in rows)[None] == 4
    assert_colliding_columns_preserved(rows)
    assert jobs.mixed_documents(no_docs).collect() == []
