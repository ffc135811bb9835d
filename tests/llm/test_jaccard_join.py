import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import jobs, jobs_sql
from tablewright.llm.jaccard import join, packets
from tablewright.llm.jaccard.components import connected_components
from tablewright.llm.jaccard.join import drop_near_duplicates, jaccard_join
from tablewright.llm.jaccard.shingles import SimilarityConfig
from tablewright.llm.jaccard.skipping import BlockIndex, find_similar_sets
from tablewright.storage import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    assert_matches_sql,
    generate_text,
    create_texts_table,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows


def reference_jaccard_join(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    width, shingles = similarity.shingle_words, {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if groups[a] is not groups[b]:
                groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(groups[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], ["X"], [f"new{rng.random()}"]])
    return " ".join(words)


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate near-duplicates, chained edits, shared passages, exact duplicates and short texts."""
    rng = random.Random(seed)
    base_text = generate_text(seed, 160)
    passage = generate_text(seed + 1, 60)
    texts = [
        apply_random_edits(base_text, rng.choice([0, 1, 1, 1, 2, 3, 5]), rng)
        for _ in range(160)
    ]
    texts.append(generate_text(seed + 2, 90))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        f"{passage} {generate_text(100 + n, rng.randrange(25))}" for n in range(80)
    ]
    texts += [generate_text(200 + n % 30, n % 15).upper() for n in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [1, 30, 50, 80, 85, 100])
def test_find_similar_sets_matches_brute_force(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(12)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randrange(5))) or {0}
        for _ in range(200)
    ]
    index = BlockIndex(
        np.array([e for elements in sets for e in elements]),
        np.array(list(map(len, sets))),
    )
    actual = {
        probe: matches.tolist()
        for probe, matches in find_similar_sets(index, np.ones(200, bool), percent)
    }
    assert actual == {
        probe: [
            n for n, b in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)
        ]
        for probe, a in enumerate(sets)
    }


def test_similar_sets_reuse_a_single_index_search(monkeypatch):
    sets = [[*range(100), 100 + n] for n in range(50)]
    index = BlockIndex(np.concatenate(sets), np.full(50, 101))
    search_calls = []
    original_search = index.search
    monkeypatch.setattr(
        index,
        "search",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    assert [
        len(matches) for _, matches in find_similar_sets(index, np.ones(50, bool), 85)
    ] == [50] * 50
    assert len(search_calls) == 1


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(SimilarityConfig(4, 85), 16), (SimilarityConfig(5, 80), 1024)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, similarity, block_sets
):
    monkeypatch.setattr(join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(join, "BROADCAST_IDS", block_sets)
    monkeypatch.setattr(packets, "FAN_OUT", block_sets // 5)
    texts = generate_overlapping_texts(block_sets)
    result_df = jaccard_join(
        create_texts_table(spark, texts).repartition(3), similarity
    )
    assert_rows(result_df, reference_jaccard_join(dict(enumerate(texts)), similarity))


def test_groups_are_the_same_without_counting_links(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_SETS", 16)
    texts = generate_overlapping_texts(7)
    result_df = jaccard_join(create_texts_table(spark, texts), count_links=False)
    assert_rows(
        result_df,
        [
            row[:3]
            for row in reference_jaccard_join(
                dict(enumerate(texts)), SimilarityConfig()
            )
        ],
    )


def test_near_duplicates_linked_only_to_original_skip_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "BLOCK_SETS", 16)
    original_places = join._places
    tile_input_counts = []

    def places_spy(members):
        tile_input_counts.append(original_places(members).count())
        return original_places(members)

    monkeypatch.setattr(join, "_places", places_spy)
    rng = random.Random(0)
    base_text = generate_text(0, 200)
    texts = [*(apply_random_edits(base_text, 4, rng) for _ in range(300)), base_text]
    assert_rows(drop_near_duplicates(create_texts_table(spark, texts)), [(0, texts[0])])
    assert tile_input_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    lengths = [("a", 20), ("a", 17), ("b", 21), ("b", 17)]
    texts = [
        " ".join(f"{letter}{n}" for n in range(count)) for letter, count in lengths
    ]
    result_df = jaccard_join(create_texts_table(spark, texts), SimilarityConfig(1, 85))
    assert_rows(result_df, [(0, 20, 0, 1), (1, 17, 0, 1), (2, 21, 2, 0), (3, 17, 3, 0)])


def test_near_duplicate_groups_job_matches_sql(spark, sample_dir):
    result_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_edge_case_documents_produce_one_row_per_key(odd_docs):
    texts = {
        doc_id: text for doc_id, text, _ in EDGE_CASE_DOCUMENTS if doc_id is not None
    }
    assert_rows(
        jaccard_join(with_colliding_columns(odd_docs, "size")),
        reference_jaccard_join(texts, SimilarityConfig()),
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    rows = drop_near_duplicates(with_colliding_columns(odd_docs)).collect()
    expected = {doc_id for doc_id, *_ in EDGE_CASE_DOCUMENTS} - {2**63 - 1}
    assert sorted((row.doc_id for row in rows), key=str) == sorted(expected, key=str)
    assert_colliding_columns_preserved(rows)


def test_empty_table_has_no_groups(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_connected_components_handles_long_paths(spark):
    path = random.Random(0).sample(range(1, 60), 59)
    edges = [*zip(path, path[1:]), *((100, leaf) for leaf in range(90, 130))]
    result_df = connected_components(create_local_table(spark, edges, "a long, b long"))
    assert_rows(
        result_df, [*((n, 1) for n in range(2, 60)), *((n, 90) for n in range(91, 130))]
    )
