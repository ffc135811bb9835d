"""Learn word vectors with random indexing and pool them into one vector per document.

Each word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours'
index vectors across the corpus, so words that appear in similar contexts get similar vectors.
The sums are integers, so they are deterministic regardless of partitioning.

Context vectors are accumulated in a fixed-size table regardless of vocabulary size, so rare words
share rows. A word's index vector is derived from its remaining hash bits, which distinguishes words
that collide on a row. Each word also has a shape feature (case, length and trailing punctuation),
whose vectors are built the same way.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tablewright.functions.columns import named
from tablewright.llm.batches import map_arrow_slices, lengths_to_offsets
from tablewright.llm.grouping import shuffle_partitions
from tablewright.llm.word_arrays import hash_strings, split_words

DIMENSIONS = 32
NONZEROS = 4
WORD_ROWS = 1 << 16
SHAPE_ROWS = 1 << 12
TOTAL_ROWS = WORD_ROWS + SHAPE_ROWS
POOLED_WIDTH = 2 * DIMENSIONS + 5

_SHARD_ROWS = 256
_SHARD_COUNT = TOTAL_ROWS // _SHARD_ROWS
_SHARD_SCHEMA = "slab int, sums binary"
_WORD_BATCH_SIZE = 8192
_SEGMENT_WIDTH = DIMENSIONS // NONZEROS


class _IndexEntries(NamedTuple):
    """Context table row indices and sparse index vectors with one nonzero per segment."""

    rows: np.ndarray
    places: np.ndarray
    signs: np.ndarray


def fit_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Compute an L2-normalized context vector for each populated table row from the full corpus.

    Each task builds a table of partial sums. These are aggregated by shard across the cluster, and
    only the final ``TOTAL_ROWS`` by ``DIMENSIONS`` table is collected to the driver.
    """
    partial_sums = map_arrow_slices(
        docs.select(named(text).alias("text")), _sum_contexts, _SHARD_SCHEMA
    )
    contexts = np.zeros((_SHARD_COUNT, _SHARD_ROWS * DIMENSIONS))
    for shard_id, sums in _deserialize_shards(
        _aggregate_shards(partial_sums).toArrow()
    ):
        contexts[shard_id] = sums
    return _l2_normalize(contexts.reshape(TOTAL_ROWS, DIMENSIONS)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: mean word and shape vectors, plus uniformity features.

    Uniformity is measured by the norm of each mean vector and the mean cosine similarity of
    adjacent words, which detect repetition regardless of content. The last feature is the scaled
    log word count. Texts with no words produce all zeros.
    """
    words = split_words(texts)
    embeddings = np.hstack(
        [
            _compute_entry_vectors(entries, vectors)
            for entries in _entries(words.vocabulary)
        ]
    )
    sums, products = np.zeros((2, len(texts), 2 * DIMENSIONS))
    offsets = lengths_to_offsets(words.counts).tolist()
    for row, (doc_start, doc_end) in enumerate(pairwise(offsets)):
        for start in range(doc_start, doc_end, _WORD_BATCH_SIZE):
            batch = embeddings[
                words.codes[start : min(start + _WORD_BATCH_SIZE + 1, doc_end)]
            ]
            sums[row] += batch[:_WORD_BATCH_SIZE].sum(axis=0)
            products[row] += np.einsum("ij,ij->j", batch[:-1], batch[1:])

    counts = words.counts[:, None]
    means = sums / np.maximum(counts, 1)
    norms = np.linalg.norm(means.reshape(-1, 2, DIMENSIONS), axis=2)
    similarities = products.reshape(-1, 2, DIMENSIONS).sum(axis=2) / np.maximum(
        counts - 1, 1
    )
    return np.hstack([means, norms, similarities, np.log1p(counts) / 10]).astype(
        np.float32
    )


def _compute_entry_vectors(entries: _IndexEntries, contexts: np.ndarray) -> np.ndarray:
    # Add each word's own index vector to distinguish words that share a context or table row.
    vectors = contexts[entries.rows]
    vectors[np.arange(len(vectors)), entries.places] += entries.signs / np.sqrt(
        NONZEROS
    )
    return _l2_normalize(vectors)


def _entries(vocabulary: pa.Array) -> tuple[_IndexEntries, _IndexEntries]:
    """Return the word index entries and the shape index entries for the vocabulary."""
    high_bits, rows = (
        part.astype(np.int64) for part in np.divmod(hash_strings(vocabulary), WORD_ROWS)
    )
    segments = np.arange(NONZEROS)[:, None]
    sign_bits, offsets = np.divmod(
        high_bits // (2 * _SEGMENT_WIDTH) ** segments % (2 * _SEGMENT_WIDTH),
        _SEGMENT_WIDTH,
    )
    shape_rows = _shape_rows(vocabulary)
    return (
        _IndexEntries(rows, offsets + _SEGMENT_WIDTH * segments, 1 - 2 * sign_bits),
        _IndexEntries(
            shape_rows, *(values[:, shape_rows] for values in _random_index_vectors())
        ),
    )


@cache
def _random_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return nonzero positions and signs by row. Used for shapes, which never share a row."""
    rng = np.random.RandomState(0)
    segment_starts = _SEGMENT_WIDTH * np.arange(NONZEROS)[:, None]
    positions = (
        rng.randint(_SEGMENT_WIDTH, size=(NONZEROS, TOTAL_ROWS)) + segment_starts
    )
    return positions, rng.choice([-1, 1], size=positions.shape)


def _shape_rows(vocabulary: pa.Array) -> np.ndarray:
    def to_int_array(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False).astype(np.int64)

    case_code = to_int_array(pc.utf8_is_lower(vocabulary)) + 2 * to_int_array(
        pc.utf8_is_upper(vocabulary)
    )
    length_bucket = np.minimum(pc.utf8_length(vocabulary).to_numpy() // 3, 7)
    last_char = pc.utf8_slice_codeunits(vocabulary, -1)
    suffix_index = pc.index_in(
        last_char, pa.array(list(string.punctuation + string.digits), last_char.type)
    )
    shape_id = (
        (suffix_index.fill_null(-1).to_numpy() + 1) * 8 + length_bucket
    ) * 3 + case_code
    return WORD_ROWS + shape_id


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(TOTAL_ROWS * DIMENSIONS, np.int64)
    for batch in batches:
        words = split_words(batch["text"])
        doc_indices = np.repeat(np.arange(len(batch)), words.counts)
        is_same_doc = doc_indices[:-1] == doc_indices[1:]
        left = words.codes[:-1][is_same_doc]
        right = words.codes[1:][is_same_doc]
        for entries in _entries(words.vocabulary):
            for word, neighbour in ((left, right), (right, left)):
                row_offsets = entries.rows[word] * DIMENSIONS
                for positions, signs in zip(entries.places, entries.signs):
                    np.add.at(
                        sums, row_offsets + positions[neighbour], signs[neighbour]
                    )
    shards = enumerate(sums.reshape(-1, _SHARD_ROWS * DIMENSIONS))
    yield _serialize_shards(
        {shard_id: values for shard_id, values in shards if values.any()}
    )


def _aggregate_shards(shards: DataFrame) -> DataFrame:
    """Merge partial sums into one row per shard.

    With at least two shuffle partitions per shard, pre-aggregate on a salted key.
    """
    salt_buckets = shuffle_partitions(shards.sparkSession) // _SHARD_COUNT
    if salt_buckets > 1:
        # A retried task keeps its partition ID, so its sums go to the same shuffle partitions.
        salted = shards.withColumn("lane", spark_partition_id() % salt_buckets)
        shards = map_arrow_slices(
            salted.repartition("slab", "lane"), _sum_shards, _SHARD_SCHEMA
        )
    return map_arrow_slices(shards.repartition("slab"), _sum_shards, _SHARD_SCHEMA)


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for shard_id, sums in _deserialize_shards(batch):
            totals[shard_id] += sums
    yield _serialize_shards(totals)


def _serialize_shards(shards: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [zstandard.compress(sums.tobytes(), 1) for sums in shards.values()]
    columns = [pa.array(list(shards), pa.int32()), pa.array(compressed, pa.binary())]
    return pa.record_batch(columns, ["slab", "sums"])


def _deserialize_shards(
    shards: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for shard_id, compressed in zip(
        shards["slab"].to_pylist(), shards["sums"].to_pylist()
    ):
        yield shard_id, np.frombuffer(zstandard.decompress(compressed), np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
