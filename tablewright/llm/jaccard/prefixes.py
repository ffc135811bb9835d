"""Prefix filtering: find each document's rarest shingles from corpus-wide frequencies.

Under any global ordering, linked sets share at least one prefix shingle. With the rarest shingles
first, most prefixes contain only shingles unique to their document, which is pruned immediately.

Shingles are counted by truncated hashes. Collisions only overestimate frequencies and do not affect
the result. The most frequent shingles are identified up front and bypass the counting buckets to
avoid data skew.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from xxhash import xxh3_128_digest

from tablewright.llm.batches import (
    map_arrow_slices,
    lengths_to_offsets,
    ranges,
    run_lengths,
)
from tablewright.llm.grouping import shuffle_partitions
from tablewright.llm.jaccard.packets import PACKETS, PacketRouter, unpack_packets
from tablewright.llm.jaccard.shingles import ShingleSets, SimilarityConfig, shingle_sets
from tablewright.storage import materialize

BATCH_POSTINGS = 1_000_000
"""Approximate number of postings a task processes per batch, both when shingling and counting."""
MAX_COMMON_SHINGLES = 1_000_000
"""Maximum number of common shingles to broadcast, at 16 bytes each."""
COMMON_MIN_BATCH_COUNT = 4

# Rank layout: the shingle's frequency in the top byte, then its bucket and truncated hash.
_FREQUENCY_SHIFT, _BUCKET_SHIFT = 56, 32
_COMMON = 127
_MAX_BUCKETS = 1 << (_FREQUENCY_SHIFT - _BUCKET_SHIFT)


def compute_set_stats(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Return each set's ``size`` and ``digest``, and the top shingles by ascending frequency."""
    schema = "doc_id long, size long, digest binary, shingle long, count long"
    stats = materialize(
        map_arrow_slices(docs, partial(_compute_batch_stats, width=width), schema)
    )
    is_document = col("doc_id").isNotNull()
    counts = (
        stats.filter(~is_document).groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    most_common = (
        counts.orderBy(desc("count"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    )
    return (
        stats.filter(is_document).drop("shingle", "count"),
        most_common["shingle"].to_numpy()[::-1],
    )


def find_shared_prefixes(
    docs: DataFrame,
    target_sets: DataFrame,
    common_shingles: np.ndarray,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the ``rank`` and ``position`` of every prefix shingle shared with another document.

    ``target_sets`` holds the ``doc_id``, ``size`` and ``copies`` of the sets to include.
    """
    n_postings = target_sets.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    partitions = shuffle_partitions(docs.sparkSession)
    buckets = min(max(math.ceil(n_postings / BATCH_POSTINGS), partitions), _MAX_BUCKETS)
    order = np.argsort(common_shingles)
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        (common_shingles[order], order)
    )

    def assign_bucket(doc_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Partition uncounted shingles by hash, and the rest by document into separate buckets."""
        is_uncounted = values >> _FREQUENCY_SHIFT == 0
        return np.where(
            is_uncounted,
            values >> _BUCKET_SHIFT,
            buckets + _doc_bucket(doc_ids, buckets),
        )

    shingle_router = PacketRouter(2 * buckets, assign_bucket)
    doc_router = PacketRouter(buckets, lambda doc_ids, _: _doc_bucket(doc_ids, buckets))

    def rank_bucket(key: tuple, packets: pa.Table) -> pa.Table:
        pairs = unpack_packets(packets)
        return pa.table(
            doc_router.pack(
                *(_rank_shingles(*pairs) if key[0].as_py() < buckets else pairs)
            )
        )

    def extract_prefixes(packets: pa.Table, sets: pa.Table) -> pa.Table:
        return _prefix_entries(*unpack_packets(packets), sets, similarity)

    def pack_postings(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(
            shingle_router.pack,
            _iter_postings(slices, common_broadcast, buckets, similarity),
        )

    ranked = shingle_router.deliver(
        map_arrow_slices(docs, pack_postings, PACKETS)
    ).applyInArrow(rank_bucket, PACKETS)
    sets = target_sets.select(
        _doc_bucket(col("doc_id"), buckets).alias("bucket"), "doc_id", "size"
    )
    cogrouped = doc_router.deliver(ranked).cogroup(sets.groupBy("bucket"))
    return cogrouped.applyInArrow(
        extract_prefixes, "doc_id long, size long, position long, rank long"
    )


def _doc_bucket[Ids: (Column, np.ndarray)](doc_ids: Ids, buckets: int) -> Ids:
    """Hash ids to buckets with one Lehmer generator step, identically in Spark and NumPy."""
    prime = 2**31 - 1
    return (doc_ids % prime + prime) * 16807 % prime % buckets


def _iter_shingle_batches(
    slices: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ShingleSets]]:
    def flush() -> tuple[np.ndarray, ShingleSets]:
        doc_ids, shingles, sizes = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return doc_ids, ShingleSets(shingles, sizes)

    buffer = []
    for batch in slices:
        buffer.append((batch["doc_id"].to_numpy(), *shingle_sets(batch["text"], width)))
        if (
            sum(len(ids) + len(shingles) for ids, shingles, _ in buffer)
            >= BATCH_POSTINGS
        ):
            yield flush()
    if buffer:
        yield flush()


def _compute_batch_stats(
    slices: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, (shingles, sizes) in _iter_shingle_batches(slices, width):
        digests = [
            xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        ]
        values, counts = np.unique(shingles, return_counts=True)
        is_frequent = counts >= COMMON_MIN_BATCH_COUNT
        parts = [
            pa.table({"doc_id": doc_ids, "size": sizes, "digest": digests}),
            pa.table({"shingle": values[is_frequent], "count": counts[is_frequent]}),
        ]
        yield from pa.concat_tables(parts, promote_options="default").to_batches()


def _iter_postings(
    slices: Iterator[pa.RecordBatch],
    common_broadcast: Broadcast,
    buckets: int,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document ids paired with truncated hashes of rare shingles or ranks of common ones."""
    common_shingles, common_ordinals = common_broadcast.value
    lookup = pa.array(common_shingles)
    for doc_ids, (shingles, sizes) in _iter_shingle_batches(
        slices, similarity.shingle_words
    ):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        is_common = pc.is_in(shingles, lookup).to_numpy(zero_copy_only=False)

        rare_shingles = shingles[~is_common]
        bucket = (rare_shingles >> _BUCKET_SHIFT) % buckets
        truncated_hashes = (
            bucket << _BUCKET_SHIFT | rare_shingles & (1 << _BUCKET_SHIFT) - 1
        )
        yield doc_ids[rows[~is_common]], truncated_hashes

        # Common shingles sort last. For those outside the prefix, emit only their negated count.
        rows = rows[is_common]
        ordinals = common_ordinals[
            np.searchsorted(common_shingles, shingles[is_common])
        ]
        n_common = np.bincount(rows, minlength=len(sizes))
        in_prefix = (
            ranges(sizes - n_common, n_common) < similarity.prefix_length(sizes)[rows]
        )
        ranks = (
            _COMMON << _FREQUENCY_SHIFT
            | ordinals[np.lexsort((ordinals, rows))][in_prefix]
        )
        truncated_rows, n_omitted = np.unique(rows[~in_prefix], return_counts=True)
        posting_doc_ids = doc_ids[np.concatenate([rows[in_prefix], truncated_rows])]
        yield posting_doc_ids, np.concatenate([ranks, -n_omitted])


def _rank_shingles(
    doc_ids: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the shingles in one bucket and rank those that occur at least twice."""
    order = np.argsort(shingles)
    _, counts = run_lengths(shingles[order])
    frequency = np.empty_like(shingles)
    frequency[order] = np.repeat(np.minimum(counts, _COMMON - 1), counts)
    is_shared = frequency > 1
    return (
        doc_ids[is_shared],
        frequency[is_shared] << _FREQUENCY_SHIFT | shingles[is_shared],
    )


def _prefix_entries(
    doc_ids: np.ndarray, ranks: np.ndarray, sets: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    sets = sets.sort_by("doc_id")
    target_ids = sets["doc_id"].to_numpy()
    indices = np.flatnonzero(np.isin(doc_ids, target_ids))
    indices = indices[np.lexsort((ranks[indices], doc_ids[indices]))]
    rows = np.searchsorted(target_ids, doc_ids[indices])
    ranks = ranks[indices]
    n_omitted = np.zeros(len(target_ids), np.int64)
    n_omitted[rows[ranks < 0]] = -ranks[ranks < 0]
    rows, ranks = rows[ranks >= 0], ranks[ranks >= 0]

    # Shingles not counted as shared or omitted are unique to the document and sort first.
    n_shared = np.bincount(rows, minlength=len(target_ids))
    sizes = sets["size"].to_numpy()
    positions = ranges(sizes - n_omitted - n_shared, n_shared)
    doc_ids, sizes = target_ids[rows], sizes[rows]
    entries = pa.table(
        {"doc_id": doc_ids, "size": sizes, "position": positions, "rank": ranks}
    )
    return entries.filter(positions < similarity.prefix_length(sizes))
