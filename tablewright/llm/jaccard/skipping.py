"""Join the sets in one tile using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

Index-level skipping groups postings by shingle and set size into blocks sorted by position. Once a
posting fails the position filter, the rest of its block is skipped. Answer-level skipping avoids
searching for a set that is close to one already probed: its overlaps are derived incrementally from
the earlier result, using the few shingles in which the two sets differ.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import lengths_to_offsets, ranges, run_lengths

DERIVE_WITHIN_PERCENT = 25
"""Maximum Jaccard distance at which a set's matches are derived from another set's results."""
TILE_RESULT = "doc_id long, linked_to long, n_links long"


class BlockIndex:
    """Inverted index over a tile's sets, with shingles renumbered by ascending frequency."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        by_frequency = np.argsort(counts, kind="stable")
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        self.sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._elements = np.sort(
            set_ids * len(counts) + np.argsort(by_frequency)[codes]
        ) % len(counts)
        self._marked = np.zeros(len(counts), bool)

        self._stride = int(sizes.max()) + 1
        positions = ranges(np.zeros_like(sizes), sizes)
        blocks = self._elements * self._stride + sizes[set_ids]
        order = np.lexsort((positions, blocks))
        self._holders = set_ids[order]
        self._lists = lengths_to_offsets(counts[by_frequency])
        self._block_starts, lengths = run_lengths(blocks[order])
        self._blocks = blocks[order[self._block_starts]]
        block_ids = np.repeat(np.arange(len(lengths)), lengths)
        self._entries = block_ids * self._stride + positions[order]

    def search(self, probe: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sets at least ``percent`` similar to ``probe`` (itself included) and overlaps."""
        candidates = self._candidates(probe, percent)
        sizes = self.sizes[candidates]
        hits = self._held_by(
            probe, self._elements[ranges(self._starts[candidates], sizes)]
        )
        overlaps = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        is_similar = overlaps >= min_overlap(self.sizes[probe] + sizes, percent)
        return candidates[is_similar], overlaps[is_similar]

    def overlap_changes(self, base: int, other: int) -> np.ndarray:
        """Return each set's overlap with ``other`` minus its overlap with ``base``."""
        return self._holdings(other, without=base) - self._holdings(base, without=other)

    def _candidates(self, probe: int, percent: int) -> np.ndarray:
        size = self.sizes[probe]
        min_size = -(-size * percent // 100)
        max_size = min(size * 100 // percent, self._stride - 1)
        prefix = self._set(probe)[: size - min_size + 1] * self._stride
        first_blocks = np.searchsorted(self._blocks, prefix + min_size)
        counts = (
            np.searchsorted(self._blocks, prefix + max_size, "right") - first_blocks
        )
        blocks = ranges(first_blocks, counts)
        position = np.repeat(np.arange(len(prefix)), counts)

        other_size = self._blocks[blocks] % self._stride
        required_overlap = min_overlap(size + other_size, percent)
        passes_filter = position <= size - required_overlap
        blocks = blocks[passes_filter]
        max_position = (other_size - required_overlap)[passes_filter]
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entries, blocks * self._stride + max_position, "right"
        )
        return np.flatnonzero(np.bincount(self._holders[ranges(starts, ends - starts)]))

    def _holdings(self, set_id: int, without: int) -> np.ndarray:
        """Return each set's overlap with the shingles in ``set_id`` but not in ``without``."""
        elements = self._set(set_id)
        elements = elements[~self._held_by(without, elements)]
        starts = self._lists[elements]
        postings = self._holders[ranges(starts, self._lists[elements + 1] - starts)]
        return np.bincount(postings, minlength=len(self.sizes))

    def _held_by(self, set_id: int, elements: np.ndarray) -> np.ndarray:
        self._marked[self._set(set_id)] = True
        is_member = self._marked[elements]
        self._marked[self._set(set_id)] = False
        return is_member

    def _set(self, set_id: int) -> np.ndarray:
        return self._elements[self._starts[set_id] : self._starts[set_id + 1]]


def min_overlap(total_size: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap for ``percent`` similarity, given the sum of two sets' sizes."""
    return -(-total_size * percent // (100 + percent))


def find_similar_sets(
    index: BlockIndex, is_query: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query set with all sets that are at least ``percent`` similar to it."""
    radius = min(DERIVE_WITHIN_PERCENT, percent // 2)
    is_pending = is_query.copy()
    for pivot in np.flatnonzero(is_query):
        if not is_pending[pivot]:
            continue
        # Jaccard distance is a metric, so the relaxed threshold covers every neighbor's matches.
        candidates, overlaps = index.search(pivot, percent - radius)
        sizes = index.sizes[candidates]
        is_close = overlaps >= min_overlap(index.sizes[pivot] + sizes, 100 - radius)
        neighbors = candidates[is_close & is_pending[candidates]]
        is_pending[neighbors] = False
        for neighbor in neighbors:
            delta = (
                0
                if neighbor == pivot
                else index.overlap_changes(pivot, neighbor)[candidates]
            )
            required_overlap = min_overlap(index.sizes[neighbor] + sizes, percent)
            yield neighbor, candidates[overlaps + delta >= required_overlap]


def join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked set's smallest connected id and its link count within this tile.

    Pairs are never materialized. A pair is counted elsewhere if both sets share an earlier group,
    a cluster, or the same block of a two-block tile.
    """
    tile = tile.sort_by("doc_id")
    shingles = tile["shingles"].combine_chunks()
    index = BlockIndex(shingles.flatten().to_numpy(), tile["size"].to_numpy())
    doc_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    is_left = blocks == blocks[0]
    is_cross_block = tile["left"][0] != tile["right"][0]
    exclusions = _earlier_group_members(tile)

    link_counts = np.zeros(len(doc_ids), np.int64)
    roots = np.arange(len(doc_ids))
    for probe, matches in find_similar_sets(index, is_left, percent):
        match_roots = roots[matches]
        if match_roots.min() != match_roots.max():
            roots[np.isin(roots, match_roots)] = match_roots.min()
        should_count = ~is_left if is_cross_block else np.arange(len(doc_ids)) != probe
        for excluded_rows in exclusions[probe]:
            should_count[excluded_rows] = False
        matches = matches[should_count[matches]]
        link_counts[probe] += copies[matches].sum()
        if is_cross_block:
            link_counts[matches] += copies[probe]
    result = pa.table(
        {"doc_id": doc_ids, "linked_to": doc_ids[roots], "n_links": link_counts}
    )
    return result.filter((link_counts > 0) | (doc_ids[roots] != doc_ids))


def _earlier_group_members(tile: pa.Table) -> list[list[np.ndarray]]:
    """For each set, return the tile's row indices for its cluster and each earlier group."""
    members = defaultdict(list)
    rows = zip(tile["earlier_groups"].to_pylist(), tile["family"].to_pylist())
    for row, (groups, cluster_id) in enumerate(rows):
        for label in (
            groups if cluster_id is None else [*groups, ("family", cluster_id)]
        ):
            members[label].append(row)
    members_by_row = [[] for _ in range(tile.num_rows)]
    for group_rows in map(np.array, members.values()):
        for row in group_rows:
            members_by_row[row].append(group_rows)
    return members_by_row
