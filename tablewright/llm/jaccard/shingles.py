"""Hashed word shingle sets and the Jaccard similarity threshold for linking them."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import lengths_to_offsets
from tablewright.llm.word_arrays import hash_strings, split_words

# Fibonacci hashing constant: the odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent lies in 1..100"
            )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees overlap with every match, in any ordering."""
        return size * (100 - self.percent) // 100 + 1


class ShingleSets(NamedTuple):
    """Shingle sets concatenated into a flat array, each sorted in ascending order."""

    shingles: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct shingles after ASCII lowercasing; a short text yields one."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    windows = _window_hashes(hashes, width)
    sets = []
    for start, count in zip(
        lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count < width:
            sets.append(_window_hashes(hashes[start : start + count], max(count, 1)))
        else:
            sets.append(_distinct(windows[start : start + count - width + 1]))
    return ShingleSets(
        np.concatenate(sets), np.array([len(shingles) for shingles in sets], np.int64)
    )


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    state = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        state ^= hashes[offset : offset + len(state)]
        state *= _MULTIPLIER
        state ^= state >> np.uint64(32)
    return state.view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
