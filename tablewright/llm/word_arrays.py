"""The words of a batch of texts as NumPy arrays, for work inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tablewright.llm.batches import lengths_to_offsets


class EncodedWords(NamedTuple):
    """All words in text order, as ``codes`` into the batch's own ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.not_equal(pc.binary_length(flat), 0)
    words_before = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    counts = np.diff(
        words_before[lengths_to_offsets(pieces.value_lengths().to_numpy())]
    )
    encoded = flat.filter(is_word).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw))
