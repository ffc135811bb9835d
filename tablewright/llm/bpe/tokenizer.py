"""Batch BPE tokenizer that loads the JSON format of the ``tokenizers`` library.

That library is only used for the normalisation and pre-tokenization configured in the file, because
both depend on the exact Unicode tables it was built with. It never loads the vocabulary.
"""

import json
import re
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tablewright.llm.batches import list_array, lengths_to_offsets, ranges
from tablewright.llm.bpe.prefix_encoder import PrefixEncoder
from tablewright.llm.expressions import WHITE_SPACE
from tablewright.llm.word_arrays import EncodedWords, split_words

ID_TYPE = np.dtype("<u4")

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_TRAILING_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_CHUNK = re.compile(
    f"([{_LATIN_LETTERS}]++)([{re.escape(_TRAILING_PUNCTUATION)}]*+)"
)
# Byte-level vocabularies map these bytes to themselves, and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Tokenizer:
    """Encodes without adding special tokens, truncating or padding, and decodes all tokens."""

    def __init__(self, definition: str) -> None:
        config = parse_definition(definition)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        splitter_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        splitter = tokenizers.Tokenizer.from_str(json.dumps(splitter_config))
        self._normalizer = splitter.normalizer
        self._pre_tokenizer = splitter.pre_tokenizer

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._is_byte_level = config["decoder"] is not None
        self._spellings = self._spell(model["vocab"] | self._added)

        self._letters = {
            ord(letter): "".join(self._words(letter)) for letter in _LATIN_LETTERS
        }
        self._splits_by_word = self._probe_splitting()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text token counts. Each distinct word is encoded once."""
        chunks = (
            split_words(texts) if self._splits_by_word else _to_single_chunks(texts)
        )
        pieces_by_chunk = list(
            map(self._pieces, chunks.vocabulary.to_numpy(zero_copy_only=False))
        )
        pieces = list(chain.from_iterable(pieces_by_chunk))
        added_ids = list(self._added.values())
        piece_to_index = dict(zip(dict.fromkeys(added_ids + pieces), count()))
        ids, lengths = self._encoder.encode(list(piece_to_index)[len(added_ids) :])

        runs = np.append(added_ids, ids).astype(ID_TYPE), np.append(
            np.ones(len(added_ids), int), lengths
        )
        codes = np.fromiter(
            map(piece_to_index.__getitem__, pieces), np.int64, len(pieces)
        )
        runs = _concat_id_runs(*runs, codes, list(map(len, pieces_by_chunk)))
        return _concat_id_runs(*runs, chunks.codes, chunks.counts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode a batch of token id sequences to text, skipping out-of-vocabulary ids."""
        out_of_range = (ids < 0) | (ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(ids, mask=out_of_range))
        if tokens.null_count:
            valid_offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            counts = np.diff(valid_offsets[lengths_to_offsets(counts)])
        if not self._is_byte_level:
            return pc.binary_join(list_array(tokens, counts), b" ").cast(pa.string())
        texts = pc.binary_join(list_array(tokens, counts), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _pieces(self, chunk: str) -> list[str | int]:
        """Split a chunk of text into words and the ids of any added tokens between them."""
        if self._splits_by_word and (plain_match := _PLAIN_CHUNK.fullmatch(chunk)):
            word = plain_match[1].translate(self._letters)
            return [word, plain_match[2]] if plain_match[2] else [word]
        pieces = []
        for index, part in enumerate(self._added_pattern.split(chunk)):
            pieces += [self._added[part]] if index % 2 else self._words(part)
        return pieces

    def _probe_splitting(self) -> bool:
        """Check whether the splitter drops whitespace and keeps letter and punctuation runs intact.

        If so, texts can be split on whitespace first, and most chunks can bypass the splitter.
        """
        runs = [_LATIN_LETTERS.translate(self._letters), _TRAILING_PUNCTUATION]
        sample = WHITE_SPACE.join(
            ["", *"ab..11", _LATIN_LETTERS + _TRAILING_PUNCTUATION]
        )
        missed_by_fast_path = (
            _PLAIN_CHUNK.fullmatch(f"a{t}") or t.split() != [t] for t in self._added
        )
        return self._words(sample) == [*"ab..11", *runs] and not any(
            missed_by_fast_path
        )

    def _spell(self, vocabulary: dict[str, int]) -> pa.Array:
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable)
        }
        token_bytes: list[bytes | None] = [None] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_byte_encoded = self._is_byte_level and char_to_byte.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )
        return pa.array(token_bytes, pa.binary())


def parse_definition(definition: str) -> dict:
    """Parse a tokenizer definition, rejecting unsupported options instead of ignoring them."""
    config = json.loads(definition)
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        o
        for token in config["added_tokens"]
        for o in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if token.get(o)
    ]
    if config["model"].get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"this tokenizer is not supported, as it uses {', '.join(unsupported)}"
        )
    return config


class LazyTokenizer:
    """A validated, broadcastable definition that builds its lookup tables on first use.

    A worker keeps a broadcast only while its tasks use it, so the lookup tables and cached pairs
    are reused across tasks without holding memory during later jobs.
    """

    def __init__(self, definition: str) -> None:
        parse_definition(definition)
        self._definition = definition

    @cached_property
    def loaded(self) -> Tokenizer:
        return Tokenizer(self._definition)


def _to_single_chunks(texts: pa.Array) -> EncodedWords:
    return EncodedWords(
        texts.fill_null(""), np.arange(len(texts)), np.ones(len(texts), int)
    )


def _concat_id_runs(
    ids: np.ndarray,
    lengths: np.ndarray,
    codes: np.ndarray,
    counts: Sequence[int] | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the id runs indexed by ``codes`` and concatenate them in groups of ``counts``."""
    starts = lengths_to_offsets(lengths)[codes]
    selected_lengths = lengths[codes]
    return ids[ranges(starts, selected_lengths)], np.diff(
        lengths_to_offsets(selected_lengths)[lengths_to_offsets(counts)]
    )
