"""Single-pass byte-pair encoding of words, without replaying the merges.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same two tokens. Each prefix of a word therefore has a unique
last token: the only token ending at that position that is compatible with the preceding token.

An automaton finds the tokens that end at each position. Its state is the longest suffix of the
input so far that is a prefix of some token. Encoding is vectorized across all words in a batch,
one symbol at a time.
"""

from collections.abc import Callable, Container, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import lengths_to_offsets

PAIR_CACHE_SIZE = 400_000

_BASE_CODE_POINT = 0x10000
_SMALL_BATCH_WORDS = 32


class _PairCache(dict):
    """Memoization cache for a function of two integers, cleared when full."""

    def __init__(self, func: Callable[[int, int], int]) -> None:
        super().__init__()
        self._function = func

    def __missing__(self, key: int) -> int:
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        value = self[key] = self._function(*divmod(key, 1 << 32))
        return value

    def one(self, first: int, second: int) -> int:
        return self[int(first) << 32 | int(second)]

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = pa.array(first << 32 | second).dictionary_encode()
        values = map(self.__getitem__, keys.dictionary.to_numpy().tolist())
        return np.fromiter(values, np.int64)[keys.indices.to_numpy()]


class PrefixEncoder:
    """Single-pass BPE encoder. Tokens are indexed by rank: base symbols, then merges in order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        symbols = [
            token
            for token in vocabulary
            if len(token.removesuffix(end_of_word_suffix)) == 1
        ]
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        characters = list(
            map(chr, range(max(ord(symbol[0]) for symbol in symbols) + 1))
        )
        self._inner, self._final = (
            np.array(
                [*(ranks.get(character + suffix, -1) for character in characters), -1]
            )
            for suffix in ("", end_of_word_suffix)
        )
        # Assign one code point per symbol, so that word-final characters get their own.
        patterns = [chr(_BASE_CODE_POINT + rank) for rank in range(len(symbols))]
        ids = [vocabulary[symbol] for symbol in symbols]
        seen_tokens = set(symbols)
        self._halves: list[tuple[int, int] | None] = [None] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"the merge {left!r} + {right!r} comes before one of its parts"
                )
            seen_tokens.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose parts an earlier merge would combine differently.
            if None not in pair and self._compatible(*pair):
                ranks[left + right] = self._merged[pair] = len(ids)
                ids.append(vocabulary[left + right])
                self._halves.append(pair)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])
        self._ids = np.array(ids)
        self._lengths = np.array(list(map(len, patterns)))
        self._may_follow = _PairCache(self._compatible)
        self._build_automaton(patterns)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and the token count per word, skipping unknown characters."""
        symbols, offsets = self._letters(words)
        last_tokens = self._last_tokens(symbols, offsets)
        is_token_end = np.zeros(len(last_tokens), bool)
        starts = offsets[:-1]
        ends = offsets[1:] - 1
        while len(active := np.flatnonzero(ends >= starts)):
            starts, ends = starts[active], ends[active]
            is_token_end[ends] = True
            ends -= self._lengths[last_tokens[ends]]
        return self._ids[last_tokens[is_token_end]], np.diff(
            lengths_to_offsets(is_token_end)[offsets]
        )

    def _build_automaton(self, patterns: list[str]) -> None:
        ranks = {pattern: rank for rank, pattern in enumerate(patterns)} | {"": -1}
        prefixes = list(
            dict.fromkeys(p[:end] for p in patterns for end in range(len(p) + 1))
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def next_state(state: int, symbol: int) -> int:
            return states[
                _longest_suffix(
                    prefixes[state] + chr(_BASE_CODE_POINT + symbol), states
                )
            ]

        self._next_state = _PairCache(next_state)
        self._longest = np.array(
            [ranks[_longest_suffix(prefix, ranks)] for prefix in prefixes]
        )
        self._shorter = np.array(
            [ranks[_longest_suffix(p[1:], ranks)] for p in patterns]
        )

    def _letters(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner.take(code_points, mode="clip")
        ends = offsets[offsets > 0] - 1
        symbols[ends] = self._final.take(code_points[ends], mode="clip")
        return symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]

    def _last_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of the word prefix that ends at each position."""
        last_tokens, depth = np.empty_like(symbols), 0
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.zeros(len(offsets) - 1, np.int64)
        while len(active := np.flatnonzero(positions < ends)) > _SMALL_BATCH_WORDS:
            positions, ends = positions[active], ends[active]
            states = self._next_state.many(states[active], symbols[positions])
            pending, tokens = positions, self._longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                has_previous = self._lengths[tokens] <= depth
                pending = pending[has_previous]
                tokens = tokens[has_previous]
                is_incompatible = (
                    self._may_follow.many(
                        last_tokens[pending - self._lengths[tokens]], tokens
                    )
                    == 0
                )
                pending = pending[is_incompatible]
                tokens = self._shorter[tokens[is_incompatible]]
            positions, depth = positions + 1, depth + 1

        # Finish the few longest words in a scalar loop; vectorizing is not worth the overhead.
        for word_index in active:
            start = positions[word_index] - depth
            state = states[word_index]
            for position in range(positions[word_index], ends[word_index]):
                state = self._next_state.one(state, symbols[position])
                token = self._longest[state]
                while (previous_end := position - self._lengths[token]) >= start:
                    if self._may_follow.one(last_tokens[previous_end], token):
                        break
                    token = self._shorter[token]
                last_tokens[position] = token
        return last_tokens

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the boundary between two tokens would take priority.

        Undoes the merges adjacent to the boundary in reverse rank order, checking at each step.
        """
        merge_ranks = self._merged
        merge_pairs = self._halves
        rank_limit = len(merge_pairs)
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left > right:
                if merge_pairs[left] is None:
                    return True
                rank_limit, left = left, merge_pairs[left][1]
            else:
                if merge_pairs[right] is None:
                    return True
                # When merges tie on rank, the leftmost one is applied first.
                rank_limit = right + 1
                right = merge_pairs[right][0]
        return False


def _longest_suffix(text: str, candidates: Container[str]) -> str:
    while text not in candidates:
        text = text[1:]
    return text
