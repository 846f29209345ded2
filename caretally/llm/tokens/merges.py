"""Byte-pair encoding using dynamic programming over the prefixes of a word.

The encoding of a prefix is the encoding of a shorter prefix plus one last token (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so the last token of every prefix determines all encodings and their lengths.

That token starts as the prefix's final byte and extends left through merges. Until it does, the preceding text
merges as it would in isolation, so its trailing token steps through the chain of right children of its own last
token. The new token merges with the first of these whose merge rule ranks ahead of the rule that consumes that child.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

# Byte-level vocabularies map these bytes to themselves and all other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
)
_PAIR_CACHE_SIZE = 1 << 16
_NONE = -1


class MergeTable:
    """A BPE model's tokens, ranked in creation order: bytes, end-of-word bytes, then merges."""

    def __init__(self, model: dict):
        symbols = _base_symbols(model)
        self._first_merged = len(symbols)
        pairs = _parse_merge_pairs(model)
        symbols += ["".join(pair) for pair in pairs]
        rank_by_symbol = {symbol: rank for rank, symbol in enumerate(symbols)}
        rank_pairs = [
            (rank_by_symbol[left], rank_by_symbol[right]) for left, right in pairs
        ]
        lengths = [1] * self._first_merged
        for left, right in rank_pairs:
            lengths.append(lengths[left] + lengths[right])

        self._ids = np.array([model["vocab"][symbol] for symbol in symbols], "<i4")
        self._lengths = np.array(lengths)
        self._right_halves = np.array(
            [_NONE] * self._first_merged + [right for _, right in rank_pairs]
        )
        self._pair_index = pd.Index(
            [left << 32 | right for left, right in rank_pairs], dtype=np.int64
        )
        self._grown_one = lru_cache(_PAIR_CACHE_SIZE)(self._grown_one)

    @staticmethod
    def accepts(model: dict) -> bool:
        """Return whether every byte has a token and every merge creates a new token from two earlier ones."""
        known_symbols = set(_base_symbols(model))
        for left, right in _parse_merge_pairs(model):
            if (
                left not in known_symbols
                or right not in known_symbols
                or left + right in known_symbols
            ):
                return False
            known_symbols.add(left + right)
        return known_symbols <= model["vocab"].keys()

    def prefix_counts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of the word prefix ending at each byte, for a batch of short words."""
        return self._solve(content, offsets)[1]

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of short words and return the flattened token ids and their offsets."""
        last_tokens, counts = self._solve(content, offsets)
        is_token_end = np.zeros(len(last_tokens), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return self._ids[last_tokens[is_token_end]], np.append(
            0, np.cumsum(counts[offsets[1:] - 1])
        )

    def prefix_counts_of(self, word: bytes) -> Sequence[int]:
        """Return the token counts of the first 0, 1, 2, ... bytes of a single word of any length."""
        counts, last_tokens = [0], [_NONE]
        for end, token in enumerate(word, 1):
            start = end - 1
            while start and (next_merge := self._grown_one(last_tokens[start], token)):
                token, start = next_merge[0], end - next_merge[1]
            counts.append(counts[start] + 1)
            last_tokens.append(token)
        return counts

    def _solve(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the last token and token count at each byte, vectorized across words with prefixes deduplicated."""
        last_tokens = content.astype(np.int64)
        counts = np.ones(len(content), np.int32)
        last_tokens[offsets[1:] - 1] += self._first_merged - 256
        starts = offsets[:-1]
        word_lengths = np.diff(offsets)
        prefix_ids = last_tokens[starts]
        for depth in range(1, word_lengths.max(initial=0)):
            active_rows = np.flatnonzero(word_lengths > depth)
            starts = starts[active_rows]
            word_lengths = word_lengths[active_rows]
            positions = starts + depth
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids[active_rows] * self._first_merged + last_tokens[positions]
            )
            unique_positions = np.empty(len(unique_prefixes), np.int64)
            unique_positions[prefix_ids] = positions
            self._grow_last_tokens(last_tokens, counts, unique_positions, depth)
            last_tokens[positions], counts[positions] = (
                last_tokens[unique_positions][prefix_ids],
                counts[unique_positions][prefix_ids],
            )
        return last_tokens, counts

    def _grow_last_tokens(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        positions: np.ndarray,
        depth: int,
    ) -> None:
        """Update ``last_tokens`` and ``counts`` in place at positions that follow ``depth`` solved bytes of a word."""
        tokens = last_tokens[positions]
        left_positions = positions - 1
        while len(positions):
            counts[positions] = counts[left_positions] + 1
            tokens = self._grown(last_tokens[left_positions], tokens)
            merged_rows = np.flatnonzero(tokens != _NONE)
            positions = positions[merged_rows]
            tokens = tokens[merged_rows]
            last_tokens[positions], counts[positions] = tokens, 1
            extendable_rows = np.flatnonzero(self._lengths[tokens] <= depth)
            positions = positions[extendable_rows]
            tokens = tokens[extendable_rows]
            left_positions = positions - self._lengths[tokens]

    def _grown(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the result of each token's next merge with a suffix of the token to its left, or ``_NONE``."""
        next_merges = np.full(len(tokens), _NONE)
        rows = np.arange(len(tokens))
        parent_ranks = len(self._lengths)
        while len(rows):
            merge_ranks = (
                self._pair_index.get_indexer(left_tokens << 32 | tokens)
                + self._first_merged
            )
            eligible = np.flatnonzero(
                (merge_ranks >= self._first_merged) & (merge_ranks < parent_ranks)
            )
            next_merges[rows[eligible]] = merge_ranks[eligible]
            non_leaf = np.flatnonzero(left_tokens >= self._first_merged)
            rows = rows[non_leaf]
            tokens = tokens[non_leaf]
            parent_ranks = left_tokens[non_leaf]
            left_tokens = self._right_halves[parent_ranks]
        return next_merges

    def _grown_one(self, left_token: int, token: int) -> tuple[int, int] | None:
        """Scalar version of ``_grown`` that returns the merged token and its length, or ``None``."""
        next_merge, parent_rank = None, len(self._lengths)
        while left_token != _NONE:
            pair = left_token << 32 | token
            if (
                pair in self._pair_index
                and (merge_rank := self._pair_index.get_loc(pair) + self._first_merged)
                < parent_rank
            ):
                next_merge = merge_rank, int(self._lengths[merge_rank])
            parent_rank = left_token
            left_token = int(self._right_halves[left_token])
        return next_merge


def _base_symbols(model: dict) -> list[str]:
    replacement_code_points = iter(range(0x100, 0x200))
    symbols = [
        chr(byte if byte in _PRINTABLE_BYTES else next(replacement_code_points))
        for byte in range(256)
    ]
    suffix = model.get("end_of_word_suffix")
    return symbols + [symbol + suffix for symbol in symbols] if suffix else symbols


def _parse_merge_pairs(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
