"""Shingling and the Jaccard similarity threshold that defines near duplicates."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from caretally.llm.workers import RaggedArray, to_utf8_buffers

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A text with no words has no shingles and is never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word at least, and the similarity must be 1 to 100 per cent."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[shift:]
                    for shift in range(min(self.shingle_words, len(words)))
                ),
                strict=False
            )
        )

    def hashed_shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text in ascending order."""
        word_hashes, offsets = _hash_words(texts)
        hashes_by_width = [word_hashes[:0], word_hashes]
        for shift in range(1, self.shingle_words):
            hashes_by_width.append(
                _mix_hashes(hashes_by_width[-1][:-1]) + word_hashes[shift:]
            )
        shingle_sets = []
        for start, end in pairwise(offsets.tolist()):
            width = min(self.shingle_words, end - start)
            hashes = np.sort(hashes_by_width[width][start : end - width + 1])
            is_duplicate = hashes[1:] == hashes[:-1]
            shingle_sets.append(
                hashes[np.append(True, ~is_duplicate)] if is_duplicate.any() else hashes
            )
        return shingle_sets

    def links(self, total_size, distance):
        """Return whether two sets meet the threshold, given their total size and symmetric difference size."""
        return distance <= self.max_distance(total_size)

    def max_distance(self, total_size):
        """Return the maximum symmetric difference size of two linked sets, given the sum of their sizes."""
        return total_size * (100 - self.min_percent) // (100 + self.min_percent)


def _hash_words(texts: pa.Array) -> RaggedArray:
    """Return a flat array of word hashes and per-text offsets. Hashing is vectorized over eight-byte blocks."""
    content, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    is_space = np.concatenate(
        [
            [True],
            (content == ord(" ")) | (content - ord("\t") <= ord("\r") - ord("\t")),
            [True],
        ]
    )
    is_boundary = is_space[:-1] != is_space[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & ~is_space[1:])
    lengths = np.flatnonzero(is_boundary & ~is_space[:-1]) - starts

    sliding_blocks = np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes, pending = _mix_hashes(lengths.view(np.uint64)), slice(None)
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = (np.maximum(byte_offset + 8 - lengths[pending], 0) * 8).view(
            np.uint64
        )
        block = sliding_blocks[starts[pending] + byte_offset] << excess_bits
        hashes[pending] = _mix_hashes(_mix_hashes(hashes[pending] ^ block))
        pending = np.flatnonzero(lengths > byte_offset + 8)
    hashes[pending] = [
        xxh3_64_intdigest(content[starts[index] :][: lengths[index]])
        for index in pending
    ]
    return hashes, np.searchsorted(starts, offsets)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _ODD_MULTIPLIER
