"""Signature generation for shingle sets (Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins", 2015).

Sets are grouped into bands by size, and each band hash-partitions shingles into its own number of segments. A set is
indexed in its band by its subset in each segment, and by each subset with one shingle deleted. It probes the bands
that could contain a matching set of equal or smaller size. Probing a segment at level 1 finds sets that are identical
in that segment, and level 2 also finds those that differ by one shingle. A set that is not found therefore differs by
at least the sum of the levels, so every match is found when that sum exceeds the maximum allowed distance.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from caretally.llm.near_duplicates.similarity import Similarity

_SMALLEST_BAND = 8
_BAND_RATIO = 1.75
# Each band has more segments than any probe needs, so that every set can skip its longest lists.
_SPARE_FRACTION = 0.15
_SPARE_SEGMENTS = 2
_SEGMENT_SALT = np.uint64(0xD6E8FEB86659FD93)
_DELETION_SALT = np.uint64(0xA0761D6478BD642F)


class Signatures(NamedTuple):
    """Keys of the inverted lists that a set is added to (``indexed``), may probe (``level`` above 0), or both.

    ``probe`` identifies one set's probe of one band, and ``spare`` is the number of that probe's levels that can be
    skipped. ``empty`` flags the keys of empty subsets, which unrelated sets share.
    """

    key: np.ndarray
    segment: np.ndarray
    empty: np.ndarray
    level: int
    indexed: bool
    probe: int
    spare: int


def generate_signatures(
    shingles: np.ndarray, similarity: Similarity, levels: int
) -> Iterator[Signatures]:
    """Yield signatures for sorted shingle hashes, including one-deletion neighbourhoods if ``levels`` is 2."""
    size = len(shingles)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    for band in _bands(size * similarity.min_percent / 100, size):
        num_segments = _segment_count(band, similarity)
        segments = np.arange(num_segments)
        shingle_segments = ((shingles >> 32) * np.uint64(num_segments) >> 32).astype(
            np.int64
        )
        offsets = np.searchsorted(shingle_segments, np.arange(num_segments + 1))
        segment_sizes = offsets[1:] - offsets[:-1]
        salts = (segments + (band << 32)).astype(np.uint64) * _SEGMENT_SALT
        subset_keys = prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]] + salts

        is_own_band = size <= band
        required_levels = similarity.max_distance(size + min(size, band)) + 1
        probe_fields = (
            xxh3_64_intdigest(shingles, seed=band) >> 1,
            levels * num_segments - required_levels,
        )
        yield Signatures(
            subset_keys, segments, segment_sizes == 0, 1, is_own_band, *probe_fields
        )
        if levels == 2:
            deletion_keys = subset_keys[shingle_segments] - shingles
            is_singleton = segment_sizes[shingle_segments] == 1
            yield Signatures(
                deletion_keys, shingle_segments, is_singleton, 2, False, *probe_fields
            )
            yield Signatures(
                subset_keys ^ _DELETION_SALT,
                segments,
                segment_sizes == 0,
                2,
                False,
                *probe_fields
            )
            if is_own_band:
                yield Signatures(
                    deletion_keys ^ _DELETION_SALT,
                    shingle_segments,
                    is_singleton,
                    0,
                    True,
                    *probe_fields
                )


def _bands(min_size: float, max_size: int) -> Iterator[int]:
    """Yield the bands that cover the size range, each identified by its inclusive upper bound."""
    band = _SMALLEST_BAND
    while True:
        if band >= min_size:
            yield band
        if band >= max_size:
            return
        band = int(band * _BAND_RATIO)


def _segment_count(band: int, similarity: Similarity) -> int:
    max_match_size = band * 100 // similarity.min_percent
    return (
        math.ceil(
            (similarity.max_distance(band + max_match_size) + 1) * (1 + _SPARE_FRACTION)
        )
        + _SPARE_SEGMENTS
    )
