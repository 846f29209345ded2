"""Tokenization and BM25 scoring. A term is a run of ASCII letters, digits and non-ASCII characters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, ln, make_valid_utf8, regexp_extract_all

from caretally.llm.tables import lower_ascii
from caretally.llm.workers import to_utf8_buffers

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maps term bytes to their ASCII-lowercased form and delimiter bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class Bm25(NamedTuple):
    """BM25 in integer arithmetic, so scores do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length normalization.
    A score is the sum of weight times impact over the query's distinct terms.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def length_norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Compute length norms, where 100 is average length. Python integers avoid overflow on large corpora."""
        b = self.b_percent
        return np.array(
            [
                100 - b + b * length * num_docs // total_terms
                for length in doc_lengths.tolist()
            ]
        )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute the BM25 term frequency component for each posting, scaled by 1,000,000."""
        return (
            1_000_000_000 * term_freqs // (1_000 * term_freqs + self.k1_tenths * norms)
        )


def term_weight(doc_freq: Column, num_docs: int) -> Column:
    """Return the non-negative inverse document frequency (IDF), scaled by 1,000."""
    return floor(1_000 * ln(lit(2.0 * num_docs + 2) / (2 * doc_freq + 1)))


def extract_terms(text: Column) -> Column:
    """Tokenize text into an array of terms, lowercasing ASCII letters only."""
    return regexp_extract_all(lower_ascii(make_valid_utf8(text)), lit(_TERM_PATTERN), 0)


class TermBatch:
    """Arrow batch equivalent of ``extract_terms``. ``counts`` holds the number of terms in each text."""

    def __init__(self, texts: pa.Array):
        content, offsets = to_utf8_buffers(texts)
        self._folded = np.frombuffer(
            content.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        self._inside = self._folded != 0
        follows_boundary = np.append(True, ~self._inside)
        follows_boundary[offsets] = True
        self._starts = self._inside & follows_boundary[:-1]
        self.counts = np.diff(np.searchsorted(np.flatnonzero(self._starts), offsets))

    def encoded(self) -> pa.DictionaryArray:
        """Return all terms in order as a dictionary-encoded array, with IDs assigned by first occurrence."""
        term_bytes = self._folded[self._inside]
        offsets = np.append(np.flatnonzero(self._starts[self._inside]), len(term_bytes))
        terms = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(term_bytes)
        )
        return terms.dictionary_encode()
