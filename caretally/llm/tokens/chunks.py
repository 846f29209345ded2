"""Deduplicate tokenizer work by processing each distinct word in a batch only once.

Texts are split into chunks at boundaries that no token spans. The chunks are dictionary-encoded, each distinct chunk
is processed, and the results are concatenated in the original order, without a Python loop over ordinary words.
"""

from collections.abc import Callable, Sequence
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretally.llm.workers import RaggedArray, to_utf8_buffers

# A single short word of Latin or Cyrillic letters whose category and lowercase form are stable across Unicode versions.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-įĹ-ſЀ-џ]{1,40}$"


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SPACE = _byte_class(b" \n")
_LETTER = _byte_class(ascii_letters.encode())
# Excludes punctuation that follows letters in special tokens such as <|end_of_text|> and [CLS].
_PUNCTUATION = _byte_class(b"!\"#$%&'()*+,-./:;=?@")
# UTF-8 encodings of all whitespace characters (U+3000 is the highest), used to check their last and first bytes.
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_NEVER_ENDS_SPACE = ~_byte_class(bytes(character[-1] for character in _WHITE_SPACE))
_NEVER_STARTS_SPACE = ~_byte_class(bytes(character[0] for character in _WHITE_SPACE))


def map_distinct_chunks(
    texts: pa.Array,
    plain_word_fn: Callable[[pa.Array], RaggedArray],
    fallback_fn: Callable[[list[str]], Sequence[Sequence[int]]],
) -> RaggedArray:
    """Map each distinct chunk once and return the flattened int32 results with ``len(texts) + 1`` text offsets.

    ``plain_word_fn`` returns values and offsets for single-word chunks. ``fallback_fn`` returns one list for each
    remaining chunk.
    """
    chunks, text_chunk_offsets = _cut(texts)
    encoded = pc.dictionary_encode(chunks)
    is_plain = pc.match_substring_regex(
        encoded.dictionary, _PLAIN_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    values, offsets = plain_word_fn(encoded.dictionary.filter(is_plain))
    plain_results = pa.LargeListArray.from_arrays(offsets, values)
    fallback_results = pa.array(
        fallback_fn(encoded.dictionary.filter(~is_plain).to_pylist()),
        plain_results.type,
    )
    result_indices = (
        np.where(
            is_plain, np.cumsum(is_plain), len(plain_results) + np.cumsum(~is_plain)
        )
        - 1
    )
    results = pa.concat_arrays([plain_results, fallback_results]).take(
        result_indices[encoded.indices.to_numpy()]
    )
    return results.values.to_numpy(), results.offsets.to_numpy()[text_chunk_offsets]


def lies_within_chunks(added_token: dict) -> bool:
    """Return whether an added token is never split across chunks and matches regardless of the surrounding text."""
    content = added_token["content"]
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        not is_context_sensitive
        and content.split() == [content]
        and len(_cut(pa.array([content]))[0]) == 1
    )


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return them with each text's offset into the chunk array.

    Splits occur before whitespace that follows non-whitespace, after a lone newline, and between a letter and
    punctuation.
    """
    content, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    candidates = np.flatnonzero(content[1:] < ord("A")) + 1
    prev_bytes = content[candidates - 1]
    current_bytes = content[candidates]
    prev2_bytes = content[candidates - 2]
    follows_non_space = (
        _NEVER_ENDS_SPACE[prev_bytes]
        | (prev2_bytes >= 0xC0) & _NEVER_STARTS_SPACE[prev2_bytes]
    )
    is_boundary[candidates] = (
        _SPACE[current_bytes] & follows_non_space
        | _PUNCTUATION[current_bytes] & _LETTER[prev_bytes]
    )
    line_starts = (
        candidates[
            (current_bytes == ord("\n"))
            & is_boundary[candidates]
            & (candidates + 1 < len(content))
        ]
        + 1
    )
    is_boundary[line_starts] = _NEVER_STARTS_SPACE[content[line_starts]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return chunks, np.searchsorted(boundaries, offsets)
