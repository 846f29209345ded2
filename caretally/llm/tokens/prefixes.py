"""Exact byte-level BPE token counts for every prefix of a text."""

import re
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretally.llm.tokens.chunks import map_distinct_chunks
from caretally.llm.tokens.vocabulary import Vocabulary
from caretally.llm.workers import RaggedArray, to_utf8_buffers


class PrefixCounter:
    """Counts the tokens in every prefix as if the ``tokenizers`` library had encoded each one separately.

    Counts are cumulative sums of per-code-point deltas. A delta is negative when it completes a long token.
    """

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.is_byte_level:
            raise ValueError(
                "Prefix counts need a byte-level BPE tokenizer that does not alter its input."
            )
        self._vocabulary = vocabulary

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts of the first 0, 1, 2, ... code points of each text."""
        deltas, offsets = map_distinct_chunks(
            texts, self._word_steps, lambda chunks: list(map(self._steps, chunks))
        )
        totals = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        totals -= np.repeat(totals[offsets[:-1]], np.diff(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), totals)

    def _word_steps(self, words: pa.Array) -> RaggedArray:
        content, offsets = to_utf8_buffers(words)
        is_code_point_end = np.roll(content & 0xC0 != 0x80, -1)
        counts = self._vocabulary.merges.prefix_counts(content, offsets)[
            is_code_point_end
        ]
        offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy()))
        deltas = counts - np.roll(counts, 1)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return deltas, offsets

    def _steps(self, chunk: str) -> list[int]:
        counts = [0]
        *segments, trailing_text = self._special_strings.split(chunk)
        for ordinary_text, special_token in zip(
            segments[::2], segments[1::2], strict=True
        ):
            # A special token is encoded as ordinary text until the prefix includes its last character.
            counts += self._ordinary_counts(
                ordinary_text + special_token[:-1], counts[-1]
            )
            counts.append(counts[-len(special_token)] + 1)
        counts += self._ordinary_counts(trailing_text, counts[-1])
        return [current - previous for previous, current in pairwise(counts)]

    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        counts = [base_count]
        prev_start = 0
        prev_base_count = base_count
        for start, end in self._words(text):
            counts_by_byte = self._vocabulary.merges.prefix_counts_of(
                text[start:end].encode()
            )
            counts += [
                base_count + counts_by_byte[size]
                for size in accumulate(len(char.encode()) for char in text[start:end])
            ]
            # A prefix is pre-tokenized differently if it ends in whitespace that would belong to the next word, or
            # in the middle of a contraction.
            if start and text[start - 1 : start + 1].isspace():
                counts[start + 1] = prev_base_count + self._total(
                    text[prev_start : start + 1]
                )
            elif text[start] == "'" and end - start > 2:
                counts[start + 2] = base_count + self._total(text[start : start + 2])
            prev_start, prev_base_count, base_count = (
                start,
                base_count,
                base_count + counts_by_byte[-1],
            )
        return counts[1:]

    def _total(self, text: str) -> int:
        count_prefixes = self._vocabulary.merges.prefix_counts_of
        return sum(
            count_prefixes(text[start:end].encode())[-1]
            for start, end in self._words(text)
        )

    def _words(self, text: str) -> list[tuple[int, int]]:
        return [
            span
            for _, span in self._vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]

    @cached_property
    def _special_strings(self) -> re.Pattern:
        added_tokens = self._vocabulary.tokenizer.get_added_tokens_decoder().values()
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
