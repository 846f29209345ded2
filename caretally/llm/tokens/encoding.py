"""Encode batches of texts as token ids."""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretally.llm.tokens.chunks import map_distinct_chunks
from caretally.llm.tokens.vocabulary import Vocabulary
from caretally.llm.workers import RaggedArray, to_utf8_buffers

# The library's Encoding objects are large, so limit how many are in memory at once.
_TEXTS_PER_CALL = 256


def encode(texts: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    """Return flattened token ids and their offsets, matching ``tokenizers`` with no special tokens added.

    The library spends most of its time preprocessing words, so for supported tokenizer types, plain words bypass it
    and are encoded directly with the merge table.
    """

    def encode_with_tokenizer(strings: list[str]) -> list[list[int]]:
        encode_batch = vocabulary.tokenizer.encode_batch_fast
        encoded_batches = (
            encode_batch(list(batch), add_special_tokens=False)
            for batch in batched(strings, _TEXTS_PER_CALL)
        )
        return [encoding.ids for encoding in chain.from_iterable(encoded_batches)]

    def encode_with_merges(words: pa.Array) -> RaggedArray:
        if vocabulary.is_lowercase_words:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        return vocabulary.merges.encode(*to_utf8_buffers(words))

    if vocabulary.is_byte_level or vocabulary.is_lowercase_words:
        return map_distinct_chunks(texts, encode_with_merges, encode_with_tokenizer)
    token_ids = encode_with_tokenizer(texts.to_pylist())
    return np.fromiter(chain.from_iterable(token_ids), "<i4"), np.cumsum(
        [0, *map(len, token_ids)]
    )
