"""Pack tokenized documents into training sequences of bounded length."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caretally.llm.tokens.differencing import pack_bins
from caretally.llm.tokens.encoding import encode
from caretally.llm.tokens.vocabulary import Vocabulary
from caretally.llm.workers import split_text_batches, prepare_texts_for_python

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCE_BITS = 33


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_seq_len: int, eos_token_id: int
) -> DataFrame:
    """Pack documents into sequences of at most ``max_seq_len`` tokens and return one row per document piece.

    Each document is encoded and terminated with ``eos_token_id``. A document that fits in a sequence is never split;
    a longer one fills whole sequences and leaves one shorter piece. Each task packs a few megabytes of text at a time
    with Karmarkar-Karp differencing, so there is no shuffle and a retried task recomputes only its own sequences.

    The output columns are ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids`` (little-endian, 32 bits each). Rows
    are in sequence order. Sequence ids are unique but not consecutive and depend on the input partitioning, so
    materialize the result before reusing it.

    Null text is treated as empty and produces only the EOS token. Every row is a document, even if its id is null or
    duplicated, and empty input produces no rows. Ties between equal-length pieces are broken by input order. Other
    columns are ignored.
    """
    if max_seq_len < 1:
        raise ValueError("A sequence must hold at least one token.")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in split_text_batches(batches):
            token_ids, offsets = encode(batch["text"], broadcast_vocabulary.value)
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            pieces = _pack_pool(
                batch["doc_id"], token_ids, doc_lengths, max_seq_len, next_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return prepare_texts_for_python(docs).mapInArrow(pack_partition, _PIECES_SCHEMA)


def _pack_pool(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    max_seq_len: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_seq_len)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - _exclusive_cumsum(piece_counts)[doc_indices]
    ) * max_seq_len
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_seq_len)
    byte_offsets = np.append(0, np.cumsum(lengths)) * token_ids.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    piece_bytes = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)

    short_pieces = np.flatnonzero(lengths < max_seq_len)
    sequences = [[piece] for piece in np.flatnonzero(lengths == max_seq_len)]
    sequences += [
        short_pieces[bin_items]
        for bin_items in pack_bins(lengths[short_pieces].tolist(), max_seq_len)
    ]
    order = np.fromiter(chain.from_iterable(sequences), np.int64)
    pieces_per_sequence = np.array([len(sequence) for sequence in sequences])
    sequence_indices = np.repeat(np.arange(len(sequences)), pieces_per_sequence)
    batch_offsets = _exclusive_cumsum(lengths[order])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices[order]),
            "start": starts[order],
            "length": lengths[order],
            "doc_tokens": doc_lengths[doc_indices[order]],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": batch_offsets
            - batch_offsets[_exclusive_cumsum(pieces_per_sequence)][sequence_indices],
            "ids": piece_bytes.take(order),
        }
    )


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values
