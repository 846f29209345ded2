"""Quantise embeddings to integers so that inner products are exact and reproducible across machines."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The product of two norms bounds an inner product and all its partial sums.
_MAX_NORM = 3e9
_EXACT_DOUBLE_LIMIT = 2.0**52
# Cap each matrix at 32 MiB, unless a single vector is larger than that.
_MAX_COMPONENTS = 1 << 22


class Vectors(NamedTuple):
    """A matrix of quantised vectors (integers stored as doubles), with their ids, labels and Euclidean norms."""

    ids: np.ndarray
    labels: pa.Array
    values: np.ndarray
    norms: np.ndarray

    def scores(self, row_indices: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Return the exact inner products of the given rows with ``anchor``, treating the shorter side as zero-padded."""
        shared_dims = min(len(anchor), self.values.shape[1])
        values = self.values.take(row_indices, axis=0)[:, :shared_dims]
        anchor = anchor[:shared_dims]
        if np.linalg.norm(anchor) * self.norms.max() < _EXACT_DOUBLE_LIMIT:
            return (values @ anchor).astype(np.int64)
        return values.astype(np.int64) @ anchor.astype(np.int64)


def quantise_batches(
    batches: Iterable[pa.RecordBatch], scale: int, max_rows: int
) -> Iterator[Vectors]:
    """Scale and floor each component, and yield the valid rows in chunks of at most ``max_rows``.

    A row is dropped if a component is null, non-finite, or so large that a score could overflow 64 bits.
    """
    for rows, lengths in (
        chunk
        for batch in batches
        if len(batch)
        for chunk in _split_batch(batch, max_rows)
    ):
        values = np.zeros((len(rows), lengths.max()))
        values[np.arange(lengths.max()) < lengths[:, None]] = (
            rows["embedding"].flatten().to_numpy(zero_copy_only=False)
        )
        with np.errstate(over="ignore", invalid="ignore"):
            np.floor(values * scale, out=values)
            norms = np.linalg.norm(values, axis=1)
        if (is_valid := norms < _MAX_NORM).any():
            ids = rows["vec_id"].to_numpy()[is_valid]
            labels = rows["label"].filter(is_valid)
            yield Vectors(ids, labels, values[is_valid], norms[is_valid])


def _split_batch(
    batch: pa.RecordBatch, max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recursively halve a batch to fit the row and size limits, yielding each chunk with its vector lengths."""
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    if len(batch) > max_rows or (
        len(batch) > 1 and len(batch) * int(lengths.max()) > _MAX_COMPONENTS
    ):
        yield from _split_batch(batch.slice(0, len(batch) // 2), max_rows)
        yield from _split_batch(batch.slice(len(batch) // 2), max_rows)
    else:
        yield batch, lengths
