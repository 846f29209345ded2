"""Verify candidates in tiles, so that each text is shuffled once per tile and pairs are never materialized.

Each tile indexes a bounded number of documents in memory (the build side, ``held``) and streams a bounded number of
documents against them (the stream side, ``visitors``). It emits either just enough links to preserve connectivity, or
each document's link count.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from caretally.llm.joins import skew_join, materialize_with_broadcast_hint, materialize
from caretally.llm.near_duplicates.similarity import Similarity
from caretally.llm.workers import split_text_batches
from caretally.operators.frames import union_by_name
from caretally.runtime import task_count

TILE_SHINGLES = 500_000
# Fixed per-document overhead, in shingles, which limits the number of short documents in a tile.
_DOCUMENT_WEIGHT = 200
_DOCUMENTS_WORTH_A_TILE = 64
# A tile's stream side is not kept in memory, so it can be this many times larger than the build side.
_VISITOR_FACTOR = 4
_LINKS_PER_BATCH = 10_000


class Document(NamedTuple):
    """A text with its shingle hashes and the number of identical documents it represents."""

    doc_id: int
    text: bytes
    hashes: np.ndarray
    copies: int


def iter_documents(batch: pa.RecordBatch, similarity: Similarity) -> Iterator[Document]:
    """Iterate over the documents in a batch with ``doc_id``, ``text`` and optional ``copies`` columns."""
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    copies = (
        batch["copies"].to_pylist() if "copies" in batch.column_names else repeat(1)
    )
    return map(
        Document,
        batch["doc_id"].to_pylist(),
        texts,
        similarity.hashed_shingles(batch["text"]),
        copies,
    )


def assign_tiles(
    docs: DataFrame, group_cols: Sequence[str], tile_shingles: int, spread: bool = False
) -> DataFrame:
    """Add a ``tile`` column by hash-partitioning each group into tiles of about ``tile_shingles`` shingles.

    Set ``spread`` when extra tiles are cheap: a large group then gets one tile per task, even if fewer would suffice.
    """
    num_tiles = ceil(F.sum(col("size") + _DOCUMENT_WEIGHT) / tile_shingles)
    if spread:
        max_useful_tiles = ceil(F.count("*") / _DOCUMENTS_WORTH_A_TILE)
        num_tiles = greatest(
            num_tiles, least(max_useful_tiles, lit(task_count(docs.sparkSession)))
        )
    group_stats = docs.groupBy(*group_cols).agg(
        F.count("*").alias("uses"), num_tiles.alias("parts")
    )
    tile_id = xxhash64(*group_cols, pmod(xxhash64("doc_id"), "parts"))
    return skew_join(docs, group_stats, group_cols, ["doc_id"], "inner").select(
        *docs.columns, tile_id.alias("tile")
    )


def split_skewed_tiles(
    held: DataFrame, visitors: DataFrame, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each tile whose stream side is too large, and partition the stream side across the replicas."""
    visitors = materialize(
        visitors.select(col("tile").alias("original"), "doc_id", "size").distinct()
    )
    visitors = assign_tiles(visitors, ["original"], _VISITOR_FACTOR * tile_shingles)
    replicas = materialize_with_broadcast_hint(
        visitors.select("original", "tile").distinct()
    )
    replicated_docs = held.withColumnRenamed("tile", "original").join(
        replicas, "original", "left"
    )
    return replicated_docs.withColumn("tile", coalesce("tile", "original")), visitors


def find_verified_links(
    held: DataFrame, visitors: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links (``a``, ``b``) connecting each build-side document to its matches on either side of its tile."""

    def generate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _iter_tiles(batches, similarity)
        links = (
            link
            for tile, stream_docs in tiles
            for link in chain(tile.inner_links(), tile.links_with(stream_docs))
        )
        return _to_record_batches(links, ["a", "b"])

    members = (
        _roles(held, visitors)
        .groupBy("tile", "doc_id")
        .agg(F.max("held").alias("held"))
    )
    return materialize(
        _partition_by_tile(members, texts).mapInArrow(generate_links, "a long, b long")
    )


def count_tile_links(
    held: DataFrame, visitors: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return partial ``n_links`` counts to be summed per ``doc_id``, with each match weighted by its ``copies``."""

    def generate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            count
            for tile, stream_docs in _iter_tiles(batches, similarity)
            for count in tile.link_counts(stream_docs)
        )
        return _to_record_batches(counts, ["doc_id", "n_links"])

    return _partition_by_tile(_roles(held, visitors).distinct(), texts).mapInArrow(
        generate_counts, "doc_id long, n_links long"
    )


class Tile:
    """An in-memory index of documents by their delta from the core, the shingles that most of them contain.

    The symmetric difference of two sets equals that of their deltas. Near duplicates have small deltas, so one cheap
    lookup gives a text's distance to every document in the tile.
    """

    def __init__(self, documents: Sequence[Document], similarity: Similarity):
        self._documents = documents
        self._similarity = similarity
        shingle_sets = [document.hashes for document in documents]
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        self._core = shingles[2 * counts > len(shingle_sets)]
        self._deviations = [
            np.setxor1d(hashes, self._core, assume_unique=True)
            for hashes in shingle_sets
        ]
        self._sizes = np.array([len(hashes) for hashes in shingle_sets])
        self._deviation_sizes = np.array([len(delta) for delta in self._deviations])
        delta_hashes = np.concatenate(self._deviations)
        order = np.argsort(delta_hashes)
        self._deviating = delta_hashes[order]
        self._owners = np.repeat(np.arange(len(shingle_sets)), self._deviation_sizes)[
            order
        ]
        self._components = np.arange(len(shingle_sets))

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the links among the build-side documents."""
        for index, document in enumerate(self._documents):
            candidates = self._near(self._sizes[index], self._deviations[index])
            yield from self._connect(document, candidates, self._components[index])

    def links_with(self, visitors: Iterable[Document]) -> Iterator[tuple[int, int]]:
        """Yield one link from each stream-side document to each of the tile's components in which it has a match."""
        for stream_doc in visitors:
            candidates = self._near(
                len(stream_doc.hashes),
                np.setxor1d(stream_doc.hashes, self._core, assume_unique=True),
            )
            yield from self._connect(stream_doc, candidates, None)

    def link_counts(self, visitors: Iterable[Document]) -> Iterator[tuple[int, int]]:
        """Yield per-document counts of the links between the stream side and the build side.

        To avoid double counting, a pair counts only when its larger document (by size, then id) is on the build side.
        """
        ids, copies = np.array(
            [(document.doc_id, document.copies) for document in self._documents]
        ).T
        totals = np.zeros(len(ids), np.int64)
        for stream_doc in visitors:
            size = len(stream_doc.hashes)
            matches = self._near(
                size, np.setxor1d(stream_doc.hashes, self._core, assume_unique=True)
            )
            larger_matches = matches[
                (self._sizes[matches] > size)
                | (self._sizes[matches] == size) & (ids[matches] > stream_doc.doc_id)
            ]
            totals[larger_matches] += stream_doc.copies
            yield stream_doc.doc_id, int(copies[larger_matches].sum())
        yield from zip(ids.tolist(), totals.tolist(), strict=True)

    def _near(self, size: int, delta: np.ndarray) -> np.ndarray:
        ends = np.searchsorted(self._deviating, delta, "right")
        counts = ends - np.searchsorted(self._deviating, delta)
        match_indices = np.repeat(ends - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        overlap_sizes = np.bincount(
            self._owners[match_indices], minlength=len(self._sizes)
        )
        distances = self._deviation_sizes + len(delta) - 2 * overlap_sizes
        return np.flatnonzero(self._similarity.links(self._sizes + size, distances))

    def _connect(
        self, document: Document, candidates: np.ndarray, component: int | None
    ) -> Iterator[tuple[int, int]]:
        """Yield links and merge their components, verifying each on the actual shingles because hashes can collide."""
        shingles = None
        while len(candidates := candidates[self._components[candidates] != component]):
            (candidate_id, candidate_text, *_), candidate_component = (
                self._documents[candidates[0]],
                self._components[candidates[0]],
            )
            candidates = candidates[1:]
            shingles = shingles or self._similarity.shingles(document.text)
            candidate_shingles = self._similarity.shingles(candidate_text)
            if self._similarity.links(
                len(shingles) + len(candidate_shingles),
                len(shingles ^ candidate_shingles),
            ):
                component = candidate_component if component is None else component
                self._components[self._components == candidate_component] = component
                yield document.doc_id, candidate_id


def _roles(held: DataFrame, visitors: DataFrame) -> DataFrame:
    sides = ((held, True), (visitors, False))
    return union_by_name(
        df.select("tile", "doc_id", lit(is_build_side).alias("held"))
        for df, is_build_side in sides
    ).repartition("doc_id")


def _partition_by_tile(members: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        members.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("held"), "doc_id")
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple[Tile, Iterator[Document]]]:
    """Yield each tile in a partition with its stream-side iterator, which must be consumed before the next tile."""
    rows = chain.from_iterable(
        zip(
            batch["tile"].to_pylist(),
            batch["held"].to_pylist(),
            iter_documents(batch, similarity),
            strict=True,
        )
        for batch in split_text_batches(batches)
    )
    for _, tile_rows in groupby(rows, itemgetter(0)):
        sides = (
            map(itemgetter(2), side_rows)
            for _, side_rows in groupby(tile_rows, itemgetter(1))
        )
        yield Tile(list(next(sides)), similarity), next(sides, iter(()))


def _to_record_batches(
    pairs: Iterable[tuple[int, int]], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    for rows in batched(pairs, _LINKS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows, strict=True)), column_names)
