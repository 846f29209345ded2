"""Persistent search index for a corpus, with exact top-k BM25 retrieval.

Each input partition is split into shards, and each shard is stored as one Parquet row holding its documents, its
vocabulary, and a treap of impact scores. Building the shards therefore needs no shuffle, and frequent terms cannot
become hot keys. Search scans the shards without repartitioning them. Each task keeps a running top-k across its
shards, so later shards are mostly pruned and only the top-k results are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    asc,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnotnull,
    octet_length,
    size,
    struct,
)
from pyspark.sql.types import StructType

from caretally.filesystem import escape_glob
from caretally.llm.joins import semi_join, skew_join
from caretally.llm.query_blocks import search_in_blocks
from caretally.llm.search import treap
from caretally.llm.search.descent import TreapSearch, TopKResults
from caretally.llm.search.terms import Bm25, TermBatch, term_weight, extract_terms
from caretally.llm.tables import text_or_empty
from caretally.llm.workers import (
    ship_library,
    split_text_batches,
    prepare_texts_for_python,
)
from caretally.operators.ordering import top_per_group
from caretally.runtime import new_scratch_path

_SHARD_SCHEMA = (
    "documents int, doc_ids array<long>, terms array<string>, frequencies array<long>, impacts array<long>,"
    "cells binary"
)
# Each shard row is megabytes in size, so check the row group size after every row instead of every 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}
# Limit on (query terms traversed together) x (documents in the shard), which bounds the paths a task holds in memory.
_MAX_PATH_DOCUMENT_PAIRS = 1 << 22
_TERM_BYTES = 32


class SearchIndex(NamedTuple):
    """Sharded BM25 index that can be built once and reused for any number of query sets."""

    shards: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, scoring: Bm25 = Bm25(), path: str | None = None
    ) -> Self:
        """Index all terms in ``docs`` and write the index to a new directory, by default in shared scratch space.

        Texts are never truncated. Rows with no terms or a null ``doc_id`` are excluded from both the index and the
        corpus statistics. Rows are not deduplicated, so a duplicate is counted, and can be returned, twice. Empty
        input produces an empty index. Extra columns are ignored.
        """
        spark = docs.sparkSession
        texts = prepare_texts_for_python(docs).where(isnotnull("doc_id"))
        totals = (
            texts.mapInArrow(_count_documents_and_terms, "documents long, terms long")
            .groupBy()
            .sum()
            .first()
        )
        path = path or new_scratch_path(spark)
        shards = texts.mapInArrow(
            partial(_build_shards, scoring, *totals), _SHARD_SCHEMA
        )
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        ship_library(spark)
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(escape_glob(path)))

    def search(self, items: DataFrame, count: int = 10) -> DataFrame:
        """Return each item's top ``count`` positive-scoring documents as ``item_id``, ``rank``, ``doc_id``, ``score``.

        ``items`` must have ``item_id`` and ``text`` (of any length) and may be empty. Ties are broken by ascending
        ``doc_id``. Query terms are deduplicated per item. Rows with the same ``item_id``, including null, are merged
        into one query. Items with no indexed terms return no rows. Extra columns are ignored.
        """
        if count < 1:
            raise ValueError("A search must ask for a document at least.")
        hit_schema = (
            StructType([items.schema["item_id"]])
            .add("doc_id", "long")
            .add("score", "long")
        )

        def search_block(block: pa.Table) -> DataFrame:
            hits = self.shards.drop("frequencies").mapInArrow(
                partial(_search_shards, block, count), hit_schema
            )
            ranked = top_per_group(
                hits, ["item_id"], [desc("score"), asc("doc_id")], count
            )
            return ranked.select(
                "item_id", col("position").alias("rank"), "doc_id", "score"
            )

        query_bytes = octet_length(array_join("terms.term", "")) + _TERM_BYTES * (
            size("terms") + count
        )
        return search_in_blocks(
            self._weighted(items), "item_id", query_bytes, search_block
        )

    def _weighted(self, items: DataFrame) -> DataFrame:
        """Return one row per item with a ``terms`` array of its indexed terms and their IDF weights."""
        query_terms = items.select(
            "item_id", explode(extract_terms(text_or_empty())).alias("term")
        ).distinct()
        term_counts = query_terms.groupBy("term").agg(F.count("*").alias("uses"))
        doc_freqs = self.shards.select(
            inline(arrays_zip("terms", "frequencies")).alias("term", "frequency")
        )
        idf = term_weight(
            F.sum("frequency"), self.shards.agg(F.sum("documents")).first()[0] or 0
        )
        weights = (
            semi_join(doc_freqs, term_counts.select("term"))
            .groupBy("term")
            .agg(idf.alias("weight"))
        )
        weighted = skew_join(
            query_terms,
            weights.where("weight > 0").join(term_counts, "term"),
            ["term"],
            ["item_id"],
            "inner",
        )
        return weighted.groupBy("item_id").agg(
            collect_list(struct("term", "weight")).alias("terms")
        )


def _count_documents_and_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in split_text_batches(batches):
        counts = TermBatch(texts["text"]).counts
        yield pa.record_batch(
            {"documents": [np.count_nonzero(counts)], "terms": [counts.sum()]}
        )


def _build_shards(
    scoring: Bm25, documents: int, total_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in split_text_batches(batches):
        texts = texts.sort_by("doc_id")
        terms = TermBatch(texts["text"])
        doc_ids = texts["doc_id"].to_numpy()[terms.counts > 0]
        doc_lengths = terms.counts[terms.counts > 0]
        if len(doc_ids):
            norms = scoring.length_norms(doc_lengths, documents, total_terms)
            yield _build_shard(doc_ids, terms.encoded(), doc_lengths, scoring, norms)


def _build_shard(
    doc_ids: np.ndarray,
    terms: pa.DictionaryArray,
    doc_lengths: np.ndarray,
    scoring: Bm25,
    norms: np.ndarray,
) -> pa.RecordBatch:
    num_docs = len(doc_ids)
    posting_keys = terms.indices.to_numpy().astype(np.int64) * num_docs + np.repeat(
        np.arange(num_docs), doc_lengths
    )
    posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
    term_ids, doc_indices = np.divmod(posting_keys, num_docs)
    impacts = scoring.impacts(term_freqs, norms[doc_indices])
    unique_impacts = np.unique(impacts)

    # Sort rows by descending document frequency, then by first document, to cluster rare terms along diagonals.
    doc_freqs = np.bincount(term_ids)
    order = np.argsort(-doc_freqs, kind="stable")
    cells = treap.build(
        np.argsort(order)[term_ids],
        doc_indices,
        np.searchsorted(unique_impacts, impacts),
        num_docs,
    )
    arrays = (
        doc_ids,
        terms.dictionary.take(order).cast(pa.string()),
        doc_freqs[order],
        unique_impacts,
    )
    row = [
        pa.array([num_docs], pa.int32()),
        *(pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays),
        [cells],
    ]
    return pa.record_batch(
        row, ["documents", "doc_ids", "terms", "frequencies", "impacts", "cells"]
    )


def _search_shards(
    items: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_terms = items["terms"].combine_chunks()
    query_ids = query_terms.value_parent_indices().to_numpy()
    terms = query_terms.flatten().field("term").dictionary_encode()
    weights = query_terms.flatten().field("weight").to_numpy()
    top_k = TopKResults(len(items), count)
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        doc_ids = shard["doc_ids"].values.to_numpy()
        impacts = shard["impacts"].values.to_numpy()
        tree = treap.Treap.unpack(
            shard["cells"].as_py(), len(shard["terms"]), len(doc_ids)
        )
        term_rows = _lookup_term_rows(terms, shard["terms"].values)
        matched = np.flatnonzero(term_rows >= 0)
        # Split only at query boundaries, because all terms of a query must be traversed together.
        starts = np.searchsorted(
            query_ids[matched],
            query_ids[matched][:: _MAX_PATH_DOCUMENT_PAIRS // len(doc_ids)],
        )
        for group in np.split(matched, np.unique(starts))[1:]:
            TreapSearch(
                tree,
                doc_ids,
                impacts,
                query_ids[group],
                term_rows[group],
                weights[group],
            ).improve(top_k)

    hit_mask = top_k.scores > 0
    item_ids = items["item_id"].combine_chunks().take(np.nonzero(hit_mask)[0])
    yield pa.record_batch(
        {
            "item_id": item_ids,
            "doc_id": top_k.doc_ids[hit_mask],
            "score": top_k.scores[hit_mask],
        }
    )


def _lookup_term_rows(terms: pa.DictionaryArray, shard_terms: pa.Array) -> np.ndarray:
    """Return each term's index in ``shard_terms``, or -1 if it is absent."""
    term_ids = pc.index_in(shard_terms, terms.dictionary).fill_null(-1).to_numpy()
    rows = np.full(len(terms.dictionary), -1, np.int32)
    rows[term_ids[term_ids >= 0]] = np.flatnonzero(term_ids >= 0)
    return rows[terms.indices.to_numpy()]
