"""Cluster documents that are directly or transitively linked by the Jaccard similarity of their shingles.

1. Deduplicate identical texts, keeping one representative of each.
2. Find the documents that may have a match, using only segment subsets (the cheap half of the index).
3. Verify those candidates grouped by anchor, which connects a dense cluster of any size in linear time.
4. Build the full index, including one-deletion neighbourhoods, for documents that still share an inverted list with
   another component, and verify every cross-component candidate pair.

No step loses a candidate. Only the last can scale superlinearly: when many documents are similar but fall just below
the threshold, each of their tiles must be compared with the others.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    sha2,
    unhex,
    when,
)

from caretally.llm.joins import (
    semi_join,
    skew_join,
    materialize_with_broadcast_hint,
    materialize,
    anti_join,
)
from caretally.llm.near_duplicates.lists import build_candidate_lists
from caretally.llm.near_duplicates.similarity import Similarity
from caretally.llm.near_duplicates.tiles import (
    TILE_SHINGLES,
    count_tile_links,
    assign_tiles,
    split_skewed_tiles,
    find_verified_links,
)
from caretally.llm.workers import split_text_batches, prepare_texts_for_python
from caretally.operators.components import connected_components, with_component
from caretally.runtime import materialize_as_table, task_count


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    A text that is null or has no words has no shingles and forms its own component. Texts are never truncated, and
    the similarity threshold is inclusive. Rows that share an id are treated as one document with the links of all
    its texts. A row with a null id has no links and a null component. Empty input returns no rows. Other columns
    are ignored.
    """

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [
                len(hashes)
                for batch in batches
                for hashes in similarity.hashed_shingles(batch["text"])
            ],
            pa.int64(),
        )

    texts = prepare_texts_for_python(docs)
    shingle_counts = texts.select("doc_id", count_shingles("text").alias("n_shingles"))
    clustered = shingle_counts.join(
        materialize_with_broadcast_hint(
            _find_non_canonical_docs(texts, similarity, tile_shingles)
        ),
        "doc_id",
        "left",
    )
    return clustered.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep only the rows of the document with the smallest id in each component, preserving all columns."""
    return anti_join(
        docs,
        _find_non_canonical_docs(
            prepare_texts_for_python(docs), similarity, TILE_SHINGLES
        ).select("doc_id"),
    )


def count_links(
    docs: DataFrame, similarity: Similarity, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other documents directly linked to it.

    Unlike finding components, this compares every pair of distinct texts in a cluster, using their 64-bit shingle
    hashes. The pairs are still never materialized. Edge cases are handled as in ``find_near_duplicates``.
    """
    texts = prepare_texts_for_python(docs)
    distinct_texts, duplicates = _split_exact_duplicates(texts)
    duplicates = materialize(duplicates.distinct().toDF("doc_id", "original"))
    duplicate_counts = duplicates.groupBy(col("original").alias("doc_id")).agg(
        count("*").alias("uses")
    )

    candidates = materialize_with_broadcast_hint(
        _with_anchors(build_candidate_lists(distinct_texts, similarity, levels=1))
    )
    weighted_texts = (
        semi_join(distinct_texts, candidates.select("doc_id"))
        .distinct()
        .join(duplicate_counts, "doc_id", "left")
    )
    weighted_texts = materialize_as_table(
        weighted_texts.withColumn("copies", coalesce(col("uses") + 1, lit(1)))
    )
    singletons = candidates.withColumn("component", col("doc_id"))
    partial_counts = count_tile_links(
        *_across_components(weighted_texts, singletons, similarity, tile_shingles),
        weighted_texts,
        similarity
    )

    totals = materialize(
        partial_counts.union(duplicate_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    original_totals = duplicate_counts.join(totals, "doc_id").withColumnRenamed(
        "doc_id", "original"
    )
    duplicate_totals = skew_join(
        duplicates, original_totals, ["original"], ["doc_id"], "inner"
    ).select(*totals.columns)
    link_counts = (
        totals.union(duplicate_totals)
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return (
        texts.select("doc_id")
        .join(materialize_with_broadcast_hint(link_counts), "doc_id", "left")
        .fillna({"n_links": 0})
    )


def _find_non_canonical_docs(
    texts: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return the ``doc_id`` and ``component_id`` of every document whose component contains a smaller id."""
    distinct_texts, duplicate_links = _split_exact_duplicates(texts)
    links = duplicate_links.unionByName(
        _find_spanning_links(distinct_texts, similarity, tile_shingles)
    )
    node_components = materialize(connected_components(materialize(links)))
    canonical_ids = node_components.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("uses")
    )
    clustered = skew_join(
        node_components, canonical_ids, ["component"], ["node"], "inner"
    )
    return clustered.where(col("node") != col("component_id")).select(
        col("node").alias("doc_id"), "component_id"
    )


def _split_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per distinct non-blank text, and the links to it from its exact duplicates."""
    valid_texts = texts.where(
        isnotnull("doc_id") & col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    hashed_texts = valid_texts.withColumn("digest", unhex(sha2("text", 256)))
    digests = materialize(hashed_texts.select("doc_id", "digest"))
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("uses")
    )
    duplicates = skew_join(
        digests, originals.where(col("uses") > 1), ["digest"], ["doc_id"], "inner"
    )
    duplicates = duplicates.where(col("doc_id") != col("original"))
    distinct_texts = anti_join(
        hashed_texts, duplicates.select("doc_id", "digest"), reused=True
    )
    return distinct_texts.drop("digest"), duplicates.select("doc_id", "original").toDF(
        "a", "b"
    )


def _with_anchors(entries: DataFrame) -> DataFrame:
    """Return one row per document with its ``size`` and the most central ``anchor`` among its inverted lists."""
    return entries.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.max("anchor").doc_id.alias("anchor")
    )


def _find_spanning_links(
    texts: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    entries = build_candidate_lists(texts, similarity, levels=1)
    candidates = materialize_with_broadcast_hint(
        assign_tiles(_with_anchors(entries), ["anchor"], tile_shingles, spread=True)
    )
    texts = materialize_as_table(semi_join(texts, candidates.select("doc_id")))
    anchors = candidates.select("tile", col("anchor").alias("doc_id")).distinct()
    links = find_verified_links(candidates, anchors, texts, similarity)

    doc_components = materialize_with_broadcast_hint(
        with_component(candidates.drop("tile"), "doc_id", links)
    )
    entries = entries.select("key", "doc_id").join(doc_components, "doc_id")
    spans_components = F.min("component") < F.max("component")
    list_stats = entries.groupBy("key").agg(
        count("*").alias("uses"), spans_components.alias("open")
    )
    unresolved_ids = (
        skew_join(entries, list_stats.where("open"), ["key"], ["doc_id"], "inner")
        .select("doc_id")
        .distinct()
    )
    texts = materialize_as_table(semi_join(texts, unresolved_ids))
    if texts.isEmpty():
        return links
    build_side, stream_side = _across_components(
        texts, doc_components, similarity, tile_shingles
    )
    return links.unionByName(
        find_verified_links(build_side, stream_side, texts, similarity)
    )


def _across_components(
    texts: DataFrame,
    doc_components: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the build-side and stream-side tile assignments for comparing documents across components.

    Documents that probe the full index form the build side, and members of the probed lists form the stream side.
    A component that fills at least half a tile gets dedicated tiles, whose stream side omits its own members.
    """
    # Repartition across all tasks, because these signatures are many times larger than their texts.
    entries = build_candidate_lists(
        texts.repartition(task_count(texts.sparkSession), "doc_id"),
        similarity,
        levels=2,
    )
    probes = entries.where("probes").select("key", "doc_id")
    probing_docs = materialize(
        probes.select("doc_id").distinct().join(doc_components, "doc_id")
    )
    component_sizes = probing_docs.groupBy("component").agg(
        count("*").alias("uses"), F.sum("size").alias("shingles")
    )
    large_components = component_sizes.where(col("shingles") * 2 >= tile_shingles)
    probing_docs = skew_join(
        probing_docs, large_components, ["component"], ["doc_id"], "left"
    )
    is_large = isnotnull("uses")
    group_key = when(is_large, col("component")).otherwise(col("anchor"))
    doc_groups = probing_docs.select(
        "doc_id", "size", is_large.alias("is_component"), group_key.alias("home")
    )
    build_side = materialize_with_broadcast_hint(
        assign_tiles(doc_groups, ["is_component", "home"], tile_shingles)
    )

    tile_keys = (
        probes.join(build_side, "doc_id")
        .select("key", "tile", "is_component", "home")
        .distinct()
    )
    members = (
        entries.where("indexed").select("key", "doc_id").join(doc_components, "doc_id")
    )
    tile_routes = (
        members.groupBy("key", "component")
        .agg(count("*").alias("uses"))
        .join(tile_keys, "key")
    )
    tile_routes = tile_routes.where(
        ~col("is_component") | (col("home") != col("component"))
    ).drop("is_component", "home")
    return split_skewed_tiles(
        build_side,
        skew_join(members, tile_routes, ["key", "component"], ["doc_id"], "inner"),
        tile_shingles,
    )
