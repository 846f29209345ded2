"""Build the inverted lists of a corpus and use a cost model to select which lists each document probes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from caretally.llm.joins import skew_join, materialize
from caretally.llm.near_duplicates.signatures import Signatures, generate_signatures
from caretally.llm.near_duplicates.similarity import Similarity
from caretally.llm.workers import split_text_batches
from caretally.operators.frames import union_by_name
from caretally.runtime import materialize_as_table

# The two lowest bits of a key are reserved for flags: whether its row is indexed and whether it probes.
_INDEXED, _PROBING, _ROLE_BITS = 1, 2, 2
_BITS_PER_SHARED_KEY = 32
# 16 MiB. Beyond this cap, more shared keys mean more false positives reaching the subsequent join.
_MAX_BITMAP_WORDS = 1 << 21
# Lists for empty subsets contain unrelated documents, so they are a last resort regardless of length.
_EMPTY_SUBSET_COST = 1 << 40
_POSTINGS_SCHEMA = (
    "doc_id long, size long, key long, segment long, empty boolean, level long, indexed boolean, probe long,"
    "spare long, must_probe boolean"
)


def build_candidate_lists(
    texts: DataFrame, similarity: Similarity, levels: int
) -> DataFrame:
    """Return the entries of every inverted list that at least one document probes.

    For any matching pair of texts, one is guaranteed to probe a list that indexes the other.

    Each entry has the list's ``key``, a shingle set's ``doc_id`` and ``size``, and flags for whether it ``probes`` the
    list and is ``indexed`` in it. The list's ``anchor`` is the entry that overlaps most with other documents.
    """
    list_lengths = materialize(_shared_list_lengths(texts, similarity, levels))
    postings = materialize_as_table(
        _build_shared_postings(list_lengths, texts, similarity, levels)
    )
    postings_with_lengths = skew_join(
        postings.where("must_probe"), list_lengths, ["key"], ["doc_id"], "inner"
    )
    entries = materialize(_allocate_probe_levels(postings_with_lengths, levels))
    list_stats = entries.groupBy("key").agg(
        F.max("uses").alias("uses"),
        F.max(struct("centrality", "doc_id")).alias("anchor"),
        bool_or("probes").alias("probed"),
    )
    index_only_entries = postings.where("NOT must_probe").withColumn(
        "probes", lit(False)
    )
    probed_entries = skew_join(
        union_by_name([entries.drop("uses"), index_only_entries]),
        list_stats.where("probed"),
        ["key"],
        ["doc_id"],
        "inner",
    )
    return materialize(
        probed_entries.select("key", "doc_id", "size", "probes", "indexed", "anchor")
    )


def _iter_batch_signatures(
    batch: pa.RecordBatch, similarity: Similarity, levels: int
) -> Iterator[tuple[int, int, Signatures]]:
    for doc_id, shingles in zip(
        batch["doc_id"].to_pylist(),
        similarity.hashed_shingles(batch["text"]),
        strict=True,
    ):
        for signatures in generate_signatures(shingles, similarity, levels):
            yield doc_id, len(shingles), signatures


def _shared_list_lengths(
    texts: DataFrame, similarity: Similarity, levels: int
) -> DataFrame:
    """Count the ``members`` of each list that can produce a candidate pair. Only the keys are shuffled."""

    def encode_keys_with_roles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            groups = [
                group
                for _, _, group in _iter_batch_signatures(batch, similarity, levels)
            ]
            role_flags = [
                _INDEXED * group.indexed + _PROBING * (group.level > 0)
                for group in groups
            ]
            keys = (
                np.concatenate([group.key for group in groups]).view(np.int64)
                >> _ROLE_BITS
            )
            yield pa.record_batch(
                {
                    "code": keys << _ROLE_BITS
                    | np.repeat(role_flags, [len(group.key) for group in groups])
                }
            )

    encoded_keys = texts.select("doc_id", "text").mapInArrow(
        encode_keys_with_roles, "code long"
    )
    list_lengths = encoded_keys.groupBy(
        shiftright("code", _ROLE_BITS).alias("key")
    ).agg(
        count("*").alias("uses"),
        F.sum(col("code").bitwiseAND(_INDEXED)).alias("members"),
        bool_or(col("code").bitwiseAND(_PROBING) > 0).alias("can_be_probed"),
    )
    return list_lengths.where(
        (col("uses") > 1) & (col("members") > 0) & col("can_be_probed")
    ).drop("can_be_probed")


def _build_shared_postings(
    shared_keys: DataFrame, texts: DataFrame, similarity: Similarity, levels: int
) -> DataFrame:
    """Return all postings for shared keys, plus a few false positives from the bitmap filter.

    Most keys are unique to one document and are filtered out before the shuffle. A set is flagged ``must_probe``
    unless its spare levels cover all its shared lists, in which case it is only indexed in them.
    """
    num_words = min(
        shared_keys.count() * _BITS_PER_SHARED_KEY // 64 + 1, _MAX_BITMAP_WORDS
    )
    bit_index = pmod("key", lit(num_words * 64))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
    nonzero_words = (
        shared_keys.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(num_words, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap = texts.sparkSession.sparkContext.broadcast(bits)

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            doc_ids, sizes, groups = zip(
                *_iter_batch_signatures(batch, similarity, levels), strict=True
            )
            keys, segments, empty_flags, *group_fields = zip(*groups, strict=True)
            group_indices = np.repeat(np.arange(len(groups)), list(map(len, keys)))
            keys = np.concatenate(keys).view(np.int64) >> _ROLE_BITS
            bit_indices = keys % (num_words * 64)
            selected = np.flatnonzero(
                bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            level, indexed, probe, spare = map(np.array, group_fields)
            _, probe_indices = np.unique(probe, return_inverse=True)
            costly_levels = np.bincount(
                group_indices[selected], minlength=len(groups)
            ) * np.where(level, levels + 1 - level, 0)
            must_probe = (
                np.bincount(probe_indices, costly_levels)[probe_indices] > spare
            )
            selected = selected[(must_probe | indexed)[group_indices[selected]]]
            columns = [
                np.array(values)[group_indices[selected]]
                for values in (doc_ids, sizes, *group_fields, must_probe)
            ]
            columns[2:2] = (
                keys[selected],
                np.concatenate(segments)[selected],
                np.concatenate(empty_flags)[selected],
            )
            yield pa.record_batch(
                columns, ["doc_id", "size", *Signatures._fields, "must_probe"]
            )

    return texts.select("doc_id", "text").mapInArrow(
        generate_postings, _POSTINGS_SCHEMA
    )


def _allocate_probe_levels(postings: DataFrame, levels: int) -> DataFrame:
    """Select the lists to probe by skipping each probe's ``spare`` most expensive levels.

    A level's cost is the number of other documents in the segment's lists up to and including that level.
    """
    other_members = col("members") - col("indexed").cast("int")
    cost = when(
        (col("level") > 0) & (other_members > 0),
        other_members + col("empty").cast("long") * _EMPTY_SUBSET_COST,
    )
    is_indexed_subset = (col("level") == 1) & col("indexed") & ~col("empty")
    segments = (
        postings.repartition("doc_id")
        .groupBy("doc_id", "size", "probe", "spare", "segment")
        .agg(
            collect_set(
                struct(
                    "key", "uses", "level", "indexed", cost.otherwise(0).alias("cost")
                )
            ).alias("lists"),
            F.max(when(is_indexed_subset, other_members).otherwise(0)).alias("company"),
        )
    )
    step = col("step")
    lists_up_to_step = F.filter("lists", lambda entry: entry.level <= step)
    step_cost = aggregate(
        lists_up_to_step, lit(0).cast("long"), lambda acc, entry: acc + entry.cost
    )
    probe_window = Window.partitionBy("doc_id", "probe")
    ranked_steps = (
        segments.withColumn("step", explode(sequence(lit(1), lit(levels))))
        .withColumn(
            "rank",
            row_number().over(
                probe_window.orderBy(step_cost.desc(), step.desc(), "segment")
            ),
        )
        .withColumn("centrality", F.sum("company").over(probe_window))
    )
    lists_at_step = F.filter(
        "lists", lambda entry: greatest(entry.level, lit(1)) == step
    )
    entries = ranked_steps.select(
        "doc_id", "size", "centrality", "rank", "spare", inline(lists_at_step)
    )
    entries = entries.withColumn(
        "probes", (col("rank") > col("spare")) & (col("cost") > 0)
    )
    return entries.where("probes OR indexed").select(
        "key", "uses", "doc_id", "size", "centrality", "probes", "indexed"
    )
