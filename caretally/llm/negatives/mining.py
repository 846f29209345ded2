"""Mine hard negatives: rows with a different label that score almost as high against an anchor as one of its positives.

Anchors are sorted to co-locate similar ones, then grouped into spanning trees of bounded size. Each block of trees
scans the candidates twice: once for the positives, and once for the negatives in the score windows below them. The
candidates are never shuffled, so neither a frequent label nor a heavily duplicated vector causes skew: each task emits
only its top-k rows per window.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    desc,
    octet_length,
    size,
    transform,
)

from caretally.llm.negatives.trees import (
    Anchor,
    ScoreWindow,
    fill_windows,
    build_spanning_tree,
)
from caretally.llm.negatives.vectors import quantise_batches
from caretally.llm.query_blocks import search_in_blocks
from caretally.llm.workers import ship_library
from caretally.operators.ordering import top_per_group

# Together these limit a task's memory for score intervals, at 16 bytes per anchor-candidate pair.
_TREE_ANCHORS, _CANDIDATES_AT_ONCE = 512, 10_000
# Within a label, anchors are sorted by the signs of this many leading components.
_SORT_KEY_SIGN_BITS = 16
_WINDOW_BYTES = 128
_SCORE_LIMITS = np.iinfo(np.int64)

_TREE_SCHEMA = "ids array<long>, labels array<string>, components array<double>, parents array<long>, distances array<double>"
_WINDOW_KEY_COLUMNS = ["tree", "place", "window"]
_RESULT_COLUMNS = [
    *_WINDOW_KEY_COLUMNS,
    "anchor_id",
    "positive_id",
    "positive_score",
    "vec_id",
    "score",
]


class MiningConfig(NamedTuple):
    """Mining settings: the number of ``positives`` per anchor and of ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. Vector components are
    first quantised by multiplying by ``scale`` and rounding down. Keep ``max_percent`` below 100 to exclude the
    negatives that are most likely to be mislabelled positives.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def window_below(self, positive_score: int) -> ScoreWindow:
        """Return the hard negative score window for a positive. The range is empty if its score is below zero."""
        low = -(-self.min_percent * positive_score // 100)
        high = self.max_percent * positive_score // 100
        return ScoreWindow(low, high, self.negatives)


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs need ``vec_id``, ``label`` and ``embedding``. Candidates are scored by inner product with the anchor and
    ranked by descending score, then ascending id. An anchor's positives are the top candidates with the same label and
    a different id. The result is exact. If anchors are far apart, nothing is pruned and every pair is scored once.

    A row is skipped if its id, label or vector is null, or if a component is null, non-finite or large enough that a
    score could overflow 64 bits. Vectors may have any length; shorter ones are treated as zero-padded. Rows are not
    deduplicated: a duplicate candidate can be returned twice, and a duplicate anchor produces its results twice.
    Either input may be empty. Other columns are ignored.
    """
    if (
        min(mining.positives, mining.negatives) < 1
        or not 0 <= mining.min_percent < mining.max_percent
    ):
        raise ValueError(
            "Ask for a positive and a negative at least, and for a range of shares that is not empty."
        )
    ship_library(candidates.sparkSession)
    candidates = _select_labelled_vectors(candidates)

    def find_top_k(trees: pa.Table, positives: pa.Table | None, k: int) -> DataFrame:
        partition_top_k = candidates.mapInArrow(
            partial(_scan_candidates, mining, trees, positives),
            " long, ".join(_RESULT_COLUMNS) + " long",
        )
        return top_per_group(
            partition_top_k, _WINDOW_KEY_COLUMNS, [desc("score"), asc("vec_id")], k
        )

    def mine_block(trees: pa.Table) -> DataFrame:
        positives = (
            find_top_k(trees, None, mining.positives)
            .select("tree", "place", "vec_id", "score")
            .toArrow()
        )
        return find_top_k(trees, positives, mining.negatives).select(
            "anchor_id",
            "positive_id",
            col("position").alias("rank"),
            col("vec_id").alias("negative_id"),
            "positive_score",
            col("score").alias("negative_score"),
        )

    label_bytes = octet_length(array_join("labels", ""))
    tree_bytes = (
        label_bytes
        + 8 * size("components").cast("long")
        + _WINDOW_BYTES * mining.positives * size("ids")
    )
    return search_in_blocks(
        _build_spanning_trees(_select_labelled_vectors(anchors), mining.scale),
        "ids",
        tree_bytes,
        mine_block,
    )


def _select_labelled_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        col("vec_id").cast("long"), col("label").cast("string"), "embedding"
    ).dropna()


def _build_spanning_trees(anchors: DataFrame, scale: int) -> DataFrame:
    """Group similar anchors into spanning trees and return one row per tree."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in quantise_batches(batches, scale, _TREE_ANCHORS):
            order, parents, distances = build_spanning_tree(group)
            fields = (
                group.ids[order],
                group.labels.take(order),
                group.values[order].ravel(),
                parents,
                distances,
            )
            row = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in fields
            ]
            yield pa.record_batch(
                row, ["ids", "labels", "components", "parents", "distances"]
            )

    sort_keys = [
        "label",
        transform(F.slice("embedding", 1, _SORT_KEY_SIGN_BITS), lambda x: x > 0),
        "vec_id",
    ]
    return anchors.orderBy(*sort_keys).mapInArrow(build_trees, _TREE_SCHEMA)


def _scan_candidates(
    mining: MiningConfig,
    trees: pa.Table,
    positives: pa.Table | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top candidates per window: positives if ``positives`` is None, otherwise their negatives."""
    labels = pc.unique(pc.list_flatten(trees["labels"]))
    forest = [_deserialize_anchors(tree, labels) for tree in trees.to_struct_array()]
    windows = [[[] for _ in tree] for tree in forest]
    window_entries = []
    for tree, anchor_index, positive_id, positive_score, window in _iter_windows(
        mining, forest, positives
    ):
        window_key = tree, anchor_index, len(windows[tree][anchor_index])
        window_entries.append(
            (
                (
                    *window_key,
                    forest[tree][anchor_index].vec_id,
                    positive_id,
                    positive_score,
                ),
                window,
            )
        )
        windows[tree][anchor_index].append(window)

    for candidates in quantise_batches(batches, mining.scale, _CANDIDATES_AT_ONCE):
        label_codes = pc.index_in(candidates.labels, labels).fill_null(-1).to_numpy()
        for tree, tree_windows in zip(forest, windows):
            fill_windows(
                tree,
                tree_windows,
                candidates,
                label_codes,
                same_label=positives is None,
            )

    if window_entries:
        metadata, filled_windows = zip(*window_entries)
        row_metadata = np.repeat(
            metadata, [len(window.ids) for window in filled_windows], axis=0
        )
        ids, scores = (
            np.concatenate(arrays)
            for arrays in zip(
                *((window.ids, window.scores) for window in filled_windows)
            )
        )
        yield pa.record_batch([*row_metadata.T, ids, scores], _RESULT_COLUMNS)


def _iter_windows(
    mining: MiningConfig, forest: list[list[Anchor]], positives: pa.Table | None
) -> Iterator[tuple]:
    """Yield ``(tree_index, anchor_index, positive_id, positive_score, window)`` for each score window."""
    if positives is None:
        for tree_index, tree in enumerate(forest):
            for anchor_index in range(len(tree)):
                yield tree_index, anchor_index, 0, 0, ScoreWindow(
                    _SCORE_LIMITS.min, _SCORE_LIMITS.max, mining.positives
                )
    else:
        for tree, anchor_index, vec_id, score in zip(*positives.to_pydict().values()):
            yield tree, anchor_index, vec_id, score, mining.window_below(score)


def _deserialize_anchors(tree: pa.StructScalar, labels: pa.Array) -> list[Anchor]:
    ids = tree["ids"].as_py()
    label_codes = pc.index_in(tree["labels"].values, labels).to_pylist()
    vectors = np.split(tree["components"].values.to_numpy(), len(ids))
    return list(
        map(
            Anchor,
            ids,
            label_codes,
            vectors,
            tree["parents"].as_py(),
            tree["distances"].as_py(),
        )
    )
