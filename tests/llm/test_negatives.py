"""Test hard-negative mining against a brute-force reference, and check candidate pruning for nearby anchors."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from caretally.llm.joins import BROADCAST_BYTES
from caretally.llm.negatives.mining import MiningConfig, mine_hard_negatives
from caretally.llm.negatives.trees import (
    Anchor,
    ScoreWindow,
    fill_windows,
    build_spanning_tree,
)
from caretally.llm.negatives.vectors import Vectors, quantise_batches
from tests.support.comparing import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_hard_negatives(anchors, candidates, config=MiningConfig()):
    def quantise_valid_rows(rows):
        return [
            (vec_id, label, [math.floor(config.scale * x) for x in vector])
            for vec_id, label, vector in rows
            if None not in (vec_id, label, vector)
            and all(x is not None and abs(x) < 1e20 for x in vector)
        ]

    valid_candidates = quantise_valid_rows(candidates)
    for anchor_id, anchor_label, anchor in quantise_valid_rows(anchors):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), id_, label)
            for id_, label, vector in valid_candidates
        )
        positives = [
            (-negated_score, vec_id)
            for negated_score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (-negated_score, vec_id)
            for negated_score, vec_id, label in ranked
            if label != anchor_label
        ]
        for positive_score, positive_id in positives[: config.positives]:
            hard_negatives = [
                row
                for row in negatives
                if config.min_percent * positive_score
                <= 100 * row[0]
                <= config.max_percent * positive_score
            ]
            for rank, (score, negative_id) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def run_negative_mining(table, anchors, candidates, config=MiningConfig()):
    return mine_hard_negatives(
        table(anchors, VECTORS_SCHEMA),
        table(candidates, VECTORS_SCHEMA).repartition(3),
        config,
    )


def generate_clustered_vectors(rng, count, spread):
    centroids = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    vectors = (
        [x + rng.gauss(0, spread) for x in rng.choice(centroids)] for _ in range(count)
    )
    return [
        (vec_id, rng.choice([0, 0, 1, 2]), vector)
        for vec_id, vector in enumerate(vectors, -count // 2)
    ]


@pytest.mark.parametrize(
    "spread", [0, 0.01, 1], ids=["copies", "tight clusters", "scattered"]
)
def test_edge_case_rows_and_ties_match_brute_force(table, configure, spread):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rows = generate_clustered_vectors(random.Random(0), 600, spread)
    vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e300],
        [2.0, -1.0],
        [0.5] * 3_000,
    ]
    edge_cases = [
        (None, 0, [1.0] * 6),
        (900, None, [1.0] * 6),
        (901, 77, [1.0] * 6),
        *rows[:2] * 2,
    ]
    edge_cases += [
        (1_000 + 2 * n + label, label, vector)
        for n, vector in enumerate(vectors)
        for label in (0, 1)
    ]
    anchors = rows[::10] + edge_cases
    candidates = rows + edge_cases
    expected = list(brute_force_hard_negatives(anchors, candidates))
    assert len(expected) > 1_000
    assert_rows_equal(run_negative_mining(table, anchors, candidates), expected)


def test_multiple_anchor_blocks_with_custom_config_match_brute_force(table, configure):
    configure(
        {BROADCAST_BYTES: "8000", "spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    )
    rows = generate_clustered_vectors(random.Random(1), 300, 0.2)
    config = MiningConfig(2, 3, min_percent=50, max_percent=95, scale=16)
    assert_rows_equal(
        run_negative_mining(table, rows[::5], rows, config),
        brute_force_hard_negatives(rows[::5], rows, config),
    )


def test_score_window_is_inclusive_and_empty_when_positive_scores_below_zero(table):
    rows = [(0, 0, [1.0]), (1, 0, [100.0]), (2, 0, [-10.0])]
    rows += [
        (vec_id, 1, [float(x)])
        for vec_id, x in enumerate([101, 100, 80, 80, 79, -9, -10], 3)
    ]
    expected = [(0, 1, 1, 4, 100, 100), (0, 1, 2, 5, 100, 80), (0, 1, 3, 6, 100, 80)]
    assert_rows_equal(
        run_negative_mining(table, rows[:1], rows, MiningConfig(scale=1)), expected
    )


def test_scores_beyond_double_precision_are_exact(table):
    rows = [(vec_id, vec_id % 2, [2e9, vec_id + 1.0]) for vec_id in range(12)]
    assert_rows_equal(
        run_negative_mining(table, rows, rows, MiningConfig(scale=1)),
        brute_force_hard_negatives(rows, rows, MiningConfig(scale=1)),
    )


def test_empty_anchors_or_candidates_return_no_rows(table):
    rows = generate_clustered_vectors(random.Random(2), 10, 1)
    assert (
        run_negative_mining(table, [], rows).isEmpty()
        and run_negative_mining(table, rows, []).isEmpty()
    )


def test_oversized_vector_does_not_pad_entire_batch():
    embeddings = [[1.0] * (1_000_000 if vec_id == 77 else 2) for vec_id in range(5_000)]
    batch = pa.record_batch(
        {"vec_id": range(5_000), "label": ["a"] * 5_000, "embedding": embeddings}
    )
    chunks = list(quantise_batches([batch], scale=1, max_rows=1_000))
    assert [vec_id for chunk in chunks for vec_id in chunk.ids] == list(range(5_000))
    assert all(
        len(chunk.ids) <= 1_000 and chunk.values.nbytes <= 32 << 20 for chunk in chunks
    )


def test_nearby_anchors_prune_candidates_without_losing_recall():
    def make_vectors(values):
        return Vectors(
            np.arange(len(values)), None, values, np.linalg.norm(values, axis=1)
        )

    rng = np.random.default_rng(3)
    candidates = make_vectors(np.floor(rng.normal(0, 100, (5_000, 16))))
    anchors = make_vectors(
        np.floor(
            np.tile(rng.normal(0, 100, (4, 16)), (50, 1)) + rng.normal(0, 1, (200, 16))
        )
    )
    order, parents, distances = build_spanning_tree(anchors)
    assert (
        sorted(order) == list(range(200))
        and all(parents < np.arange(200))
        and sum(distances[1:] > 50) == 3
    )

    tree = [
        Anchor(-1, 0, anchors.values[row], *edge)
        for row, *edge in zip(order, parents, distances)
    ]
    windows = [[ScoreWindow(80_000, 100_000, 5)] for _ in tree]
    assert (
        fill_windows(tree, windows, candidates, np.ones(5_000), same_label=False)
        < 200 * 5_000 / 10
    )
    for anchor, (window,) in zip(tree, windows):
        scores_in_window = [
            score
            for score in candidates.values @ anchor.vector
            if 80_000 <= score <= 100_000
        ]
        assert list(window.scores) == sorted(scores_in_window, reverse=True)[:5]
