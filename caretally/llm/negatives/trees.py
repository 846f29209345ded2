"""Score candidates along a spanning tree of anchors, pruning with score bounds.

By the Cauchy-Schwarz inequality, a candidate's scores against an anchor and its parent differ by at most the distance
between the two times the candidate's norm. A score interval for each candidate is therefore propagated down the tree.
It widens along each edge and collapses to a point wherever the candidate is scored. A candidate is scored only if its
interval overlaps one of the anchor's current score windows, so closer anchors allow more pruning.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from caretally.llm.negatives.vectors import Vectors

# Edge lengths are padded by this fraction of their endpoints' norms, which far exceeds float64 rounding error.
_MARGIN = 1e-9


class ScoreWindow:
    """The top ``size`` candidates with scores in ``[low, high]``, ordered by descending score, then ascending id."""

    __slots__ = ("low", "high", "scores", "ids", "_size")

    def __init__(self, low: int, high: int, size: int):
        self.low, self.high, self._size = low, high, size
        self.scores = self.ids = np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored candidates into the window. Once full, raise ``low`` to its lowest score to prune more."""
        if (in_range := (scores >= self.low) & (scores <= self.high)).any():
            scores = np.append(self.scores, scores[in_range])
            ids = np.append(self.ids, ids[in_range])
            top_indices = np.lexsort((ids, -scores))[: self._size]
            self.scores, self.ids = scores[top_indices], ids[top_indices]
            if len(top_indices) == self._size:
                self.low = int(self.scores[-1])


class Anchor(NamedTuple):
    """A spanning tree node. Trees are stored as lists with parents before children. The root's ``parent`` is -1."""

    vec_id: int
    label: int
    vector: np.ndarray
    parent: int
    distance: float


def build_spanning_tree(anchors: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a minimum spanning tree with Prim's algorithm.

    Return the row indices in insertion order, each node's parent position in that order, and the edge lengths.
    """
    values = anchors.values
    num_anchors = len(anchors.ids)
    squared_distances = (
        anchors.norms[:, None] ** 2 + anchors.norms**2 - 2 * values @ values.T
    )
    order = np.zeros(num_anchors, np.int64)
    parents = np.full(num_anchors, -1)
    unvisited = np.arange(num_anchors) > 0
    nearest = np.zeros(num_anchors, np.int64)
    min_costs = squared_distances[0].copy()
    for position in range(1, num_anchors):
        row = order[position] = np.where(unvisited, min_costs, np.inf).argmin()
        parents[position], unvisited[row] = nearest[row], False
        is_closer = squared_distances[row] < min_costs
        min_costs[is_closer], nearest[is_closer] = (
            squared_distances[row, is_closer],
            position,
        )
    parent_rows = order[parents]
    margins = _MARGIN * (anchors.norms[order] + anchors.norms[parent_rows])
    return (
        order,
        parents,
        np.linalg.norm(values[order] - values[parent_rows], axis=1) + margins,
    )


def fill_windows(
    tree: Sequence[Anchor],
    windows: Sequence[list[ScoreWindow]],
    candidates: Vectors,
    labels: np.ndarray,
    same_label: bool,
) -> int:
    """Update each anchor's windows with eligible candidates and return the number of scores computed.

    With ``same_label``, a candidate needs the anchor's label and a different id. Otherwise it needs a different label.
    """
    unbounded = np.full(len(labels), np.inf)
    intervals = {-1: (-unbounded, unbounded)}
    num_scored = 0
    last_child = {anchor.parent: position for position, anchor in enumerate(tree)}
    for position, (anchor, anchor_windows) in enumerate(zip(tree, windows)):
        lower, upper = (
            intervals.pop(anchor.parent)
            if last_child[anchor.parent] == position
            else intervals[anchor.parent]
        )
        max_score_delta = anchor.distance * candidates.norms
        lower = lower - max_score_delta
        upper = upper + max_score_delta

        overlaps_window = np.zeros(len(labels), bool)
        for window in anchor_windows:
            overlaps_window |= (upper >= window.low) & (lower <= window.high)
        matches_label = labels == anchor.label
        eligible = (
            matches_label & (candidates.ids != anchor.vec_id)
            if same_label
            else ~matches_label
        )
        if len(rows := np.flatnonzero(overlaps_window & eligible)):
            scores = lower[rows] = upper[rows] = candidates.scores(rows, anchor.vector)
            selected = np.flatnonzero(
                scores >= min(window.low for window in anchor_windows)
            )
            for window in anchor_windows:
                window.offer(scores[selected], candidates.ids[rows[selected]])
        num_scored += len(rows)
        if position in last_child:
            intervals[position] = lower, upper
    return num_scored
