"""Best-first top-k search of a treap, vectorised across queries.

Each query term follows its row of the term-document matrix. A query's paths descend together: they cover the same
document range, and the weighted sum of their cells' maxima is an upper bound on every score in it. The ranges with
the highest bounds are split in half first, and a range is pruned once it cannot beat the query's k-th best result.
For a single document, the bound equals its score.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from caretally.llm.search.treap import Treap

# The fraction and minimum number of a query's ranges to expand per step, to keep vectorised operations efficient.
_OPENED_SHARE, _OPENED_AT_LEAST = 0.25, 8


class TopKResults:
    """The running top-k documents per query, by descending score, then ascending id. Empty slots score zero."""

    def __init__(self, num_queries: int, count: int):
        self.scores = np.zeros((num_queries, count), np.int64)
        self.doc_ids = np.full((num_queries, count), np.iinfo(np.int64).min)

    def admit(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the documents that would outrank their query's k-th best result."""
        kth_scores = self.scores[queries, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (doc_ids < self.doc_ids[queries, -1])
        )

    def add(self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge scored documents into each query's top k."""
        updated_queries = np.unique(queries)
        count = self.scores.shape[1]
        queries = np.append(np.repeat(updated_queries, count), queries)
        scores = np.append(self.scores[updated_queries], scores)
        doc_ids = np.append(self.doc_ids[updated_queries], doc_ids)
        order = np.lexsort((doc_ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], updated_queries)[:, None] + np.arange(count)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_indices],
            doc_ids[top_indices],
        )


class _Ranges(NamedTuple):
    """A batch of column ranges, each belonging to one query, with their paths concatenated in term order.

    ``cell`` is a path's current position in the treap. If a cell's own point lies in the term's row, the point
    continues as an extra path for that term, with ``cell`` set to the bitwise complement of its column.
    """

    query: np.ndarray
    first: np.ndarray
    side: np.ndarray
    bound: np.ndarray
    paths: np.ndarray
    term: np.ndarray
    cell: np.ndarray
    maximum: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        path_mask = np.repeat(mask, self.paths)
        return _Ranges(
            *(field[mask] for field in self[:5]),
            *(field[path_mask] for field in self[5:])
        )


def _concat_ranges(parts: Iterable[_Ranges]) -> _Ranges:
    return _Ranges(*map(np.concatenate, zip(*parts)))


class TreapSearch(NamedTuple):
    """A search over a treap whose columns map to ascending ``doc_ids`` and whose values index into ``impacts``.

    ``queries``, ``rows`` and ``weights`` have one entry per query term, grouped by query.
    """

    treap: Treap
    doc_ids: np.ndarray
    impacts: np.ndarray
    queries: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def improve(self, top_k: TopKResults) -> None:
        """Update ``top_k`` in place with every qualifying document in this treap."""

        def can_enter_top_k(ranges: _Ranges) -> np.ndarray:
            return top_k.admit(ranges.query, ranges.bound, self.doc_ids[ranges.first])

        frontier = self._whole_rows()
        while len(frontier.query):
            expand_mask = _select_highest_bounds(frontier)
            halves = self._halves(frontier.where(expand_mask))
            is_hit = (halves.side == 1) & can_enter_top_k(halves)
            top_k.add(
                halves.query[is_hit],
                halves.bound[is_hit],
                self.doc_ids[halves.first[is_hit]],
            )
            unexpanded = frontier.where(~expand_mask & can_enter_top_k(frontier))
            frontier = _concat_ranges(
                [unexpanded, halves.where((halves.side > 1) & can_enter_top_k(halves))]
            )

    def _whole_rows(self) -> _Ranges:
        queries, range_ids = np.unique(self.queries, return_inverse=True)
        starts = np.zeros(len(queries), np.int32)
        widths = np.full(len(queries), 1 << self.treap.height, np.int32)
        terms = np.arange(len(self.rows), dtype=np.int32)
        return self._bounded(
            queries, starts, widths, range_ids, terms, *self.treap.roots(self.rows)
        )

    def _halves(self, ranges: _Ranges) -> _Ranges:
        range_ids, terms, cells, maxima = self._with_own_points(ranges)
        half_widths = ranges.side >> 1
        is_point = cells < 0
        path_half_widths = half_widths[range_ids]
        quadrant_offsets = (self.rows[terms] & path_half_widths != 0).astype(
            np.int32
        ) << 1
        point_is_right = ~cells & path_half_widths != 0
        parents = np.maximum(cells, 0)

        def build_half(is_right: bool) -> _Ranges:
            exists, children, child_maxima = self.treap.children(
                parents, maxima, quadrant_offsets + is_right
            )
            active_indices = np.flatnonzero(
                np.where(is_point, point_is_right == is_right, exists)
            )
            paths = (
                range_ids,
                terms,
                np.where(is_point, cells, children),
                np.where(is_point, maxima, child_maxima),
            )
            return self._bounded(
                ranges.query,
                ranges.first + half_widths * is_right,
                half_widths,
                *(field[active_indices] for field in paths)
            )

        return _concat_ranges(map(build_half, (False, True)))

    def _with_own_points(self, ranges: _Ranges) -> tuple[np.ndarray, ...]:
        """Return the paths with their range ids, inserting a cell's point before its path if it is in the term's row."""
        range_ids = np.repeat(np.arange(len(ranges.query)), ranges.paths)
        in_row = self.treap.holds_row(
            np.maximum(ranges.cell, 0), ranges.side[range_ids], self.rows[ranges.term]
        )
        match_indices = np.flatnonzero(in_row & (ranges.cell >= 0))
        columns = ranges.first[range_ids[match_indices]] + self.treap.columns(
            ranges.cell[match_indices]
        )
        paths = (range_ids, ranges.term, ranges.cell, ranges.maximum)
        points = (
            range_ids[match_indices],
            ranges.term[match_indices],
            ~columns,
            ranges.maximum[match_indices],
        )
        return tuple(
            np.insert(field, match_indices, values)
            for field, values in zip(paths, points)
        )

    def _bounded(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        range_ids: np.ndarray,
        *paths: np.ndarray
    ) -> _Ranges:
        """Return the ranges that have paths, with score bounds. Each term adds its weight times its maximum impact."""
        terms, _, maxima = paths
        is_range_start = np.diff(range_ids, prepend=-1) != 0
        range_offsets = np.flatnonzero(is_range_start)
        term_offsets = np.flatnonzero(
            is_range_start | (np.diff(terms, prepend=-1) != 0)
        )
        term_bounds = (
            self.weights[terms[term_offsets]]
            * self.impacts[np.maximum.reduceat(maxima, term_offsets)]
        )
        bounds = np.add.reduceat(
            term_bounds, np.flatnonzero(is_range_start[term_offsets])
        )
        nonempty_ids = range_ids[range_offsets]
        path_counts = np.diff(range_offsets, append=len(range_ids))
        return _Ranges(
            queries[nonempty_ids],
            starts[nonempty_ids],
            widths[nonempty_ids],
            bounds,
            path_counts,
            *paths
        )


def _select_highest_bounds(ranges: _Ranges) -> np.ndarray:
    order = np.lexsort((-ranges.bound, ranges.query))
    counts = np.bincount(ranges.query)
    expand_counts = np.maximum(counts * _OPENED_SHARE, _OPENED_AT_LEAST)
    mask = np.empty(len(order), bool)
    mask[order] = np.arange(len(order)) < np.repeat(
        np.cumsum(counts) - counts + expand_counts, counts
    )
    return mask
