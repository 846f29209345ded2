"""K2-treap (Brisaboa, de Bernardo, Konow, Navarro and Seco, 2016) with K = 2.

A K2-treap is a quadtree over a grid of weighted points. Each cell (tree node) stores its maximum-weight point, which
is excluded from its children, so there is one cell per point and empty regions use no space. A cell consists of a
4-bit mask of non-empty quadrants, its point's relative coordinates, and the weight delta from its parent. Cells are
stored in level order without pointers: a child is located by counting the preceding set bits (a rank query).

Grids have far more rows than columns, so each is stored as a stack of square treaps whose roots are the first cells.
"""

from typing import Self

import numpy as np
import pyarrow as pa

_POSITION_BITS = 32
_CELL_DTYPE = np.dtype(
    [("quadrants", "u1"), ("row", "<u4"), ("column", "<u4"), ("drop", "<u4")]
)


class Treap:
    """K2-treap over square tiles of side ``2**height``. Methods are vectorized over arrays of cell indices."""

    def __init__(self, cells: np.ndarray, rows: int, columns: int):
        self.height = _height(columns)
        self._quadrants, self._row, self._column, self._drop = (
            cells[name].astype(np.int32) for name in _CELL_DTYPE.names
        )
        child_counts = np.bitwise_count(self._quadrants)
        num_roots = ((rows - 1) >> self.height) + 1
        self._first_child = (
            num_roots + np.cumsum(child_counts, dtype=np.int32) - child_counts
        )

    @classmethod
    def unpack(cls, packed: bytes, rows: int, columns: int) -> Self:
        """Deserialize the output of ``build`` for a grid of the given shape."""
        byte_planes = np.frombuffer(
            pa.input_stream(pa.py_buffer(packed), "zstd").read(), np.uint8
        )
        return cls(
            byte_planes.reshape(_CELL_DTYPE.itemsize, -1)
            .T.copy()
            .view(_CELL_DTYPE)
            .ravel(),
            rows,
            columns,
        )

    def roots(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's root cell and that cell's maximum weight."""
        cells = rows >> self.height
        return cells, self._drop[cells]

    def holds_row(
        self, cells: np.ndarray, side_lengths: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return whether each cell's point is in the given row, which must intersect the cell."""
        return self._row[cells] == rows & (side_lengths - 1)

    def columns(self, cells: np.ndarray) -> np.ndarray:
        """Return the column of each cell's point, relative to the cell's left edge."""
        return self._column[cells]

    def children(
        self, cells: np.ndarray, maxima: np.ndarray, quadrants: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return whether each cell has a child in a quadrant (0-3, row-major) and, if so, its index and max weight."""
        child_mask = self._quadrants[cells]
        bit = 1 << quadrants
        children = self._first_child[cells] + np.bitwise_count(child_mask & (bit - 1))
        return (
            (child_mask & bit) != 0,
            children,
            maxima - self._drop.take(children, mode="clip"),
        )


def build(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
) -> bytes:
    """Build and serialize a treap for a grid with ``width`` columns.

    Points must be distinct, the grid must have no empty rows, and values must fit in 31 bits.
    """
    height = _height(width)
    codes = _z_order(rows, columns, height)
    order = np.argsort(codes)
    # Pack each point's index into the low bits so that one reduction gives both the max and the argmax.
    codes = codes[order]
    points = values[order].astype(np.int64) << _POSITION_BITS | order

    levels = []
    parent_codes = None
    parent_values = None
    for cell_height in range(height, -1, -1):
        cell_codes = codes >> 2 * cell_height
        starts = np.flatnonzero(np.diff(cell_codes, prepend=-1))
        max_points = np.maximum.reduceat(points, starts)
        cell_codes, (cell_values, indices) = cell_codes[starts], np.divmod(
            max_points, 1 << _POSITION_BITS
        )

        cells = np.zeros(len(starts), _CELL_DTYPE)
        cells["row"], cells["column"] = rows[indices] % (1 << cell_height), columns[
            indices
        ] % (1 << cell_height)
        if levels:
            parents = np.searchsorted(parent_codes, cell_codes >> 2)
            levels[-1]["quadrants"] = np.bincount(
                parents, 1 << (cell_codes & 3), len(parent_codes)
            )
        cells["drop"] = parent_values[parents] - cell_values if levels else cell_values
        levels.append(cells)

        remaining = points != np.repeat(max_points, np.diff(starts, append=len(points)))
        codes = codes[remaining]
        points = points[remaining]
        parent_codes = cell_codes
        parent_values = cell_values

    # Most offsets and deltas are small, so their high bytes are zero and compress well when split into byte planes.
    byte_planes = (
        np.concatenate(levels).view(np.uint8).reshape(-1, _CELL_DTYPE.itemsize).T
    )
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _height(columns: int) -> int:
    """Return the tree height, at least 1 so that even a single-column grid can be split into quadrants."""
    return max((columns - 1).bit_length(), 1)


def _z_order(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Return each point's Z-order (Morton) code: its tile index followed by two quadrant bits per level."""
    coords = np.arange(1 << height)
    spread_bits = sum(
        ((coords >> bit & 1) << 2 * bit for bit in range(height)), np.zeros_like(coords)
    )
    tiles, row_offsets = np.divmod(rows.astype(np.int64), 1 << height)
    return tiles << 2 * height | spread_bits[row_offsets] << 1 | spread_bits[columns]
