"""Compute one tile of the product of the incidence matrix and its transpose within a single task.

A tile is a table with ``doc_id``, ``shingles`` and the flags ``is_left`` and ``is_right``, which indicate
the operand each row belongs to. In a diagonal tile, every row belongs to both.
"""

import numpy as np
import pyarrow as pa

from spokehouse.llm.segments import (
    segment_offsets,
    segment_ids,
    positions_in_segment,
    slices_by_weight,
)

_PAIRS_PER_BATCH = 2_000_000
_PANEL_COLUMNS = 2048
# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256


def _sparse_product(left: np.ndarray, right: np.ndarray, overlaps: np.ndarray) -> None:
    """Increment ``overlaps`` for each pair of left and right (column, row) entries that share a column."""
    starts, stops = (
        np.searchsorted(right[0], left[0], side) for side in ("left", "right")
    )
    for batch in slices_by_weight(stops - starts, _PAIRS_PER_BATCH):
        match_counts = stops[batch] - starts[batch]
        flat_indices = np.repeat(left[1, batch] * overlaps.shape[1], match_counts)
        flat_indices += right[
            1,
            np.repeat(starts[batch], match_counts) + positions_in_segment(match_counts),
        ]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )


def _dense_product(left: np.ndarray, right: np.ndarray, overlaps: np.ndarray) -> None:
    """Add the product to ``overlaps`` one dense column panel at a time. Columns must be numbered from 0."""

    def build_panel(
        entries: np.ndarray, num_rows: int, start: int, width: int
    ) -> np.ndarray:
        columns, rows = entries[
            :, slice(*np.searchsorted(entries[0], [start, start + width]))
        ]
        panel = np.zeros((num_rows, width), np.float32)
        panel[rows, columns - start] = 1
        return panel

    num_columns = left[0].max(initial=-1) + 1
    for start in range(0, num_columns, _PANEL_COLUMNS):
        width = min(_PANEL_COLUMNS, num_columns - start)
        product = (
            build_panel(left, overlaps.shape[0], start, width)
            @ build_panel(right, overlaps.shape[1], start, width).T
        )
        overlaps += product.astype(np.int64)


def overlap_counts(
    shingles: np.ndarray, sizes: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right rows."""
    order = np.argsort(shingles)
    rows = segment_ids(sizes)[order]
    columns = segment_offsets(np.diff(shingles[order]) != 0)
    operands = [
        np.stack([columns, segment_offsets(side)[rows]])[:, side[rows]]
        for side in (is_left, is_right)
    ]
    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    pair_counts = np.multiply(
        *(np.bincount(entries[0], minlength=columns[-1] + 1) for entries in operands)
    )
    is_dense = pair_counts > _DENSITY_THRESHOLD * overlaps.size
    for multiply, column_mask in (
        (_dense_product, is_dense),
        (_sparse_product, (pair_counts > 0) & ~is_dense),
    ):
        column_ids = segment_offsets(column_mask)
        multiply(
            *(
                np.stack([column_ids[column], row])[:, column_mask[column]]
                for column, row in operands
            ),
            overlaps,
        )
    return overlaps


def _links(
    tile: pa.Table, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlap counts of the pairs that meet the Jaccard similarity threshold."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy()
    overlaps = overlap_counts(shingles.flatten().to_numpy(), sizes, is_left, is_right)
    matches = np.nonzero(
        (100 + threshold_pct) * overlaps
        >= threshold_pct * (sizes[is_left, None] + sizes[is_right])
    )
    left = np.flatnonzero(is_left)[matches[0]]
    right = np.flatnonzero(is_right)[matches[1]]
    is_redundant = is_right[left] & (left >= right)
    return left[~is_redundant], right[~is_redundant], overlaps[matches][~is_redundant]


def tile_links(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each similar pair in the tile once, as ``doc_id``, the larger ``other_id`` and their ``overlap``."""
    left, right, overlaps = _links(tile, threshold_pct)
    pairs = np.sort(tile["doc_id"].to_numpy()[[left, right]], axis=0)
    return pa.table({"doc_id": pairs[0], "other_id": pairs[1], "overlap": overlaps})


def tile_forest(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Map each non-root document to the ``root`` of its connected component in the tile, preferring pivots as roots."""
    tile = tile.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
    left, right, _ = _links(tile, threshold_pct)
    roots = np.arange(len(tile))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    doc_ids = tile["doc_id"].to_numpy()
    return pa.table({"doc_id": doc_ids, "root": doc_ids[roots]}).filter(
        doc_ids != doc_ids[roots]
    )
