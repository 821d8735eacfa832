"""Greedy non-maximum suppression of overlapping boxes, vectorised across cells."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from patchscout.kernels.pairing import equi_join_indices, positions_within_runs

PENDING, KEPT, OPEN, SUPPRESSED = range(4)

# Boxes resolved per cell in each step, highest ranked first. Bounds the number of candidate pairs.
BOXES_PER_STEP = 256

# Cells are batched into groups of about this many boxes, so the pair count does not grow with the number of cells.
BOXES_PER_GROUP = 2048

OverlapPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def over_half_of_union(
    shared: np.ndarray, area: np.ndarray, other_area: np.ndarray
) -> np.ndarray:
    """Return whether the intersection over union (IoU) of two boxes exceeds 0.5."""
    return shared > (area - shared) + (other_area - shared)


def over_half_of_smaller(
    shared: np.ndarray, area: np.ndarray, other_area: np.ndarray
) -> np.ndarray:
    """Return whether the intersection of two boxes covers more than half of the smaller one."""
    return shared > np.minimum(area, other_area) - shared


def non_max_suppression(boxes: np.ndarray, overlap_fn: OverlapPredicate) -> np.ndarray:
    """Return the status of each box, given records sorted by ``cell`` and then from highest to lowest rank.

    A box is suppressed if it overlaps a higher-ranked kept box. It is kept if it is already marked ``kept``,
    or if it is in its ``home`` cell and overlaps no higher-ranked unsuppressed box. All others stay open.
    """
    cell_starts = np.flatnonzero(np.diff(boxes["cell"])) + 1
    split_points = cell_starts[np.diff(cell_starts // BOXES_PER_GROUP, prepend=0) > 0]
    return np.concatenate(
        [_suppress_group(group, overlap_fn) for group in np.split(boxes, split_points)]
    )


def _suppress_group(boxes: np.ndarray, overlap_fn: OverlapPredicate) -> np.ndarray:
    status = np.where(boxes["kept"], KEPT, PENDING)
    if not len(boxes):
        return status
    sizes = np.array([boxes["template_width"], boxes["template_height"]], np.int64)
    starts = np.array([boxes["x"], boxes["y"]], np.int64)
    stops, areas = starts + sizes, sizes.prod(axis=0)
    cells = boxes["cell"].astype(np.int64) - boxes["cell"][0]
    box_indices, grid_keys = _covered_grid_keys(cells, starts, stops)
    steps = positions_within_runs(np.bincount(cells)) // BOXES_PER_STEP
    for step in range(steps.max() + 1):
        pending = (steps == step) & (status == PENDING)
        is_query = pending[box_indices]
        is_candidate = ((steps <= step) & (status != SUPPRESSED))[box_indices]
        query_idx, candidate_idx = equi_join_indices(
            grid_keys[is_query], grid_keys[is_candidate]
        )
        weaker = box_indices[is_query][query_idx]
        stronger = box_indices[is_candidate][candidate_idx]
        weaker, stronger = weaker[stronger < weaker], stronger[stronger < weaker]
        sides = np.minimum(stops[:, weaker], stops[:, stronger]) - np.maximum(
            starts[:, weaker], starts[:, stronger]
        )
        overlaps = overlap_fn(
            sides.clip(0).prod(axis=0), areas[weaker], areas[stronger]
        )
        _resolve_pending_boxes(
            status,
            np.flatnonzero(pending),
            weaker[overlaps],
            stronger[overlaps],
            boxes["home"],
        )
    return status


def _covered_grid_keys(
    cells: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a box index and join key for each grid square a box touches. Squares are about box-sized per cell."""
    long_sides = (stops - starts).max(axis=0)
    grid_sizes = (
        np.bincount(cells, long_sides) // np.maximum(np.bincount(cells), 1)
    ).astype(np.int64)
    np.maximum.at(grid_sizes, cells, long_sides // 8 + 1)
    grid_starts = starts // grid_sizes[cells]
    n_cols, n_rows = (stops - 1) // grid_sizes[cells] - grid_starts + 1
    box_indices = np.arange(len(cells)).repeat(n_cols * n_rows)
    row, column = np.divmod(positions_within_runs(n_cols * n_rows), n_cols[box_indices])
    x, y = (grid_starts[:, box_indices] + (column, row)) % (1 << 20)
    return box_indices, cells[box_indices] << 40 | x << 20 | y


def _resolve_pending_boxes(
    status: np.ndarray,
    pending: np.ndarray,
    weaker: np.ndarray,
    stronger: np.ndarray,
    in_home_cell: np.ndarray,
) -> None:
    """Update ``status`` in place. Each pass resolves the boxes with no higher-ranked overlap still pending."""
    while pending.size:
        status[weaker[status[stronger] == KEPT]] = SUPPRESSED
        active_pairs = (status[weaker] == PENDING) & (status[stronger] != SUPPRESSED)
        weaker = weaker[active_pairs]
        stronger = stronger[active_pairs]
        pending = pending[status[pending] == PENDING]
        is_blocked = np.isin(pending, weaker[status[stronger] == PENDING])
        ready = pending[~is_blocked]
        pending = pending[is_blocked]
        status[ready] = np.where(
            in_home_cell[ready] & ~np.isin(ready, weaker), KEPT, OPEN
        )
