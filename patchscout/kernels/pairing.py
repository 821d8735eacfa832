"""Vectorised helpers for joining two arrays within a task."""

from __future__ import annotations

import numpy as np


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(lengths)


def equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of every pair of equal values."""
    order = np.argsort(right, kind="stable")
    start, stop = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    return (
        np.arange(len(left)).repeat(stop - start),
        order[start.repeat(stop - start) + positions_within_runs(stop - start)],
    )
