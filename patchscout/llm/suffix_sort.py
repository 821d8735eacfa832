"""Deep-shallow suffix sorting, vectorized across many buckets of suffixes.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm", 2004:
multikey quicksort orders the suffixes to a shallow depth, and blind tries order the groups that are
still tied. Both run level by level, so each array operation processes all unsorted groups.
A group is a range of the suffix array, given by its start and size.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from patchscout.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets

SHALLOW_BYTES = 48


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    offsets: np.ndarray,
    shallow_bytes: int = SHALLOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the zero-padded suffixes ``data[start : start + length]`` within each bucket.

    ``offsets`` holds the bucket boundaries. Returns the suffix array, as indices into ``starts``, and each
    entry's longest common prefix (LCP) with its predecessor in bytes, or -1 for the first entry in a bucket.
    """
    width = 8 * (int(lengths.max(initial=0)) // 8 + 1)
    suffixes = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    suffixes *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    order = np.arange(len(starts))
    keys = suffixes.view(">u8")[:, : max(shallow_bytes // 8, 1)].astype(np.uint64)
    _blind_trie_sort(
        suffixes,
        order,
        *_multikey_quicksort(keys, order, offsets[:-1], np.diff(offsets)),
    )
    lcp = np.empty(len(order), np.int32)
    lcp[1:] = _first_difference(suffixes[order[1:]], suffixes[order[:-1]])
    lcp[offsets[:-1]] = -1
    return order, lcp


def _multikey_quicksort(
    keys: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition the groups around pivots, eight bytes at a time, and return the groups tied on all keys."""
    depths = np.zeros(len(starts), np.int64)
    tied_starts, tied_sizes = [], []
    while True:
        unsorted, at_max_depth = sizes > 1, depths == keys.shape[1]
        tied_starts.append(starts[unsorted & at_max_depth])
        tied_sizes.append(sizes[unsorted & at_max_depth])
        starts, sizes, depths = (
            column[unsorted & ~at_max_depth] for column in (starts, sizes, depths)
        )
        if not starts.size:
            return np.concatenate(tied_starts), np.concatenate(tied_sizes)
        positions = concat_ranges(starts, sizes)
        depth = depths.repeat(sizes)
        key = keys[order[positions], depth]
        pivot = key[_choose_pivots(sizes)].repeat(sizes)
        side = (key >= pivot).astype(np.int64) + (key > pivot)
        starts, sizes, heads = _partition_groups(order, positions, sizes, side, 3)
        depths = depth[heads] + (side[heads] == 1)


def _blind_trie_sort(
    suffixes: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> None:
    """Sort each group in place using a blind trie, whose nodes store only a depth and a branching byte.

    Each suffix is compared in full with one pivot leaf. It branches off the path to that leaf at their
    first mismatch, left or right depending on its byte at that depth; the common prefix is skipped.
    Suffixes that branch from the same node on the same byte form a subtrie for the next level.
    """
    width = suffixes.shape[1]
    while starts.size:
        positions = concat_ranges(starts, sizes)
        members = order[positions]
        leaves = members[_choose_pivots(sizes)].repeat(sizes)
        depth = _first_difference(suffixes[members], suffixes[leaves])
        column = np.minimum(depth, width - 1)
        branch = suffixes[members, column]
        node = np.where(branch > suffixes[leaves, column], 2 * width - depth, depth)
        starts, sizes, heads = _partition_groups(
            order, positions, sizes, 256 * node + branch, 256 * (2 * width + 1)
        )
        subtries = (sizes > 1) & (depth[heads] < width)
        starts, sizes = starts[subtries], sizes[subtries]


def _partition_groups(
    order: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray,
    partition_ids: np.ndarray,
    n_partitions: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition each group in place. Return each new group's start, size and first index into ``partition_ids``."""
    keys = np.arange(len(sizes)).repeat(sizes) * n_partitions + partition_ids
    permutation = np.argsort(keys, kind="stable")
    order[positions] = order[positions[permutation]]
    offsets = run_offsets(keys[permutation])
    return positions[offsets[:-1]], np.diff(offsets), permutation[offsets[:-1]]


def _choose_pivots(sizes: np.ndarray) -> np.ndarray:
    """Pick a pseudo-random pivot in each group to avoid worst-case performance caused by input order."""
    offsets = lengths_to_offsets(sizes)
    return offsets[:-1] + (mix64(offsets[1:]) >> 1).view(np.int64) % sizes


def _first_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    first = mismatches.argmax(axis=1)
    return np.where(mismatches[np.arange(len(first)), first], first, left.shape[1])
