"""Vectorised tokenisation of text batches into 64-bit word hashes, with no per-word Python loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patchscout.llm.arrays import (
    GOLDEN,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sliding_integers(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the little-endian integer starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(
        len(data) + 1, dtype, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = sliding_integers(data)
    hashes = mix64(
        (windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        ^ (lengths.astype(np.uint64) * GOLDEN)
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        windows[starts[long_spans].repeat(tail_counts) + offsets]
        & LOW_BYTE_MASKS[
            np.minimum(lengths[long_spans].repeat(tail_counts) - offsets, 8)
        ]
    )
    hashes[long_spans] += RaggedArray(
        mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts),
    ).sums()
    return hashes


def find_runs(texts: RaggedArray, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets, grouped by text, and the lengths of the byte runs where ``mask`` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), lengths


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_words(texts: pa.Array) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Split on ASCII whitespace and return the ASCII-lowercased bytes, word start offsets and word lengths."""
    lowered = RaggedArray.of_bytes(pc.ascii_lower(texts))
    return lowered.values, *find_runs(lowered, non_whitespace_mask(lowered.values))


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes in order, as tokenised by :func:`find_words`."""
    data, starts, lengths = find_words(texts)
    return starts.holding(hash_spans(data, starts.values, lengths))
