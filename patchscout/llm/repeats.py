"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

Shuffling every suffix would move 100x the corpus size, so the suffix array is sparse:

1. Each sliding *window* of ``min_bytes`` selects an *anchor* (minimizer), its short substring with the
   minimum hash. Identical windows select the same anchor at the same offset. Consecutive windows usually
   share an anchor, and those that do form a *run*. A run with a unique anchor cannot contain a duplicate.
2. The remaining runs are shuffled by anchor to form the suffix array buckets. Deep-shallow sorting
   orders the suffixes that start at the anchors, in both the original and the reversed text.
3. Two windows are identical if their suffixes have a sufficient longest common prefix (LCP) in both
   arrays. Only the first occurrence is kept.

Hashes are only used for bucketing. Every removal is verified by byte comparison, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from patchscout.batches import repartition_by_keys
from patchscout.llm.arrays import (
    RaggedArray,
    bounded_slices,
    factorize,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from patchscout.llm.cluster import (
    intermediate_tables,
    materialize,
    prepare_for_skew_join,
)
from patchscout.llm.corpus import select_unique_documents
from patchscout.llm.suffix_sort import sort_suffixes
from patchscout.llm.tasks import Columns, map_chunks, map_groups
from patchscout.llm.words import hash_spans, sliding_integers

MAX_RUNS_PER_BUCKET = 200_000
WINDOWS_PER_STEP = 1 << 17
RUNS_PER_STEP = 1 << 15

# A run is packed into one integer: its start, two fields of FIELD_BITS each, then a flag bit for a hot anchor.
FIELD_BITS = 12
FIELD_MASK = (1 << FIELD_BITS) - 1

BUCKETED_SCHEMA = "bucket long, doc_id long, listing long, context binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


class WindowRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows beginning at ``start`` that share the anchor at ``start + lead``."""

    start: np.ndarray
    lead: np.ndarray
    windows: np.ndarray

    @classmethod
    def unpack(cls, packed_runs: np.ndarray) -> WindowRuns:
        """Decode runs encoded by :meth:`pack`."""
        return cls(
            packed_runs >> 2 * FIELD_BITS + 1,
            packed_runs >> FIELD_BITS + 1 & FIELD_MASK,
            packed_runs >> 1 & FIELD_MASK,
        )

    def pack(self) -> np.ndarray:
        """Encode each run as one integer that sorts by start offset, leaving the lowest bit unset."""
        return (
            (self.start << FIELD_BITS | self.lead) << FIELD_BITS | self.windows
        ) << 1

    def take(self, rows: np.ndarray | slice) -> WindowRuns:
        """Return the runs selected by ``rows``."""
        return WindowRuns(*(column[rows] for column in self))

    def moved(self, offset: np.ndarray) -> WindowRuns:
        """Return the runs with their start positions shifted by ``offset``."""
        return self._replace(start=self.start + offset)


def anchor_bytes(window_size: int) -> int:
    """Return the anchor length in bytes: a power of two, about a third of the window size."""
    return 1 << max(window_size // 3, 4).bit_length() - 1


def find_window_runs(
    texts: RaggedArray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, WindowRuns]]:
    """Group all windows of the texts into runs, yielding batches of (anchor hashes, text indices, runs)."""
    anchor_size = anchor_bytes(window_size)
    first_windows = texts.offsets[:-1]
    window_stops = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    for batch_start in range(0, len(texts.values) - window_size + 1, WINDOWS_PER_STEP):
        data = texts.values[
            batch_start : batch_start + WINDOWS_PER_STEP + window_size - 1
        ]
        anchor_offsets = _anchor_offsets(data, window_size)
        text_bounds = np.append(first_windows, window_stops) - batch_start
        is_boundary = np.ones(len(anchor_offsets) + 1, bool)
        is_boundary[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
        is_boundary[text_bounds.clip(0, len(anchor_offsets))] = True
        run_bounds = np.flatnonzero(is_boundary)
        rows = (
            np.searchsorted(texts.offsets, batch_start + run_bounds[:-1], "right") - 1
        )
        in_bounds = batch_start + run_bounds[:-1] < window_stops[rows]
        runs = WindowRuns(
            run_bounds[:-1],
            anchor_offsets[run_bounds[:-1]].astype(np.int64),
            np.diff(run_bounds),
        ).take(in_bounds)
        anchor_hashes = hash_spans(
            data, runs.start + runs.lead, np.full(len(runs.start), anchor_size)
        )
        yield anchor_hashes, rows[in_bounds], runs.moved(
            batch_start - texts.offsets[rows[in_bounds]]
        )


def find_repeats(
    data: np.ndarray, runs: WindowRuns, bucket_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows that duplicate a window of an earlier run with the same bucket and anchor offset.

    Returns, per run, the duplicate count and the offsets of the first and last duplicate from the run start.
    """
    starts, anchor_offsets, window_counts = runs
    anchor_positions = starts + anchor_offsets
    forward_order, forward_lcp = sort_suffixes(
        data,
        anchor_positions,
        window_counts + window_size - 1 - anchor_offsets,
        bucket_offsets,
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchor_positions, anchor_offsets, bucket_offsets
    )
    forward_rank = np.empty_like(forward_order)
    backward_rank = np.empty_like(backward_order)
    forward_rank[forward_order] = backward_rank[backward_order] = np.arange(len(starts))
    count, first, last = np.zeros((3, len(starts)), np.int64)
    min_anchor_offsets = anchor_offsets - window_counts + 1
    for offset in range(int(anchor_offsets.max(initial=-1)) + 1):
        rows = np.flatnonzero(
            (min_anchor_offsets <= offset) & (offset <= anchor_offsets)
        )
        left_groups = np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        right_groups = np.cumsum(forward_lcp < window_size - offset)[forward_rank[rows]]
        _, group_ids = factorize(left_groups << 32 | right_groups)
        rows = rows[1:][group_ids[1:] <= np.maximum.accumulate(group_ids)[:-1]]
        count[rows] += 1
        first[rows] = anchor_offsets[rows] - offset
        last[rows] = np.maximum(last[rows], first[rows])
    return count, first, last


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and stops."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > stops[:-1]
    return starts[gaps[:-1]], stops[gaps[1:]]


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 100, max_bucket: int = MAX_RUNS_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same document
    (overlaps included). Substrings never cross document boundaries and are matched against the original
    input. Returns one row per document with ``n_bytes``, the removed ``spans`` as UTF-8 byte offsets and
    the ``kept`` bytes, which may contain partial characters.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are kept even if duplicated.
    Long texts are searched without truncation. Rows with a null id are dropped, rows are deduplicated
    by id, other columns are ignored, and empty input produces no rows.

    Duplicates within a chunk of documents are resolved before the shuffle. To limit skew, if an anchor
    has more than ``max_bucket`` runs, its windows are bucketed individually by a hash of all their bytes.
    """
    if not 4 <= min_bytes <= FIELD_MASK:
        raise ValueError(f"min_bytes must lie between 4 and {FIELD_MASK}")
    texts_df = select_unique_documents(docs_df)
    with intermediate_tables(docs_df.sparkSession):
        candidates_df = materialize(
            _find_candidate_runs(texts_df, min_bytes, max_bucket), "repeat-candidates"
        )
        bucketed_df = _bucket_runs(texts_df.join(candidates_df, "doc_id"), min_bytes)
        spans_df = materialize(
            _repeated_spans(bucketed_df, min_bytes, max_bucket), "repeats"
        )
    return map_chunks(
        texts_df.join(spans_df, "doc_id", "left"), _remove_spans, RESULT_SCHEMA
    )


def _anchor_offsets(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offset of the minimum-hash anchor within each window, taking the leftmost on ties."""
    hashes = sliding_integers(data, "<u4")[: len(data) - 3] * np.uint32(0x9E3779B1)
    width = 4
    while width < anchor_bytes(window_size):
        hashes = (hashes[:-width] ^ hashes[:-width] >> 15) * np.uint32(
            0x85EBCA6B
        ) + hashes[width:]
        width *= 2
    num_candidates = window_size - width + 1
    offset_mask = np.uint32((1 << num_candidates.bit_length()) - 1)
    sliding_min, width = hashes & ~offset_mask, 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        sliding_min = np.minimum(
            sliding_min[:-step], sliding_min[step:] + np.uint32(step)
        )
        width += step
    return sliding_min & offset_mask


def _find_candidate_runs(
    texts_df: DataFrame, window_size: int, max_bucket: int
) -> DataFrame:
    """Collect each document's packed runs whose anchor occurs more than once into ``listings``."""

    def extract_runs(chunk: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids = chunk["doc_id"].to_numpy()
        for anchor_hashes, rows, runs in find_window_runs(
            RaggedArray.of_bytes(chunk["text"]), window_size
        ):
            yield {
                "anchor": anchor_hashes,
                "doc_id": doc_ids[rows],
                "listing": runs.pack(),
            }

    runs_df = map_chunks(
        texts_df, extract_runs, "anchor long, doc_id long, listing long"
    )
    counts_df = runs_df.groupBy("anchor").count()
    repeated_df = counts_df.where("count > 1").select(
        "anchor", (col("count") > max_bucket).cast("long").alias("hot")
    )
    candidates_df = runs_df.join(prepare_for_skew_join(repeated_df), "anchor")
    return candidates_df.groupBy("doc_id").agg(
        collect_list(col("listing") + col("hot")).alias("listings")
    )


def _bucket_runs(candidates_df: DataFrame, window_size: int) -> DataFrame:
    """Attach a bucket and context bytes to each candidate run. Known full duplicates get an empty context."""

    def assign_buckets(
        data: np.ndarray,
        doc_ids: np.ndarray,
        doc_offsets: np.ndarray,
        packed_runs: np.ndarray,
    ) -> Iterator[Columns]:
        def build_columns(
            buckets: np.ndarray,
            run_indices: np.ndarray,
            selected_runs: WindowRuns,
            lengths: np.ndarray,
        ) -> Columns:
            context = RaggedArray(
                data[concat_ranges(selected_runs.start, lengths)],
                lengths_to_offsets(lengths),
            ).to_bytes()
            packed = selected_runs.moved(-doc_offsets[run_indices]).pack()
            return {
                "bucket": buckets,
                "doc_id": doc_ids[run_indices],
                "listing": packed,
                "context": context,
            }

        runs = WindowRuns.unpack(packed_runs).moved(doc_offsets)
        anchor_hashes = hash_spans(
            data,
            runs.start + runs.lead,
            np.full(len(doc_ids), anchor_bytes(window_size)),
        )
        _, codes = factorize(anchor_hashes)
        local_candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
        local_candidates = local_candidates[
            np.lexsort(
                (
                    packed_runs[local_candidates],
                    doc_ids[local_candidates],
                    codes[local_candidates],
                )
            )
        ]
        is_duplicate = np.zeros(len(doc_ids), bool)
        count, _, _ = find_repeats(
            data,
            runs.take(local_candidates),
            run_offsets(codes[local_candidates]),
            window_size,
        )
        is_duplicate[local_candidates] = count == runs.windows[local_candidates]

        hot_rows = (packed_runs & 1 == 1) & ~is_duplicate
        unsplit_rows = np.flatnonzero(~hot_rows)
        buckets = np.where(is_duplicate, mix64(doc_ids + packed_runs), anchor_hashes)
        lengths = np.where(is_duplicate, 0, runs.windows + window_size - 1)
        yield build_columns(
            buckets[unsplit_rows],
            unsplit_rows,
            runs.take(unsplit_rows),
            lengths[unsplit_rows],
        )
        hot_rows = np.flatnonzero(hot_rows)
        for batch_slice in bounded_slices(runs.windows[hot_rows], RUNS_PER_STEP):
            run_starts, _, window_counts = runs.take(hot_rows[batch_slice])
            window_starts = concat_ranges(run_starts, window_counts)
            single_window_runs = WindowRuns(
                window_starts, np.zeros_like(window_starts), np.ones_like(window_starts)
            )
            lengths = np.full_like(window_starts, window_size)
            yield build_columns(
                hash_spans(data, window_starts, lengths),
                hot_rows[batch_slice].repeat(window_counts),
                single_window_runs,
                lengths,
            )

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts = RaggedArray.of_bytes(chunk["text"])
        packed_runs = RaggedArray.of_lists(chunk["listings"])
        doc_ids = chunk["doc_id"].to_numpy()[packed_runs.owners()]
        doc_offsets = texts.offsets[packed_runs.owners()]
        for batch_start in range(0, len(doc_ids), RUNS_PER_STEP):
            batch_slice = slice(batch_start, batch_start + RUNS_PER_STEP)
            yield from assign_buckets(
                texts.values,
                doc_ids[batch_slice],
                doc_offsets[batch_slice],
                packed_runs.values[batch_slice],
            )

    return map_chunks(candidates_df, process_chunk, BUCKETED_SCHEMA)


def _repeated_spans(
    bucketed_df: DataFrame, window_size: int, max_bucket: int
) -> DataFrame:
    """Return each document's duplicate ``spans``, encoded as ``start << 32 | stop``. Spans may overlap."""

    def find_duplicate_spans(
        batch: pa.RecordBatch, _buckets: np.ndarray
    ) -> Iterator[Columns]:
        contexts = RaggedArray.of_bytes(batch["context"])
        runs = WindowRuns.unpack(batch["listing"].to_numpy())
        count = runs.windows.copy()
        first = np.zeros_like(runs.windows)
        last = runs.windows - 1
        unresolved = np.flatnonzero(contexts.lengths)
        unresolved_runs = runs._replace(start=contexts.offsets[:-1]).take(unresolved)
        bucket_offsets = run_offsets(batch["bucket"].to_numpy()[unresolved])
        count[unresolved], first[unresolved], last[unresolved] = find_repeats(
            contexts.values, unresolved_runs, bucket_offsets, window_size
        )
        # Every window in a run contains the anchor, so the run's duplicates form one contiguous span.
        spans = (runs.start + first) << 32 | (runs.start + last + window_size)
        yield {
            "doc_id": batch["doc_id"].to_numpy()[count > 0],
            "span": spans[count > 0],
        }

    # Only duplicates of a single window can overflow a bucket, and each only needs comparing with the first occurrence.
    schema = "doc_id long, span long"
    sort_cols = ["doc_id", "listing"]
    spans_df = map_groups(
        repartition_by_keys(bucketed_df, "bucket"),
        "bucket",
        find_duplicate_spans,
        schema,
        sort_cols,
        max_rows=max_bucket,
    )
    return spans_df.groupBy("doc_id").agg(collect_list("span").alias("spans"))


def _remove_spans(chunk: pa.RecordBatch) -> Iterator[Columns]:
    texts = RaggedArray.of_bytes(chunk["text"])
    packed_spans = RaggedArray.of_lists(chunk["spans"])
    row_prefixes = packed_spans.owners() << 32
    starts, stops = merge_spans(
        row_prefixes | packed_spans.values >> 32,
        row_prefixes | packed_spans.values & 0xFFFFFFFF,
    )
    rows = starts >> 32
    starts = starts & 0xFFFFFFFF
    stops = stops & 0xFFFFFFFF
    removed_lengths = RaggedArray(
        stops - starts, np.searchsorted(rows, np.arange(len(texts) + 1))
    )
    span_bounds = np.column_stack([starts, stops]) + texts.offsets[rows, None]
    segment_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(texts.values))
    kept_bytes = texts.values[
        (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
    ]
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    yield {
        "doc_id": chunk["doc_id"],
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(
            pa.array(removed_lengths.offsets, pa.int32()), spans
        ),
        "kept": RaggedArray(
            kept_bytes, lengths_to_offsets(texts.lengths - removed_lengths.sums())
        ).to_bytes(),
    }
