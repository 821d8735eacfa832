"""Harmonic packing of tokenized documents into training sequences.

A segment of size class ``k`` is longer than ``capacity / (k + 1)`` and at most ``capacity / k`` long,
so any ``k`` segments of that class fit in one sequence (Lee and Lee, "A Simple On-Line Bin-Packing
Algorithm", 1985). This needs no sorting and no coordination between workers: each task keeps one open
sequence per class, and nothing is shuffled.

Plain Harmonic packing leaves about one sixth padding. Two optimizations bring that below one percent.
A segment that would leave more than ``slack`` tokens of its slot empty is split into one that fills a
slot and a remainder. Segments still in open sequences when a task ends are concatenated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from patchscout.llm.arrays import RaggedArray, lengths_to_offsets
from patchscout.llm.cluster import broadcast_model
from patchscout.llm.corpus import sanitize_text
from patchscout.llm.tasks import Columns, iter_chunks, map_partitions
from patchscout.llm.tokenization import TOKEN_TYPE, TextEncoder

SEGMENT_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    size_class int, ids binary"""
TEXT_BYTES_PER_CHUNK = 4 << 20
SEQUENCES_PER_BATCH = 256
CONCATENATED_CLASS = 0


class Segment(NamedTuple):
    """Consecutive token ids of one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Segment, Segment]:
        """Split after ``length`` ids. The head is copied so that it does not retain the chunk's buffer."""
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


def first_segment_lengths(capacity: int, slack: int) -> list[int]:
    """Build a lookup table from each length up to ``capacity`` to the length of its first segment.

    A length within ``slack`` of its slot size is not split. Otherwise the first segment fills a slot exactly:
    the one that gives the most balanced pair of nearly full slots, or failing that the largest.
    """
    lengths = np.arange(1, capacity + 1)
    slot_by_length = capacity // (capacity // lengths)
    within_slack = np.append(True, slot_by_length - lengths <= slack)
    slot_sizes = np.unique(slot_by_length)
    split_lengths = list(range(capacity + 1))
    for length in np.flatnonzero(~within_slack).tolist():
        head_lengths = slot_sizes[slot_sizes < length]
        balance = (
            np.minimum(head_lengths, length - head_lengths)
            * within_slack[length - head_lengths]
        )
        split_lengths[length] = int(
            head_lengths[balance.argmax() if balance.any() else -1]
        )
    return split_lengths


def pack_sequences(
    documents: Iterable[Segment], split_lengths: list[int]
) -> Iterator[tuple[int, list[Segment]]]:
    """Pack one partition's documents, yielding the size class and segments of each sequence."""
    capacity = len(split_lengths) - 1
    open_sequences = defaultdict(list)
    for remainder in documents:
        while len(remainder.ids):
            segment, remainder = remainder.cut(
                split_lengths[min(len(remainder.ids), capacity)]
            )
            size_class = capacity // len(segment.ids)
            open_sequences[size_class].append(segment)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)
    sequence, free_capacity = [], capacity
    for remainder in (
        segment for segments in open_sequences.values() for segment in segments
    ):
        while len(remainder.ids):
            segment, remainder = remainder.cut(free_capacity)
            sequence.append(segment)
            free_capacity -= len(segment.ids)
            if not free_capacity:
                yield CONCATENATED_CLASS, sequence
                sequence, free_capacity = [], capacity
    if sequence:
        yield CONCATENATED_CLASS, sequence


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    slack: int = 8,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per segment: ``doc_id``; ``start`` and ``length`` within the document's
    ``doc_tokens`` ids; ``sequence_id`` and the unpadded ``offset`` within it; ``size_class``, the number
    of segments in the sequence, or 0 for concatenated leftovers; and the ``ids`` as little-endian
    unsigned 32-bit integers. With ``slack=capacity``, only segments that overflow a sequence are split.

    Null or empty text yields only the end id, and a long document fills whole sequences first. Every
    row is packed: duplicates are not removed, and null ids are passed through. Segments of the same
    size class are packed in row order. Other columns are ignored, and empty input returns no rows.
    A retried task replaces all sequences of its partition.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive and slack must not be negative")
    encoder = broadcast_model(docs.sparkSession, TextEncoder(tokenizer_path))
    split_lengths = first_segment_lengths(capacity, slack)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, TEXT_BYTES_PER_CHUNK)
        ):
            tokens = encoder.value.encode(chunk["text"]).ending_with(end_id)
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), tokens):
                yield Segment(doc_id, 0, len(ids), ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        indexed_sequences = enumerate(
            pack_sequences(tokenize_documents(batches), split_lengths),
            TaskContext.get().partitionId() << 32,
        )
        return map(
            _sequences_to_columns, batched(indexed_sequences, SEQUENCES_PER_BATCH)
        )

    return map_partitions(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text")),
        pack_partition,
        SEGMENT_SCHEMA,
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _sequences_to_columns(
    sequences: Iterable[tuple[int, tuple[int, list[Segment]]]],
) -> Columns:
    rows = [
        (*segment, sequence_id, offset, size_class)
        for sequence_id, (size_class, segments) in sequences
        for segment, offset in zip(
            segments,
            lengths_to_offsets([len(segment.ids) for segment in segments]).tolist(),
        )
    ]
    columns = dict(
        zip(
            (*Segment._fields, "sequence_id", "offset", "size_class"),
            map(list, zip(*rows)),
        )
    )
    ids = RaggedArray.of_rows(columns["ids"], TOKEN_TYPE)
    return columns | {"ids": ids.to_bytes(), "length": ids.lengths}
