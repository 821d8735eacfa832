"""Run vectorized kernels over a DataFrame in chunks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchscout.batches import warm_up_allocator, configure_batch_limits
from patchscout.llm.arrays import bounded_slices, run_offsets

CHUNK_BYTES = 1 << 21
ROW_BYTES = 256
VALUES_PER_COUNT = 1 << 22

Columns = dict[str, np.ndarray | pa.Array | list]


def iter_chunks(
    batch: pa.RecordBatch, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about ``limit`` bytes of string and binary data. Rows are never split."""
    row_sizes = np.full(batch.num_rows, ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[rows] for rows in bounded_slices(row_sizes, limit))


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each partition's record batches and return its output as a DataFrame."""
    configure_batch_limits(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        for columns in kernel(batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel to each chunk of rows and return its output as a DataFrame."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_chunks(batch, limit):
                yield from kernel(chunk)

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
    limit: int = CHUNK_BYTES,
    max_rows: float = math.inf,
) -> DataFrame:
    """Apply a kernel to batches of complete groups, passing it the rows and the group offsets.

    ``df`` must be partitioned by the integer column ``key``, and the caller is responsible for bounding group size.
    As a fallback, a group larger than ``max_rows`` is split into parts that each start with the group's first row.
    """

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffer_bytes = 0
        group_head = None
        group_size = 0
        for batch in filter(len, batches):
            buffer_bytes += batch.nbytes
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            if group_head is None or group_head[key][0] != batch[key][last_group_start]:
                group_head = batch[last_group_start : last_group_start + 1]
                group_size = -last_group_start
                if buffer_bytes >= limit and (buffer or last_group_start):
                    yield pa.concat_batches([*buffer, batch[:last_group_start]])
                    buffer = []
                    buffer_bytes = 0
                    group_size = 0
                    batch = batch[last_group_start:]
            elif group_size > max_rows:
                yield pa.concat_batches(buffer)
                buffer = [group_head]
                buffer_bytes = 0
                group_size = 0
            group_size += len(batch)
            buffer.append(batch)
        if buffer:
            yield pa.concat_batches(buffer)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for groups in rebatch_by_group(
            chunk for batch in batches for chunk in iter_chunks(batch, limit)
        ):
            yield from kernel(groups, run_offsets(groups[key].to_numpy()))

    return map_partitions(
        df.sortWithinPartitions(key, *order), process_partition, schema
    )


def with_kernel_columns(
    df: DataFrame, kernel: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add columns computed by a kernel that returns one row per input row, replacing columns with the same names."""
    configure_batch_limits(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        warm_up_allocator()
        batch = pa.record_batch(
            list(columns), names=[str(index) for index in range(len(columns))]
        )
        results = [
            _to_record_batch(kernel(*chunk.columns), fields).to_struct_array()
            for chunk in iter_chunks(batch)
        ]
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    udf = arrow_udf(apply_kernel, struct).asNondeterministic()
    temp_col = struct.names[0]
    return df.withColumn(temp_col, udf(*inputs)).withColumns(
        {name: col(temp_col)[name] for name in struct.names}
    )


def count_values(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], np.ndarray | pa.Array],
    dtype: str,
) -> DataFrame:
    """Return each distinct ``value`` produced by ``extract`` and its ``count``, pre-aggregating before the shuffle."""

    def count_partial(values: list[pa.Array]) -> Columns:
        counts = pa.chunked_array(values).value_counts()
        return {"value": counts.field("values"), "count": counts.field("counts")}

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            if sum(map(len, buffer)) >= VALUES_PER_COUNT:
                yield count_partial(buffer)
                buffer = []
            buffer.append(_to_arrow_array(extract(chunk)))
        if buffer:
            yield count_partial(buffer)

    partial_counts = map_partitions(df, process_partition, f"value {dtype}, count long")
    return partial_counts.groupBy("value").agg(F.sum("count").alias("count"))


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, dtype: pa.DataType | None = None
) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, dtype)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
