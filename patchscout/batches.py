"""Run NumPy kernels over the Arrow batches of a DataFrame.

A *kernel* yields *chunks*: dicts mapping each output column to either an array with one entry per
output row, or a scalar that is repeated for every row of the chunk. A 2D array becomes an array
column, NaN becomes null, and keys not in the schema are ignored. Chunks are emitted in
size-limited batches, regardless of how much output a kernel produces per input row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
MAX_OUTPUT_BATCH_BYTES = 4 << 20
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

OutputChunk = dict[str, object]


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[OutputChunk]],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch and return ``passthrough_cols`` followed by its output columns.

    A chunk's ``row`` key holds the indices of its input rows.
    """
    configure_batch_limits(df.sparkSession)
    kernel_schema = _parse_schema(schema)
    arrow_schema = to_arrow_schema(kernel_schema)
    passthrough_cols = list(passthrough_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        for batch in batches:
            for chunks in _group_chunks_by_size(kernel(batch)):
                yield _build_record_batch(
                    chunks, batch.select(passthrough_cols), arrow_schema
                )

    passthrough_fields = [
        StructField(name, df.schema[name].dataType) for name in passthrough_cols
    ]
    return df.mapInArrow(
        process_partition, StructType(passthrough_fields + kernel_schema.fields)
    )


def map_rows(
    df: DataFrame,
    kernel: Callable[..., Iterable[OutputChunk]],
    input_cols: Sequence[str],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`map_batches`, but call ``kernel`` with the ``input_cols`` values of each row, such as a tile."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        for row_index, values in enumerate(
            zip(*(row_values(batch[name]) for name in input_cols))
        ):
            for chunk in kernel(*values):
                yield {**chunk, "row": row_index}

    return map_batches(
        df.select(*dict.fromkeys([*passthrough_cols, *input_cols])),
        process_batch,
        schema,
        passthrough_cols,
    )


def configure_batch_limits(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured; the JVM and worker each hold several copies of a batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def columns_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    """Return the DataFrame's column names, omitting ``excluded_cols``."""
    return [name for name in df.columns if name not in excluded_cols]


def get_num_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count, if set, and the default parallelism."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 1),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` before work that is CPU-intensive relative to its input size.

    Adaptive query execution coalesces partitions by byte size, which would leave cores idle. An
    explicit partition count prevents this.
    """
    return df.repartition(get_num_partitions(df.sparkSession), *keys)


def group_indices(*columns: Iterable) -> dict[tuple, list[int]]:
    """Map each distinct combination of column values to its row indices."""
    groups = defaultdict(list)
    for index, values in enumerate(zip(*columns)):
        groups[values].append(index)
    return groups


def first_indices_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row for each distinct key in the batch."""
    indexed_table = pa.table(batch.select(keys)).append_column(
        "row", pa.array(np.arange(batch.num_rows))
    )
    return (
        indexed_table.group_by(list(keys), use_threads=False)
        .aggregate([("row", "min")])["row_min"]
        .to_numpy()
    )


def to_structured_array(
    structs: pa.StructArray, **extra_columns: pa.Array
) -> np.ndarray:
    """Convert an Arrow struct array and any extra columns to a NumPy structured array."""
    fields = (
        dict(zip((field.name for field in structs.type), structs.flatten()))
        | extra_columns
    )
    arrays = [values.to_numpy(zero_copy_only=False) for values in fields.values()]
    return np.asarray(np.rec.fromarrays(arrays, names=list(fields)))


def row_values(column: pa.Array) -> list:
    """Return one value per row, converting lists to NumPy arrays and lists of structs to structured arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat = column.values
    elements = (
        to_structured_array(flat)
        if pa.types.is_struct(flat.type)
        else flat.to_numpy(zero_copy_only=False)
    )
    return [
        elements[start:stop]
        for start, stop in pairwise(column.offsets.to_numpy().tolist())
    ]


def records_to_chunk(records: np.ndarray) -> OutputChunk:
    """Convert a structured array to a chunk with one column per field."""
    return {name: records[name] for name in records.dtype.names}


def warm_up_allocator() -> None:
    """Allocate and free a large block so glibc reuses memory for temporary arrays instead of mapping new pages."""
    np.empty(30 << 20, np.uint8)


def _parse_schema(schema: str) -> StructType:
    """Parse a DDL schema and mark the elements of ``NOT NULL`` arrays as non-nullable, which DDL cannot express."""
    parsed = StructType.fromDDL(schema)
    for field in parsed:
        if isinstance(field.dataType, ArrayType):
            field.dataType.containsNull = field.nullable
    return parsed


def _num_rows(piece: OutputChunk) -> int:
    return next(
        (len(value) for value in piece.values() if isinstance(value, np.ndarray)), 1
    )


def _estimate_bytes(value: object) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    if isinstance(value, dict):
        return sum(map(_estimate_bytes, value.values()))
    return len(value) if isinstance(value, bytes) else 8


def _group_chunks_by_size(chunks: Iterable[OutputChunk]) -> Iterator[list[OutputChunk]]:
    group, group_bytes = [], 0
    for chunk in filter(_num_rows, chunks):
        group.append(chunk)
        group_bytes += _estimate_bytes(chunk)
        if group_bytes >= MAX_OUTPUT_BATCH_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _build_record_batch(
    chunks: list[OutputChunk], passthrough_batch: pa.RecordBatch, schema: pa.Schema
) -> pa.RecordBatch:
    chunk_indices = pa.array(
        np.arange(len(chunks), dtype=np.int32).repeat(
            [_num_rows(chunk) for chunk in chunks]
        )
    )

    def build_column(name: str, data_type: pa.DataType) -> pa.Array:
        values = [chunk[name] for chunk in chunks]
        if not isinstance(values[0], np.ndarray):
            return pa.array(values, data_type, from_pandas=True).take(chunk_indices)
        if values[0].ndim == 1:
            return pa.array(np.concatenate(values), data_type, from_pandas=True)
        lengths = np.concatenate(
            [np.full(len(value), value.shape[1]) for value in values]
        )
        elements = pa.array(
            np.concatenate([value.ravel() for value in values]),
            data_type.value_type,
            from_pandas=True,
        )
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()), elements, data_type
        )

    passthrough_arrays = (
        passthrough_batch.take(build_column("row", pa.int64())).columns
        if passthrough_batch.num_columns
        else []
    )
    kernel_arrays = [build_column(field.name, field.type) for field in schema]
    return pa.RecordBatch.from_arrays(
        passthrough_arrays + kernel_arrays,
        passthrough_batch.schema.names + schema.names,
    )
