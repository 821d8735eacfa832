"""Materialization, broadcast and join helpers that scale to large clusters and tolerate executor loss."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from patchscout.sources.storage import write_parquet, new_workspace

MAX_BROADCAST_ROWS = 1_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup in the block, so each action's shuffle files are deleted as soon as it finishes."""
    previous = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous)


def materialize(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``df`` to Parquet on shared storage, so it is computed once and survives executor loss."""
    location = new_workspace(df.sparkSession, name)
    if (tracked_paths := _intermediates.get()) is not None:
        tracked_paths.append(location)
    with releasing_shuffles(df.sparkSession):
        return write_parquet(df, location, partition_by)


@contextmanager
def intermediate_tables(spark: SparkSession, keep_last: bool = True) -> Iterator[None]:
    """Delete the tables materialized in the block on exit. ``keep_last`` retains the last one as its result."""
    outer_paths = _intermediates.get()
    tracked_paths = []
    token = _intermediates.set(tracked_paths)
    try:
        yield
        if keep_last and tracked_paths:
            ([] if outer_paths is None else outer_paths).append(tracked_paths.pop())
    finally:
        _intermediates.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, tracked_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def hash_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes, prefiltering to about twice that many."""
    key_hash = xxhash64(*keys)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect ``df`` to the driver as an Arrow table. The caller must bound its size."""
    with releasing_shuffles(df.sparkSession):
        return df.toArrow()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is small. Otherwise joins shuffle it."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to source rows that may have hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from the join's
    own shuffles, so the aggregate's existing partitioning must be discarded.
    """
    return agg_df.hint("rebalance")


class _PickleByValue:
    """Pickles the wrapped object along with its code, which a plain broadcast would pickle by reference."""

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
