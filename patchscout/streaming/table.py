"""Shared streaming sink that commits the changes from each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patchscout.batches import (
    SHUFFLE_PARTITIONS,
    first_indices_by_key,
    get_num_partitions,
)
from patchscout.sources.change_log import ChangeLog, latest_per_key
from patchscout.sources.storage import VersionedOutput, qualify_location


class StreamedTable(ABC):
    """A table maintained by a streaming query, with its data and checkpoint under ``location``.

    Each commit is labelled with its micro-batch ID, so replaying a batch after a failure is
    idempotent. If ``keys`` is set, rows are upserted by key, and a row whose ``tombstone`` column
    is true deletes the existing row for that key.
    """

    schema: str
    keys: tuple[str, ...] = ()
    tombstone: str | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.location = qualify_location(location)
        self.log = ChangeLog(spark, f"{self.location}/table", self.schema)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds the sink."""

    def changes(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Return the rows to append to the change log for a micro-batch."""
        return batch_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless it has already been committed."""
        label = f"batch{batch_id}"
        if self.log.has(label):
            consume_batch(batch_df)
        else:
            self.log.append(self.changes(batch_df, label), label)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        The query triggers every ``interval`` if given; otherwise it processes all available input and stops.
        """
        checkpoint_path = f"{self.location}/progress"
        if self.log.has("batch0") and VersionedOutput(checkpoint_path).is_unused():
            raise FileNotFoundError(
                f"{checkpoint_path} is gone, so new batches would be mistaken for replayed ones"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _state_partitions_by_cores(streams[0].sparkSession):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .foreachBatch(self.apply)
                .start()
            )

    def _live_rows(self) -> DataFrame:
        """Return the change log rows that have not been superseded or deleted."""
        log_df = self.log.rows()
        latest_df = (
            latest_per_key(log_df, self.keys) if self.keys else log_df.drop("commit")
        )
        return latest_df.where(f"NOT {self.tombstone}") if self.tombstone else latest_df

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last committed micro-batch."""
        live_df = self._live_rows()
        return live_df.drop(self.tombstone) if self.tombstone else live_df

    def compact(self) -> None:
        """Compact all commits into one to speed up reads. Call only while the stream is stopped."""
        self.log.compact(self._live_rows())


@contextmanager
def _state_partitions_by_cores(spark: SparkSession) -> Iterator[None]:
    """Start streams with one shuffle partition per core instead of 200, unless the session sets its own count."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, get_num_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


def each_once(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how far apart the duplicates arrive.

    Spark's streaming deduplication has no map-side combine, so a heavily duplicated key would send
    all its rows to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch.take(first_indices_by_key(batch, keys)) for batch in batches)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def consume_batch(batch_df: DataFrame) -> None:
    """Write a micro-batch to the no-op sink, since Spark only commits its state when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def log_input_batch(log: ChangeLog, batch_df: DataFrame, label: str) -> DataFrame:
    """Idempotently append a micro-batch to an input log and return the stored rows."""
    if log.has(label):
        consume_batch(batch_df)
    else:
        log.append(batch_df, label)
    return log.labelled(label)
