"""Tables backed by an append-only change log, so the cost of a batch is proportional to the rows it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from patchscout.batches import columns_except
from patchscout.sources.storage import VersionedOutput

COMPACTED = "compacted"


class ChangeLog:
    """An append-only log of Parquet commits with a fixed schema. Each row is tagged with its ``commit`` number.

    Files are sorted by the ``order`` columns and have Bloom filters on them, so lookups can skip
    files and pages that cannot contain the key.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, order: Sequence[str] = ()
    ):
        self.spark = spark
        self.output = VersionedOutput(location)
        self.schema = f"{schema}, commit bigint"
        self.order = order

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def has(self, label: str) -> bool:
        """Return whether a commit with the given label exists."""
        return any(commit.label == label for commit in self.output.commits())

    def append(self, changes: DataFrame, label: str = "changes") -> None:
        """Append the rows as a single atomic commit."""
        if self.order:
            changes = changes.sortWithinPartitions(*self.order)
        bloom_options = [
            "adaptive.enabled",
            *(f"enabled#{column}" for column in self.order),
        ]
        with self.output.commit(label) as commit:
            writer = changes.withColumn(
                "commit", lit(commit.number).cast("bigint")
            ).write
            writer.options(
                **{f"parquet.bloom.filter.{option}": True for option in bloom_options}
            ).parquet(commit.folder)

    def labelled(self, label: str) -> DataFrame:
        """Read the rows from all commits with the given label."""
        return self._read(
            [commit.folder for commit in self.output.commits() if commit.label == label]
        )

    def rows(self) -> DataFrame:
        """Read all rows, starting from the latest compaction if there is one."""
        commits = self.output.commits()
        last_compaction = max(
            (commit.number for commit in commits if commit.label == COMPACTED),
            default=0,
        )
        return self._read(
            [commit.folder for commit in commits if commit.number >= last_compaction]
        )

    def compact(self, snapshot: DataFrame) -> None:
        """Commit a ``snapshot`` of the rows to retain, superseding all earlier commits."""
        self.append(snapshot, COMPACTED)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest commit number for each key."""
    value_columns = columns_except(df, *keys, "commit")
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_columns), "commit").alias("row"))
        .select(*keys, "row.*")
    )
