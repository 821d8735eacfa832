"""A folder search that can be interrupted at any point and resumed from its last commit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from patchscout.batches import repartition_by_keys
from patchscout.operators.bank import TemplateBank
from patchscout.operators.matching import find_matches_with_stats
from patchscout.sources.folders import (
    list_entries,
    only_pictures,
    read_entries,
    skipped_entries,
    sort_entries,
)
from patchscout.sources.storage import (
    VersionedOutput,
    checkpoint,
    write_parquet,
    new_workspace,
)

ENTRIES_PER_COMMIT = 5_000_000

ENTRIES_SCHEMA = "file_name string, status string, anchor_count bigint, match_count bigint, best_coef double"
MATCHES_SCHEMA = "file_name string, template_name string, rotation int, scale double, x int, y int, coef double"


class ResumableSearch:
    """Search a folder for a template bank's level-1 matches and track which entries have been processed.

    Entries are processed in batches. Each batch's matches and status records are committed atomically,
    so after an interruption an entry has either both or neither. A later run also picks up new files,
    but raises an error if the templates or settings have changed.
    """

    def __init__(
        self, spark: SparkSession, image_folder: str, bank: TemplateBank, output: str
    ):
        self.spark = spark
        self.image_folder = image_folder
        self.bank = bank
        self.output = VersionedOutput(output)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{commit.folder}/{table}" for commit in self.output.commits())
        )

    def entries(self) -> DataFrame:
        """Return each processed entry's status ('searched' or 'skipped'), anchor and match counts, and best score."""
        return self._read("entries", ENTRIES_SCHEMA)

    def matches(self) -> DataFrame:
        """Return the matches at the inner level-1 anchors of all processed entries."""
        return self._read("findings", MATCHES_SCHEMA).where("x IS NOT NULL")

    def run(
        self,
        entries_per_commit: int = ENTRIES_PER_COMMIT,
        max_commits: int | None = None,
    ) -> bool:
        """Search pending entries, up to ``max_commits`` batches if set. Return True if none remain."""
        if any(
            commit.label != self.bank.fingerprint for commit in self.output.commits()
        ):
            raise ValueError(
                f"{self.output.location} was begun with other templates or settings"
            )
        all_entries = list_entries(self.spark, self.image_folder)
        pending_df = checkpoint(
            all_entries.join(self.entries(), "file_name", "left_anti")
        )
        num_batches = math.ceil(pending_df.count() / entries_per_commit)
        batches = [pending_df] * num_batches
        if num_batches > 1:
            batched_df = pending_df.withColumn(
                "portion", pmod(xxhash64("file_name"), lit(num_batches))
            )
            staged_df = write_parquet(
                batched_df,
                new_workspace(self.spark, "portions"),
                partition_by=["portion"],
            )
            batches = [
                staged_df.where(col("portion") == batch_id).drop("portion")
                for batch_id in range(num_batches)
            ]
        for batch in batches[:max_commits]:
            self._search(batch)
        return max_commits is None or num_batches <= max_commits

    def _search(self, entries: DataFrame) -> None:
        entries = sort_entries(
            repartition_by_keys(entries, "file_name"), self.image_folder
        )
        images_df = only_pictures(read_entries(entries, self.image_folder))
        with self.output.commit(self.bank.fingerprint) as commit:
            results = write_parquet(
                find_matches_with_stats(images_df, self.bank, include_last=False),
                f"{commit.folder}/findings",
            )
            status_records = (
                results.unionByName(
                    entries.select("file_name"), allowMissingColumns=True
                )
                .unionByName(
                    skipped_entries(entries, results, self.image_folder),
                    allowMissingColumns=True,
                )
                .groupBy("file_name")
                .agg(
                    expr("if(count(reason) = 0, 'searched', 'skipped') AS status"),
                    expr("coalesce(sum(anchor_count), 0) AS anchor_count"),
                    expr("count(x) AS match_count"),
                    expr("max(coef) AS best_coef"),
                )
            )
            status_records.write.parquet(f"{commit.folder}/entries")
