"""Assemble scans from lines that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchscout.functions.images import IMAGE_TYPE
from patchscout.operators.joins import filter_by_ids
from patchscout.operators.scans import assemble_scans, get_latest_lines
from patchscout.sources.change_log import ChangeLog
from patchscout.sources.tables import SCHEMAS
from patchscout.streaming.table import StreamedTable, log_input_batch


class AssembledScans(StreamedTable):
    """One row per scan received so far, including its image once the scan is complete.

    A line can be resent at any time, so lines are stored in a Parquet log rather than in the state
    store. Each batch reassembles only the scans for which it contains lines.
    """

    schema = f"scan_id bigint, line_count int, is_complete boolean, image {IMAGE_TYPE}"
    keys = ("scan_id",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.lines = ChangeLog(
            spark, f"{self.location}/lines", SCHEMAS["scan_lines"], order=["scan_id"]
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def changes(self, batch: DataFrame, label: str) -> DataFrame:
        new_lines = log_input_batch(self.lines, batch, label)
        return assemble_scans(filter_by_ids(self.lines.rows(), new_lines, "scan_id"))

    def compact(self) -> None:
        """Compact the table and the lines log, keeping only the latest version of each line."""
        super().compact()
        self.lines.compact(
            get_latest_lines(self.lines.rows()).repartitionByRange("scan_id", "y")
        )
