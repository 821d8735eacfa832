"""Run template matching on image files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from patchscout.operators.bank import TemplateBank
from patchscout.operators.matching import find_matches
from patchscout.sources.folders import decode_contents
from patchscout.streaming.table import StreamedTable

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 100_000
) -> DataFrame:
    """Stream the ``file_name`` and ``content`` of files that arrive in a folder, regardless of file age.

    Spark treats files whose names start with a dot or an underscore as incomplete uploads and skips them.
    To include them in the search, deliver them as rows in Parquet files; see ``load_stream``.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files = (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(folder)
    )
    return files.select(substring_index("path", "/", -1).alias("file_name"), "content")


class FolderMatches(StreamedTable):
    """Template matches for each image in a file stream. The template bank must be keyed by ``template_name``."""

    schema = "image_name string, template_name string, rotation int, scale double, x int, y int, coef double"

    def __init__(self, spark: SparkSession, location: str, bank: TemplateBank):
        super().__init__(spark, location)
        self.bank = bank

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.selectExpr("file_name AS image_name", "content")

    def changes(self, batch: DataFrame, label: str) -> DataFrame:
        matches = find_matches(
            decode_contents(batch, "image_name").drop("status"), self.bank
        )
        return matches.drop("template_width", "template_height", "used_pixels")
