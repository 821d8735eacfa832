"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patchscout.functions.color import to_lum3
from patchscout.functions.images import IMAGE_TYPE

FILES_SCHEMA = "file_name string, modified_at timestamp, content binary"

SCHEMAS = {
    "image_files": FILES_SCHEMA,
    "template_files": FILES_SCHEMA,
    "images": f"image_id bigint, camera_id bigint, captured_at timestamp, arrived_at timestamp, image {IMAGE_TYPE}",
    "templates": f"template_id bigint, image {IMAGE_TYPE}",
    "pixels": "raster_id bigint, x int, y int, color double",
    "scan_lines": "line_id bigint, scan_id bigint, y int, height int, argb array<int>, sent_at timestamp",
    "pixel_maps": "map_id bigint, x int, y int, source_x int, source_y int",
    "search_requests": """
        request_id bigint, requested_at timestamp, image_id bigint, template_id bigint,
        x_min int, x_max int, y_min int, y_max int, rotations array<int>,
        scale_min decimal(4,2), scale_max decimal(4,2), scale_step decimal(4,2), levels int, success_rate int""",
    "match_reports": """
        report_id bigint, camera_id bigint, image_id bigint, template_id bigint, rotation int, scale double,
        x int, y int, template_width int, template_height int, coefficient double,
        seen_at timestamp, received_at timestamp""",
    "reviews": """
        review_id bigint, image_id bigint, template_id bigint, x int, y int,
        is_match boolean, reviewed_at timestamp""",
    "mixed_files": FILES_SCHEMA,
    "panels": f"image_id bigint, image {IMAGE_TYPE}",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<table>.parquet``, including duplicate and invalid rows."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``image_id`` and ``image`` columns of the images table."""
    return load(spark, data_dir, "images").select("image_id", "image")


def load_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pixels table, converting its grayscale values to ``lum3``."""
    return load(spark, data_dir, "pixels").select(
        "raster_id", "x", "y", to_lum3(col("color")).alias("lum3")
    )


def load_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the given table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.option("maxFileAge", "36500d").parquet(folder)
