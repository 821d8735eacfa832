"""Jobs that export tables as PNG files. Each job reads its files back and returns their metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patchscout.functions.scores import is_accepted
from patchscout.operators import rendering
from patchscout.operators.pixels import to_segments
from patchscout.operators.placements import PAIR_KEYS, crop_windows
from patchscout.operators.rankings import best_placements
from patchscout.plans.inputs import load_bank
from patchscout.sources import png_files
from patchscout.sources.storage import VersionedOutput, checkpoint, new_workspace
from patchscout.sources.tables import load, load_images, load_pixels


def _publish_images(images_df: DataFrame, output: str | None, *keys: str) -> DataFrame:
    """Commit the images as the current version of ``output`` and return their rows with each file's size and digest."""
    with VersionedOutput(
        output or new_workspace(images_df.sparkSession, "pictures")
    ).commit() as commit:
        manifest = png_files.write_images(
            images_df, commit.folder, png_files.png_name(*keys)
        )
    return png_files.describe_images(manifest, commit.folder)


def export_rasters_as_png(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write each raster in the pixel table as a single grayscale PNG, regardless of size.

    Replacing existing output requires ``overwrite``.
    """
    segments = to_segments(load_pixels(spark, data_dir))
    with VersionedOutput(output or new_workspace(spark, "rasters")).commit(
        overwrite=overwrite
    ) as commit:
        manifest = png_files.write_rasters(
            segments, commit.folder, png_files.png_name("raster_id")
        )
    return png_files.describe_rasters(manifest, commit.folder).drop("png_name")


def export_match_crops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the best match of each template in each image as a PNG for manual review."""
    images = load_images(spark, data_dir)
    bank = load_bank(spark, data_dir)
    best_matches = checkpoint(
        best_placements(images, bank).where("is_match").select(*PAIR_KEYS, "x", "y")
    )
    files = _publish_images(
        crop_windows(best_matches, images, bank.templates), output, *PAIR_KEYS
    )
    return files.select(
        *PAIR_KEYS, "x", "y", "width", "height", "n_channels", "data_sha256"
    )


def draw_match_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a grayscale copy of each reported image, annotated with the bounding boxes of accepted reports."""
    boxes = load(spark, data_dir, "match_reports").where(is_accepted())
    files = _publish_images(
        rendering.draw_boxes(boxes, load_images(spark, data_dir)), output, "image_id"
    )
    return files.select(
        "image_id",
        "width",
        "height",
        "box_count",
        col("data_sha256").alias("gray_sha256"),
    )


def export_score_pngs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a grayscale heatmap per image showing the best score across templates at each position."""
    heatmaps = rendering.render_score_heatmaps(
        load_images(spark, data_dir), load_bank(spark, data_dir)
    )
    files = _publish_images(heatmaps, output, "image_id")
    return files.select(
        "image_id",
        "width",
        "height",
        "max_byte",
        col("data_sha256").alias("gray_sha256"),
    )
