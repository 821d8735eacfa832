"""Jobs that describe, convert and resample decoded images and scan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patchscout.functions import color
from patchscout.functions.images import lower_hex
from patchscout.operators import geometry, images
from patchscout.operators.pixels import gray_statistics, with_color
from patchscout.operators.scans import explode_line_pixels
from patchscout.settings import RIGHT_ANGLES, SearchSettings, scale_range
from patchscout.sources.storage import write_table
from patchscout.sources.tables import load, load_images

ALL_VARIANTS = SearchSettings(
    levels=2, rotations=RIGHT_ANGLES, scales=scale_range(0.5, 2.0, 0.5)
)


def _as_hex(images_df: DataFrame) -> DataFrame:
    fields = ("image.width", "image.height", "image.n_channels")
    return images_df.select(
        "image_id", *fields, lower_hex("image.data").alias("data_hex")
    )


def image_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's dimensions, channel count, and validity and grayscale flags."""
    return images.image_header(load_images(spark, data_dir))


def channel_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid images into one row per byte for per-channel analysis in SQL."""
    return images.explode_samples(load_images(spark, data_dir))


def drop_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the alpha channel from valid images and return them with hex-encoded data."""
    return _as_hex(images.drop_alpha(load_images(spark, data_dir)))


def resize_images(spark: SparkSession, data_dir: str, scale: float = 0.75) -> DataFrame:
    """Resize valid images using nearest-neighbour sampling and return them with hex-encoded data."""
    return _as_hex(images.resize_images(load_images(spark, data_dir), scale))


def gray_pixels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the grayscale value of every pixel in each valid image."""
    return write_table(
        with_color(images.to_gray(load_images(spark, data_dir))).drop(
            "width", "height"
        ),
        output,
    )


def image_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None, levels: int = 3
) -> DataFrame:
    """Write grayscale pyramids of valid images, partitioned by level to allow partition pruning."""
    pyramids = geometry.pyramid(images.to_gray(load_images(spark, data_dir)), levels)
    return write_table(with_color(pyramids), output, partition_by=["level"])


def template_variant_bank(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SearchSettings = ALL_VARIANTS,
) -> DataFrame:
    """Write the pixels of every template variant and pyramid level, and return the mean and centred norm of each."""
    rotated_df = geometry.rotation_sweep(
        images.to_gray(load(spark, data_dir, "templates")), settings.rotations
    )
    variants = geometry.pyramid(
        geometry.scale_sweep(rotated_df, settings.scales, clamp=True), settings.levels
    )
    return gray_statistics(write_table(variants, output)).drop(
        "pixel_count", "min_gray", "max_gray"
    )


def unpack_argb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each scan line pixel into alpha, red, green and blue channels."""
    pixels = explode_line_pixels(load(spark, data_dir, "scan_lines"))
    return pixels.select(
        "line_id", "scan_id", "y", "x", *color.unpack_argb(col("argb"))
    )


def grayscale_argb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each scan line pixel to grayscale as packed ARGB, preserving alpha."""
    pixels = explode_line_pixels(load(spark, data_dir, "scan_lines"))
    return pixels.select(
        "line_id", "x", color.grayscale_argb(col("argb")).alias("gray_argb")
    )
