"""Jobs that process the pixel table, whose rasters may be incomplete, unordered and heavily skewed in size."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from patchscout.functions.images import lower_hex
from patchscout.operators import geometry, neighborhoods, pixels
from patchscout.operators.pixels import with_color
from patchscout.settings import RIGHT_ANGLES, scale_range
from patchscout.sources.storage import write_table
from patchscout.sources.tables import load, load_pixels

DEFAULT_SCALES = scale_range(0.5, 2.0, 0.5)


def pixel_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raster's dimensions and its counts of non-null, null and absent pixels."""
    return pixels.pixel_extent(load_pixels(spark, data_dir))


def missing_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of null or absent pixels so they can be refetched or masked."""
    return pixels.missing_pixels(load_pixels(spark, data_dir))


def raster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raster's pixel count, mean gray value and centred norm, which are used to normalise scores."""
    return pixels.gray_statistics(
        pixels.distinct_pixels(load_pixels(spark, data_dir))
    ).drop("min_gray", "max_gray")


def remap_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each coordinate map, such as a lens correction, to every raster."""
    return with_color(
        geometry.remap(
            load_pixels(spark, data_dir), load(spark, data_dir, "pixel_maps")
        )
    )


def scale_sweep(
    spark: SparkSession, data_dir: str, scales: Iterable[float] = DEFAULT_SCALES
) -> DataFrame:
    """Resample every raster at each scale."""
    return with_color(geometry.scale_sweep(load_pixels(spark, data_dir), scales))


def rotation_sweep(
    spark: SparkSession, data_dir: str, degrees: Iterable[int] = RIGHT_ANGLES
) -> DataFrame:
    """Rotate every raster counter-clockwise by each angle. Only right angles are supported."""
    return with_color(geometry.rotation_sweep(load_pixels(spark, data_dir), degrees))


def pack_raster_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None, side: int = 32
) -> DataFrame:
    """Write the rasters as 8-bit tiles so that large rasters can be viewed one tile at a time."""
    tiles = pixels.to_tiles(load_pixels(spark, data_dir), side)
    return (
        write_table(tiles, output)
        .withColumn("data_hex", lower_hex("data"))
        .drop("data")
    )


def sliding_patches(
    spark: SparkSession, data_dir: str, width: int = 3, height: int = 2
) -> DataFrame:
    """Return the pixels of the sliding window at each inner anchor."""
    return with_color(
        neighborhoods.sliding_patches(load_pixels(spark, data_dir), width, height)
    )


def neighborhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel with the sums of the 3x3 windows centred on it and starting at it."""
    window_bounds = {"centered_sum": (-1, 1), "forward_sum": (0, 2)}
    return neighborhoods.neighborhood_sum(load_pixels(spark, data_dir), window_bounds)


def box_sums(
    spark: SparkSession, data_dir: str, width: int = 8, height: int = 6
) -> DataFrame:
    """Sum the gray values in a template-sized box at every anchor where the box is in bounds."""
    return neighborhoods.box_sum(load_pixels(spark, data_dir), width, height)


def summed_area_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write summed-area tables (2D prefix sums), which give any box's sum and contrast in four lookups."""
    return write_table(
        neighborhoods.summed_area_table(load_pixels(spark, data_dir)), output
    )


def full_pyramids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each raster's full pyramid (repeated 2x downsampling) and return per-level dimensions and statistics."""
    source_df = load_pixels(spark, data_dir)
    pyramids = write_table(geometry.pyramid(source_df), output)
    all_levels = pyramids.unionByName(
        geometry.pyramid_sizes(source_df), allowMissingColumns=True
    )
    return pixels.gray_statistics(all_levels).select(
        "raster_id",
        "level",
        "width",
        "height",
        "pixel_count",
        "mean_gray",
        "min_gray",
        "max_gray",
    )
