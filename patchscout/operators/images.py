"""Operators on image rows: headers, channels, grayscale conversion and resizing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from patchscout.batches import (
    OutputChunk,
    map_rows,
    columns_except,
    repartition_by_keys,
)
from patchscout.functions.color import (
    centered_norm,
    lum3_of_pixel,
    mean_intensity,
    pixel_at,
    extract_channel,
)
from patchscout.functions.geometry import explode_range
from patchscout.functions.images import IMAGE_TYPE, is_grayscale, is_valid
from patchscout.kernels import rasters
from patchscout.settings import SearchSettings, validate_scales

REGION_COLUMNS = ("x_min", "x_max", "y_min", "y_max")

# Images are exploded into pixel rows in bands of this many lines, so a large image is spread across tasks.
LINES_PER_BAND = 64


def distinct_valid_images(images: DataFrame) -> DataFrame:
    """Return the valid images, deduplicated on the non-image columns."""
    return images.where(is_valid()).dropDuplicates(columns_except(images, "image"))


def image_header(images: DataFrame) -> DataFrame:
    """Return each image's origin, size and channel count, and whether it is valid and grayscale."""
    keys = columns_except(images, "image")
    fields = [f"image.{name}" for name in ("origin", "width", "height", "n_channels")]
    headers = images.select(
        *keys, *fields, is_valid().alias("is_valid"), is_grayscale().alias("is_gray")
    )
    return headers.distinct()


def _split_into_bands(
    images: DataFrame, start: str = "0", stop: str = "height"
) -> DataFrame:
    """Split lines ``[start, stop)`` into distinct, repartitioned bands whose ``data`` starts at line ``top``."""
    keys = [*columns_except(images, "image"), "width", "height", "n_channels"]
    band_index = explode_range(
        "0", f"int(ceil((bigint({stop}) - {start}) / {LINES_PER_BAND}))"
    )
    bands = images.select("*", "image.*").withColumn("band", band_index)
    bands = bands.withColumn("top", expr(f"{start} + band * {LINES_PER_BAND}"))
    line_count_sql = f"least({stop} - top, {LINES_PER_BAND})"
    data_sql = f"substring(data, top * width * n_channels + 1, {line_count_sql} * width * n_channels) AS data"
    return repartition_by_keys(
        bands.selectExpr(*keys, "top", data_sql), *keys, "top"
    ).distinct()


def _explode_pixels(
    bands: DataFrame, start: str = "0", stop: str = "width"
) -> DataFrame:
    """Explode bands into one row per ``pixel``. Splitting into lines first avoids copying band data to every row."""
    keys = columns_except(bands, "top", "data")
    line_sql = (
        "substring(data, dy * width * n_channels + 1, width * n_channels) AS line"
    )
    lines = bands.withColumn(
        "dy", explode_range("0", "int(length(data) div (width * n_channels))")
    )
    positions = lines.selectExpr(*keys, "top + dy AS y", line_sql).withColumn(
        "x", explode_range(start, stop)
    )
    return positions.select(*keys, "x", "y", pixel_at("line", "x").alias("pixel"))


def _as_gray(pixels: DataFrame) -> DataFrame:
    return pixels.withColumn("lum3", lum3_of_pixel("pixel")).drop("n_channels", "pixel")


def explode_samples(images: DataFrame) -> DataFrame:
    """Explode each valid image into one row per byte: ``x``, ``y``, ``channel`` and the unsigned ``value``."""
    values = F.slice(
        array(*(extract_channel("pixel", channel) for channel in range(4))),
        1,
        col("n_channels"),
    )
    pixels = _explode_pixels(_split_into_bands(images.where(is_valid())))
    return pixels.select(
        *columns_except(images, "image"),
        "x",
        "y",
        posexplode(values).alias("channel", "value"),
    )


def to_gray(images: DataFrame) -> DataFrame:
    """Convert valid images to grayscale pixel rows using the unweighted mean of the colour channels, ignoring alpha."""
    return _as_gray(_explode_pixels(_split_into_bands(images.where(is_valid()))))


def crop_to_gray(regions: DataFrame) -> DataFrame:
    """Crop each row's valid ``image`` to its half-open region and return grayscale pixel rows; null means unbounded.

    Only the region's bytes are unpacked, and pixels keep their original image coordinates.
    """
    bands = _split_into_bands(regions, "greatest(y_min, 0)", "least(y_max, height)")
    return _as_gray(
        _explode_pixels(bands, "greatest(x_min, 0)", "least(x_max, width)")
    ).drop(*REGION_COLUMNS)


def _map_samples(
    images: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def kernel(image: dict) -> Iterator[OutputChunk]:
        samples = transform(rasters.image_to_array(image))
        if samples.size:
            yield {"image": rasters.array_to_image(samples, image["origin"])}

    return map_rows(
        images,
        kernel,
        ["image"],
        f"image {IMAGE_TYPE}",
        columns_except(images, "image"),
    )


def drop_alpha(images: DataFrame) -> DataFrame:
    """Drop the alpha channel from each valid image. Colours are unchanged, even for transparent pixels."""
    return _map_samples(distinct_valid_images(images), lambda samples: samples[..., :3])


def resize_images(images: DataFrame, scale: float) -> DataFrame:
    """Resize each valid image using nearest-neighbour interpolation, dropping images that become empty."""
    (scale,) = validate_scales([scale])
    return _map_samples(
        distinct_valid_images(images), lambda samples: rasters.resize(samples, scale)
    )


def build_variant_rasters(images: DataFrame, settings: SearchSettings) -> DataFrame:
    """Build each image's grayscale variants at level 1 as single-channel ``image`` rows, rounding intensities down.

    ``pixel_count``, ``mean_gray`` and ``centered_norm`` are computed before rounding.
    """

    def kernel(image: dict) -> Iterator[OutputChunk]:
        lum3 = rasters.image_to_lum3(image)
        for rotation, scale in product(settings.rotations, settings.scales):
            grays = rasters.halve(
                rasters.rotate_and_resize(lum3, rotation, scale), settings.levels - 1
            ).astype(np.int64)
            if grays.size:
                stats = {
                    "pixel_count": grays.size,
                    "total": grays.sum(),
                    "squares": np.vdot(grays, grays),
                }
                yield {
                    "rotation": rotation,
                    "scale": scale,
                    "image": rasters.array_to_image(grays // 3),
                    **stats,
                }

    schema = f"rotation int, scale double, image {IMAGE_TYPE}, pixel_count bigint, total bigint, squares bigint"
    variants = map_rows(
        images, kernel, ["image"], schema, columns_except(images, "image")
    )
    return variants.withColumns(
        {"mean_gray": mean_intensity(), "centered_norm": centered_norm()}
    ).drop("total", "squares")
