"""Schema, constructor and predicates for the image struct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, when

from patchscout.kernels.rasters import MODES

# ``data`` holds unsigned bytes in row-major order, as grayscale, BGR or BGRA.
IMAGE_TYPE = (
    "struct<origin:string,height:int,width:int,n_channels:int,mode:int,data:binary>"
)


def image_struct(
    n_channels: int, width: str | int = "width", height: str | int = "height"
) -> Column:
    """Build an image struct with a null origin from the ``data`` column."""
    header = f"{height} AS height, {width} AS width, {n_channels} AS n_channels, {MODES[n_channels]} AS mode"
    return expr(f"struct(string(NULL) AS origin, {header}, data)")


def is_valid(image: str = "image") -> Column:
    """Check that an image has positive dimensions, 1, 3 or 4 channels and a matching data length. Never null."""
    return expr(f"""coalesce(
            {image}.width > 0 AND {image}.height > 0 AND {image}.n_channels IN (1, 3, 4)
            AND length({image}.data) = double({image}.width) * {image}.height * {image}.n_channels,
            false)""")


def is_grayscale(image: str = "image") -> Column:
    """Check whether an image is single-channel, regardless of its pixel values. Null for invalid images."""
    return when(is_valid(image), col(f"{image}.n_channels") == 1)


def lower_hex(data: str) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return lower(F.hex(data))
