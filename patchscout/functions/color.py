"""Colour arithmetic on image bytes and packed ARGB pixels.

Gray values are represented as ``lum3``, three times the intensity: blue + green + red, an integer
in 0..765. Integer sums are exact, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lpad,
    raise_error,
    shiftright,
    transform,
    unhex,
    when,
)

MAX_LUM3 = 765

# Bit offset of each channel in a packed 32-bit pixel.
ARGB_SHIFTS = {"alpha": 24, "red": 16, "green": 8, "blue": 0}


def pixel_at(scanline: str, x: str, n_channels: str = "n_channels") -> Column:
    """Read pixel ``x`` of a scanline as an unsigned integer, with channel 0 in the most significant byte."""
    return expr(
        f"bigint(conv(hex(substring({scanline}, {x} * {n_channels} + 1, {n_channels})), 16, 10))"
    )


def extract_channel(
    pixel: str, channel: str | int, n_channels: str = "n_channels"
) -> Column:
    """Extract one channel from a pixel returned by :func:`pixel_at`."""
    return expr(f"int(shiftright({pixel}, 8 * ({n_channels} - 1 - {channel})) & 255)")


def lum3_of_pixel(pixel: str, n_channels: str = "n_channels") -> Column:
    """Compute ``lum3`` for a pixel returned by :func:`pixel_at`, ignoring alpha."""
    blue, green, red = (
        extract_channel(pixel, f"least({channel}, {n_channels} - 1)", n_channels)
        for channel in range(3)
    )
    return blue + green + red


def to_lum3(intensity: Column) -> Column:
    """Convert a gray value to the nearest ``lum3``. Values outside 0..255 fail the job instead of wrapping around."""
    return when(intensity.between(0, 255), (intensity * 3 + 0.5).cast("int")).when(
        intensity.isNotNull(), raise_error("gray values must lie in 0..255")
    )


def to_color(lum3: str = "lum3") -> Column:
    """Convert a ``lum3`` column back to a gray value, or a sum of gray values."""
    return col(lum3) / 3


def mean_intensity(count_col: str = "pixel_count", sum_col: str = "total") -> Column:
    """Compute the mean intensity from the count and sum of ``lum3`` values, or null if there are none."""
    return expr(f"try_divide({sum_col}, 3 * {count_col})")


def centered_norm(
    count_col: str = "pixel_count", sum_col: str = "total", sum_sq_col: str = "squares"
) -> Column:
    """Compute the L2 norm of the mean-centered intensities from ``lum3`` aggregates.

    The subtraction uses decimal arithmetic, so the norm is exactly 0 for a constant raster of any size.
    """
    scaled_variance = f"cast({count_col} AS decimal(18)) * {sum_sq_col} - cast({sum_col} AS decimal(18)) * {sum_col}"
    return expr(f"sqrt(try_divide(double({scaled_variance}), {count_col})) / 3")


def _channel(pixel: Column, name: str) -> Column:
    return shiftright(pixel, ARGB_SHIFTS[name]).bitwiseAND(255)


def unpack_argb(pixel: Column) -> list[Column]:
    """Unpack a signed 32-bit pixel into alpha, red, green and blue columns, each in 0..255."""
    return [_channel(pixel, name).alias(name) for name in ARGB_SHIFTS]


def grayscale_argb(pixel: Column) -> Column:
    """Convert a packed pixel to grayscale using the floor of the RGB mean, preserving alpha."""
    rgb_sum = (
        _channel(pixel, "red") + _channel(pixel, "green") + _channel(pixel, "blue")
    )
    return pixel.bitwiseAND(~0xFFFFFF).bitwiseOR((rgb_sum / 3).cast("int") * 0x010101)


def bgra_bytes(pixels: Column) -> Column:
    """Convert an array of packed pixels to image bytes in BGRA order."""

    def to_bgra_hex(pixel: Column) -> Column:
        channels = ("blue", "green", "red", "alpha")
        return concat(
            *(lpad(F.hex(_channel(pixel, name)), 2, "0") for name in channels)
        )

    return unhex(array_join(transform(pixels, to_bgra_hex), ""))
