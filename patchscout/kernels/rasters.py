"""Convert between image structs and arrays, and rotate and resize rasters."""

from __future__ import annotations

import numpy as np

# The ``mode`` field of an image struct for each channel count: OpenCV's 8-bit type codes.
MODES = {1: 0, 2: 8, 3: 16, 4: 24}


def image_to_array(image: dict) -> np.ndarray:
    """Return an image struct's data as a uint8 array of shape (height, width, channels)."""
    shape = image["height"], image["width"], image["n_channels"]
    return np.frombuffer(image["data"], np.uint8).reshape(shape)


def array_to_image(pixels: np.ndarray, origin: str | None = None) -> dict:
    """Convert a byte array to an image struct. A 2D array is treated as single-channel."""
    height, width, n_channels = np.atleast_3d(pixels).shape
    return {
        "origin": origin,
        "height": height,
        "width": width,
        "n_channels": n_channels,
        "mode": MODES[n_channels],
        "data": pixels.astype(np.uint8, copy=False).tobytes(),
    }


def image_to_lum3(image: dict) -> np.ndarray:
    """Return three times the grayscale value of each pixel in an image struct."""
    pixels = image_to_array(image)
    first_channel = pixels[..., 0].astype(np.int16)
    return (
        first_channel * 3
        if image["n_channels"] < 3
        else first_channel + pixels[..., 1] + pixels[..., 2]
    )


def desaturate(pixels: np.ndarray) -> np.ndarray:
    """Return a copy with the three colour channels set to their mean, rounded down. Alpha is unchanged."""
    desaturated = pixels.copy()
    if pixels.shape[2] >= 3:
        desaturated[..., :3] = (
            pixels[..., :3].sum(axis=2, keepdims=True, dtype=np.int16) // 3
        )
    return desaturated


def source_indices(
    indices: np.ndarray, target_size: int, source_size: int
) -> np.ndarray:
    """Return the source indices for nearest-neighbour resampling, rounded half up and clamped to bounds."""
    doubled = (indices / target_size * source_size * 2).astype(np.int64)
    return np.minimum((doubled + 1) >> 1, source_size - 1)


def resize(raster: np.ndarray, scale: float) -> np.ndarray:
    """Resample the raster along its first two axes. Either dimension may shrink to zero."""
    if scale == 1:
        return raster
    for axis, source_size in enumerate(raster.shape[:2]):
        target_size = int(source_size * scale)
        raster = raster.take(
            source_indices(np.arange(target_size), target_size, source_size), axis
        )
    return raster


def halve(raster: np.ndarray, times: int) -> np.ndarray:
    """Repeatedly downsample the raster by a factor of two. This is not equivalent to a single resize."""
    for _ in range(min(times, max(raster.shape).bit_length())):
        raster = resize(raster, 0.5)
    return raster


def rotate_and_resize(raster: np.ndarray, rotation: int, scale: float) -> np.ndarray:
    """Rotate the raster counter-clockwise by a multiple of 90 degrees, then resize it."""
    return resize(np.rot90(raster, rotation // 90) if rotation else raster, scale)


def summed_area(values: np.ndarray) -> np.ndarray:
    """Build a summed-area table over the last two axes, padded with a leading row and column of zeros."""
    *batch_shape, height, width = values.shape
    table = np.zeros((*batch_shape, height + 1, width + 1), np.int64)
    np.cumsum(values, axis=-1, dtype=np.int64, out=table[..., 1:, 1:])
    return np.cumsum(table, axis=-2, out=table)


def box_totals(table: np.ndarray, width: int, height: int) -> np.ndarray:
    """Compute the sum of every ``width`` by ``height`` window from a summed-area table."""
    row_diffs = table[..., height:, :] - table[..., :-height, :]
    return row_diffs[..., width:] - row_diffs[..., :-width]
