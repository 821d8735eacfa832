"""Split rasters into overlapping grayscale tiles, the unit of work for every search.

A tile owns a square of anchors and holds all pixels that their windows cover. Tiles are partitioned
by raster and position, so a large raster is distributed across the cluster, memory per task is
bounded, and images are deduplicated before they are scored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patchscout.batches import (
    OutputChunk,
    first_indices_by_key,
    map_batches,
    map_rows,
    columns_except,
    repartition_by_keys,
)
from patchscout.functions.images import is_valid
from patchscout.kernels.correlation import MASKED_PIXEL, TileSpan, TileStack
from patchscout.kernels.rasters import halve, image_to_lum3
from patchscout.operators import runs
from patchscout.operators.geometry import filter_region, pyramid
from patchscout.settings import Region

TILE_SIDE = 256
TILE_COLUMNS = ("across", "down", "grays")
TILE_SCHEMA = "across array<int>, down array<int>, grays binary"

# Spark's default shuffle codec only compresses repeated sequences, which are rare in photos. zstd adds entropy coding.
GRAYS_CODEC = "zstd"

# Small tiles of the same shape are stacked up to this many pixels, which keeps the working set in the CPU cache.
STACK_PIXELS = 1 << 16

# When only matches are needed, tiles are padded with masked pixels to a multiple of this, so more can be stacked.
PADDING_STEP = 8


@dataclass(frozen=True)
class Tiling:
    """Configuration for splitting rasters into tiles for one search.

    Rasters are first downsampled by half ``halvings`` times. A window extends ``reach_x`` and
    ``reach_y`` pixels beyond its anchor, and a tile can also score anchors within ``margin`` of those
    it owns. With ``padded``, raster sizes are ignored and out-of-bounds pixels are masked. Tiles
    outside ``region`` are pruned before the shuffle where the raster sizes allow it.
    """

    reach_x: int
    reach_y: int
    halvings: int = 0
    margin: int = 0
    padded: bool = False
    side: int = TILE_SIDE
    region: Region = Region()

    @property
    def step(self) -> int:
        """Side length of the square that a tile owns. It grows with the overlap, which would otherwise dominate."""
        return max(self.side, self.reach_x, self.reach_y, 2 * self.margin)

    def cut(self, rasters: DataFrame) -> DataFrame:
        """Split image rows or pixel rows into tiles, preserving the raster keys."""
        return (
            self._cut_images(rasters)
            if "image" in rasters.columns
            else self._cut_pixels(rasters)
        )

    def _tile(
        self, grays: np.ndarray, x_span: TileSpan, y_span: TileSpan
    ) -> OutputChunk:
        if self.padded:
            height, width = (side + -side % PADDING_STEP for side in grays.shape)
            grays = _pad_grays(grays, width, height)
            x_span, y_span = (
                TileSpan(
                    span.start + length,
                    span.start,
                    span.start + length,
                    span.own_start,
                    span.own_start + self.step,
                )
                for span, length in ((x_span, width), (y_span, height))
            )
        compressed = pa.compress(grays.tobytes(), GRAYS_CODEC, asbytes=True)
        return {"across": list(x_span), "down": list(y_span), "grays": compressed}

    def _cut_images(self, images: DataFrame) -> DataFrame:
        keys = columns_except(images, "image")

        def kernel(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
            row_indices = first_indices_by_key(batch, keys)
            for row, image in zip(
                row_indices.tolist(), batch["image"].take(row_indices).to_pylist()
            ):
                full_stack = TileStack.whole(halve(image_to_lum3(image), self.halvings))
                if full_stack.touches(*self.region):
                    region_stack = full_stack.within(
                        *self.region, self.reach_x, self.reach_y
                    )
                    for tile in region_stack.tiles(
                        self.step, self.reach_x, self.reach_y, self.margin
                    ):
                        yield {
                            "row": row,
                            **self._tile(tile.grays[0], tile.across, tile.down),
                        }

        valid_images = images.where(is_valid()).withColumn(
            "image", col("image").dropFields("origin", "mode")
        )
        tile_keys = [*keys, "across", "down"]
        return repartition_by_keys(
            map_batches(valid_images, kernel, TILE_SCHEMA, keys), *tile_keys
        ).dropDuplicates(tile_keys)

    def _cut_pixels(self, pixels: DataFrame) -> DataFrame:
        if self.halvings:
            pixels = pyramid(pixels, self.halvings + 1).where("level = 1").drop("level")
        if self.padded and self.region != Region():
            x_min, x_max, y_min, y_max = self.region
            pixels = filter_region(
                pixels, x_min, x_max + self.reach_x, y_min, y_max + self.reach_y
            )
        layout = runs.BlockLayout(
            self.step,
            self.margin,
            self.margin + self.reach_x,
            self.margin + self.reach_y,
        )

        def kernel(
            block_x: int, block_y: int, block_runs: np.ndarray, *raster_size: int
        ) -> Iterator[OutputChunk]:
            left, top, values = layout.paint(block_x, block_y, block_runs)
            width, height = raster_size or (
                left + values.shape[1],
                top + values.shape[0],
            )
            x_span = TileSpan.around(
                block_x * self.step, width, self.step, self.margin, layout.after_x
            )
            y_span = TileSpan.around(
                block_y * self.step, height, self.step, self.margin, layout.after_y
            )
            if x_span.own_start < width and y_span.own_start < height:
                values = np.maximum(
                    values[y_span.start - top :, x_span.start - left :], MASKED_PIXEL
                )
                yield self._tile(
                    _pad_grays(
                        values, x_span.stop - x_span.start, y_span.stop - y_span.start
                    ),
                    x_span,
                    y_span,
                )

        packed_rows = (
            runs.pack(pixels) if self.padded else runs.with_size(runs.pack(pixels))
        )
        input_columns = ["block_x", "block_y", "runs"] + (
            [] if self.padded else ["width", "height"]
        )
        return map_rows(
            layout.gather(packed_rows),
            kernel,
            input_columns,
            TILE_SCHEMA,
            runs.raster_keys(pixels),
        )


def _pad_grays(grays: np.ndarray, width: int, height: int) -> np.ndarray:
    canvas = np.full((height, width), MASKED_PIXEL, np.int16)
    canvas[: grays.shape[0], : grays.shape[1]] = grays
    return canvas


def stack_tiles(
    batch: pa.RecordBatch, row_indices: Iterable[int]
) -> Iterator[tuple[np.ndarray, TileStack]]:
    """Group the selected tiles of a batch by span and yield each stack with the source row index of every layer."""
    x_spans, y_spans = (
        batch[name].flatten().to_numpy().reshape(-1, len(TileSpan._fields))
        for name in ("across", "down")
    )
    rows_by_span = defaultdict(list)
    grays = batch["grays"]
    for row in row_indices:
        rows_by_span[
            TileSpan(*x_spans[row].tolist()), TileSpan(*y_spans[row].tolist())
        ].append(row)
    for (x_span, y_span), group_rows in rows_by_span.items():
        height = y_span.stop - y_span.start
        width = x_span.stop - x_span.start
        max_layers, tile_bytes = (
            max(STACK_PIXELS // (height * width), 1),
            height * width * np.dtype(np.int16).itemsize,
        )
        for start in range(0, len(group_rows), max_layers):
            stack_rows = group_rows[start : start + max_layers]
            tiles = (
                pa.decompress(grays[row].as_py(), tile_bytes, GRAYS_CODEC, asbytes=True)
                for row in stack_rows
            )
            pixels = np.frombuffer(b"".join(tiles), np.int16)
            yield np.array(stack_rows), TileStack(
                pixels.reshape(-1, height, width), x_span, y_span
            )
