"""Operations on pixel rows: raster sizes, completeness checks, statistics and conversion to bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchscout.batches import (
    OutputChunk,
    map_rows,
    columns_except,
    repartition_by_keys,
)
from patchscout.functions.color import centered_norm, mean_intensity, to_color
from patchscout.functions.images import image_struct
from patchscout.operators import runs
from patchscout.operators.runs import ABSENT, RUN_LENGTH, BlockLayout, raster_keys

RUNS_PER_SEGMENT = 8192


def with_color(pixels: DataFrame) -> DataFrame:
    """Convert the ``lum3`` column back to the gray value ``color``."""
    return pixels.withColumn("lum3", to_color()).withColumnRenamed("lum3", "color")


def distinct_pixels(pixels: DataFrame) -> DataFrame:
    """Deduplicate pixel rows."""
    return runs.unpack(runs.pack(pixels))


def distinct_pixels_with_size(pixels: DataFrame) -> DataFrame:
    """Deduplicate pixel rows and add the raster size. Rows that already have a size are assumed to be distinct."""
    return (
        pixels
        if "width" in pixels.columns
        else runs.unpack(runs.with_size(runs.pack(pixels)))
    )


def pixel_grid(pixels: DataFrame) -> DataFrame:
    """Return one row per raster position, with the raster size and an ``is_stored`` flag. Absent pixels have null ``lum3``."""
    dense_grid = runs.explode_positions(runs.with_gaps_filled(runs.pack(pixels))).where(
        "x < width"
    )
    value_exprs = (
        "if(value >= 0, value, NULL) AS lum3",
        f"value != {ABSENT} AS is_stored",
    )
    return dense_grid.selectExpr(*columns_except(dense_grid, "value"), *value_exprs)


def missing_pixels(pixels: DataFrame) -> DataFrame:
    """Return the raster positions that have no value, with a ``reason`` of 'null_color' or 'absent'."""
    missing = pixel_grid(pixels).where("lum3 IS NULL")
    return missing.selectExpr(
        *raster_keys(pixels),
        "x",
        "y",
        "if(is_stored, 'null_color', 'absent') AS reason",
    )


def pixel_extent(pixels: DataFrame) -> DataFrame:
    """Infer each raster's size from its maximum coordinates and count its non-null, null and absent pixels."""
    return (
        distinct_pixels(pixels)
        .groupBy(*raster_keys(pixels))
        .agg(
            expr("max(x) + 1 AS width"),
            expr("max(y) + 1 AS height"),
            expr("count(lum3) AS pixel_count"),
            expr("count_if(lum3 IS NULL) AS null_count"),
        )
        .withColumn(
            "absent_count", expr("bigint(width) * height - pixel_count - null_count")
        )
    )


def gray_statistics(pixels: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and centred norm of each raster's gray values. Expects deduplicated rows."""
    aggregates = pixels.groupBy(*columns_except(pixels, "x", "y", "lum3")).agg(
        expr("count(lum3) AS pixel_count"),
        expr("sum(lum3) AS total"),
        expr("sum(lum3 * lum3) AS squares"),
        expr("min(lum3) / 3 AS min_gray"),
        expr("max(lum3) / 3 AS max_gray"),
    )
    return aggregates.withColumns(
        {"mean_gray": mean_intensity(), "centered_norm": centered_norm()}
    ).drop("total", "squares")


def _gray_bytes(values: np.ndarray) -> bytes:
    return (np.maximum(values, 0) // 3).astype(np.uint8).tobytes()


def to_tiles(pixels: DataFrame, side: int) -> DataFrame:
    """Assemble pixel rows into 8-bit tiles, skipping tiles that have no rows.

    Gray values are rounded down and missing values are filled with 0. The output has the raster keys,
    ``tile_x``, ``tile_y``, the tile's ``width`` and ``height``, and ``data``.
    """

    def build_tile(
        tile_x: int,
        tile_y: int,
        raster_width: int,
        raster_height: int,
        packed_runs: np.ndarray,
    ) -> Iterator[OutputChunk]:
        width = min(side, raster_width - tile_x * side)
        height = min(side, raster_height - tile_y * side)
        values = runs.paint(packed_runs, tile_x * side, tile_y * side, width, height)
        if values.max() > ABSENT:
            yield {
                "tile_x": tile_x,
                "tile_y": tile_y,
                "width": width,
                "height": height,
                "data": _gray_bytes(values),
            }

    blocks = BlockLayout(side).gather(runs.with_size(runs.pack(pixels)))
    schema = "tile_x int, tile_y int, width int, height int, data binary"
    return map_rows(
        blocks,
        build_tile,
        ["block_x", "block_y", "width", "height", "runs"],
        schema,
        raster_keys(pixels),
    )


def to_segments(
    pixels: DataFrame, runs_per_segment: int = RUNS_PER_SEGMENT
) -> DataFrame:
    """Serialize each raster into row-major byte segments of bounded length, with the raster size, ``offset`` and ``data``.

    Gray values are rounded down and missing values are filled with 0.
    """
    raster_columns = [*raster_keys(pixels), "width", "height"]
    segment_index = expr(
        f"(y * ceil(width / {RUN_LENGTH}) + run) div {runs_per_segment}"
    )
    segmented_runs = runs.with_gaps_filled(runs.pack(pixels)).withColumn(
        "segment", segment_index
    )
    segments = (
        repartition_by_keys(segmented_runs, *raster_columns, "segment")
        .groupBy(*raster_columns, "segment")
        .agg(expr(runs.collect_runs_sql()))
    )

    def concat_runs(width: int, packed_runs: np.ndarray) -> Iterator[OutputChunk]:
        packed_runs = packed_runs[np.lexsort((packed_runs["run"], packed_runs["y"]))]
        x = packed_runs["run"][:, None] * RUN_LENGTH + np.arange(RUN_LENGTH)
        yield {
            "offset": packed_runs["y"][0] * width + x[0, 0],
            "data": _gray_bytes(runs.decode_runs(packed_runs)[x < width]),
        }

    return map_rows(
        segments,
        concat_runs,
        ["width", "runs"],
        "offset bigint, data binary",
        raster_columns,
    )


def to_raster(pixels: DataFrame) -> DataFrame:
    """Concatenate the output of :func:`to_segments` into single-channel image rows. Spark limits a row to 2 GB."""
    keys = raster_keys(pixels)
    concatenated_data = expr("listagg(data) WITHIN GROUP (ORDER BY offset) AS data")
    rasters = (
        to_segments(pixels).groupBy(*keys, "width", "height").agg(concatenated_data)
    )
    return rasters.select(*keys, image_struct(1).alias("image"))
