"""Sliding-window operations on pixel rows: patches, box sums and summed-area tables.

Sums are computed per block, with neighbouring pixels replicated into each block's halo during the
shuffle, so their cost does not depend on the window size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit

from patchscout.batches import OutputChunk, map_rows
from patchscout.kernels.rasters import box_totals, summed_area
from patchscout.operators import runs
from patchscout.operators.pixels import distinct_pixels_with_size
from patchscout.operators.runs import ABSENT, BlockLayout, raster_keys

BLOCK_SIDE = 128


def sliding_patches(
    pixels: DataFrame, width: int, height: int, include_last: bool = False
) -> DataFrame:
    """Return one row per anchor ``(x, y)`` and stored pixel in its window, at offset ``(dx, dy)``.

    The last column and row of anchors at which a window fits are excluded unless ``include_last`` is set.
    """
    comparison_op = "<=" if include_last else "<"
    return (
        distinct_pixels_with_size(pixels)
        .withColumn("dy", expr(f"explode(sequence(0, {height - 1}, 1))"))
        .where(f"y >= dy AND y - dy {comparison_op} height - {height}")
        .withColumn("dx", expr(f"explode(sequence(0, {width - 1}, 1))"))
        .where(f"x >= dx AND x - dx {comparison_op} width - {width}")
        .selectExpr(
            *raster_keys(pixels), "x - dx AS x", "y - dy AS y", "dx", "dy", "lum3"
        )
    )


def _sum_and_count_tables(values: np.ndarray) -> np.ndarray:
    """Build two summed-area tables for a block: one of its values and one of its non-null counts."""
    return summed_area(np.array([np.maximum(values, 0), values >= 0]))


def _values_and_squares(values: np.ndarray) -> np.ndarray:
    """Return a block's values and their squares, filling missing values with 0."""
    filled = np.maximum(values, 0).astype(np.int64)
    return np.array([filled, filled * filled])


def box_sum(
    pixels: DataFrame, width: int, height: int, block_side: int = BLOCK_SIDE
) -> DataFrame:
    """Compute ``box_sum`` (the sum of gray values) and ``pixel_count`` for every non-empty, in-bounds box."""
    side = max(block_side, width, height)

    def kernel(
        block_x: int,
        block_y: int,
        raster_width: int,
        raster_height: int,
        packed_runs: np.ndarray,
    ) -> Iterator[OutputChunk]:
        left, top = block_x * side, block_y * side
        extent = min(side + width - 1, raster_width - left), min(
            side + height - 1, raster_height - top
        )
        sums, counts = box_totals(
            _sum_and_count_tables(runs.paint(packed_runs, left, top, *extent)),
            width,
            height,
        )
        y, x = counts.nonzero()
        yield {
            "x": x + left,
            "y": y + top,
            "box_sum": sums[y, x] / 3,
            "pixel_count": counts[y, x],
        }

    blocks = BlockLayout(side, after_x=width - 1, after_y=height - 1).gather(
        runs.with_size(runs.pack(pixels))
    )
    schema = "x int, y int, box_sum double, pixel_count int"
    return map_rows(
        blocks,
        kernel,
        ["block_x", "block_y", "width", "height", "runs"],
        schema,
        raster_keys(pixels),
    )


def neighborhood_sum(
    pixels: DataFrame,
    offset_ranges: Mapping[str, tuple[int, int]],
    block_side: int = BLOCK_SIDE,
) -> DataFrame:
    """Return each stored pixel with its ``color`` and one gray-value sum column per entry in ``offset_ranges``.

    Each entry gives the minimum and maximum offset on both axes. A sum with no non-null inputs is null.
    """
    halo_before = max(0, *(-min_offset for min_offset, _ in offset_ranges.values()))
    halo_after = max(0, *(max_offset for _, max_offset in offset_ranges.values()))
    layout = BlockLayout(
        max(block_side, halo_before + halo_after), halo_before, halo_after, halo_after
    )

    def kernel(
        block_x: int, block_y: int, packed_runs: np.ndarray
    ) -> Iterator[OutputChunk]:
        left, top, values = layout.paint(block_x, block_y, packed_runs)
        tables = _sum_and_count_tables(
            np.pad(values, (0, halo_after), constant_values=ABSENT)
        )
        interior = slice(halo_before, halo_before + layout.side)
        row, column = (
            index + halo_before
            for index in (values[interior, interior] > ABSENT).nonzero()
        )
        lum3 = values[row, column]
        chunk = {
            "x": column + left,
            "y": row + top,
            "color": np.where(lum3 >= 0, lum3 / 3, np.nan),
        }
        for name, (min_offset, max_offset) in offset_ranges.items():
            side = max_offset - min_offset + 1
            sums, counts = box_totals(tables, side, side)[
                :, row + min_offset, column + min_offset
            ]
            chunk[name] = np.where(counts > 0, sums / 3, np.nan)
        yield chunk

    blocks = layout.gather(runs.pack(pixels))
    schema = ", ".join(
        ["x int, y int, color double", *(f"{name} double" for name in offset_ranges)]
    )
    return map_rows(
        blocks, kernel, ["block_x", "block_y", "runs"], schema, raster_keys(pixels)
    )


def summed_area_table(pixels: DataFrame, block_side: int = BLOCK_SIDE) -> DataFrame:
    """Compute inclusive 2D prefix sums of the gray values and their squares at each stored pixel.

    A running sum over a whole raster would run in a single task. Instead, each block receives the
    preceding blocks' sums as an extra first row and column, then computes its prefix sums locally.
    Only non-empty blocks are processed, so the cost does not depend on how far apart they are.
    """
    layout = BlockLayout(block_side)
    keys = raster_keys(pixels)
    block_keys = [*keys, "block_x", "block_y"]
    blocks = layout.gather(runs.pack(pixels).drop("width", "height"))
    prefix_sums = _block_prefix_sums(blocks, keys, layout)

    def kernel(
        block_x: int, block_y: int, packed_runs: np.ndarray, carry_in: np.ndarray
    ) -> Iterator[OutputChunk]:
        left, top, values = layout.paint(block_x, block_y, packed_runs)
        height, width = values.shape
        planes = np.zeros((2, height + 1, width + 1), np.int64)
        planes[:, 1:, 1:] = _values_and_squares(values)
        carry_in = carry_in[(carry_in["dy"] < height) & (carry_in["dx"] < width)]
        planes[:, carry_in["dy"] + 1, carry_in["dx"] + 1] = (
            carry_in["total"],
            carry_in["squares"],
        )
        row, column = (values > ABSENT).nonzero()
        totals, squares = planes.cumsum(axis=1).cumsum(axis=2)[:, row + 1, column + 1]
        yield {
            "x": column + left,
            "y": row + top,
            "area_sum": totals / 3,
            "area_square_sum": squares / 9,
        }

    blocks_with_prefix_sums = blocks.join(prefix_sums, block_keys, "left")
    schema = "x int, y int, area_sum double, area_square_sum double"
    return map_rows(
        blocks_with_prefix_sums,
        kernel,
        ["block_x", "block_y", "runs", "carried"],
        schema,
        keys,
    )


def _block_prefix_sums(
    blocks: DataFrame, keys: list[str], layout: BlockLayout
) -> DataFrame:
    """Collect each block's non-zero prefix sums: left of each row (dx = -1), above each column (dy = -1) and above-left."""

    def sum_rows_and_columns(
        block_x: int, block_y: int, packed_runs: np.ndarray
    ) -> Iterator[OutputChunk]:
        planes = _values_and_squares(layout.paint(block_x, block_y, packed_runs)[2])
        for index_col, reduced_col, axis in (("dy", "dx", 2), ("dx", "dy", 1)):
            totals, squares = planes.sum(axis=axis)
            yield {
                index_col: np.arange(len(totals)),
                reduced_col: np.full(len(totals), -1),
                "total": totals,
                "squares": squares,
            }

    block_keys = [*keys, "block_x", "block_y"]
    schema = "dy int, dx int, total bigint, squares bigint"
    line_sums = map_rows(
        blocks, sum_rows_and_columns, ["block_x", "block_y", "runs"], schema, block_keys
    )
    line_window = Window.partitionBy(
        *keys, "dy", "dx", expr("if(dy >= 0, block_y, block_x)")
    )
    edge_sums = line_sums.withColumns(
        _exclusive_prefix_sums(line_window.orderBy("block_x", "block_y"))
    )
    corner_sums = _corner_prefix_sums(
        line_sums.where("dy >= 0").groupBy(*block_keys).agg(*_conditional_sums()), keys
    )
    prefix_sums = edge_sums.unionByName(
        corner_sums.withColumns({"dy": lit(-1), "dx": lit(-1)})
    ).where("total > 0")
    return prefix_sums.groupBy(*block_keys).agg(
        expr("collect_list(struct(dy, dx, total, squares)) AS carried")
    )


def _corner_prefix_sums(block_totals: DataFrame, keys: list[str]) -> DataFrame:
    """For each block, sum all blocks strictly above and to the left of it.

    The preceding block columns decompose into one aligned range per set bit of ``block_x``, as in a
    Fenwick tree. Each range is then prefix-summed over its non-empty block rows.
    """
    bit_lengths = (
        block_totals.groupBy(*keys)
        .agg(expr("length(bin(nullif(max(block_x), 0))) AS bits"))
        .where("bits > 0")
    )
    block_ranges = block_totals.join(bit_lengths, keys).withColumn(
        "bit", expr("explode(sequence(0, bits - 1))")
    )
    block_ranges = block_ranges.selectExpr(
        "*", "shiftright(block_x, bit + 1) AS pair", "getbit(block_x, bit) = 1 AS asks"
    )
    query_blocks = expr("collect_list(block_x) FILTER (WHERE asks) AS askers")
    row_sums = block_ranges.groupBy(*keys, "bit", "pair", "block_y").agg(
        *_conditional_sums("NOT asks"), query_blocks
    )
    prefix_sums = row_sums.withColumns(
        _exclusive_prefix_sums(
            Window.partitionBy(*keys, "bit", "pair").orderBy("block_y")
        )
    )
    return (
        prefix_sums.withColumn("block_x", explode("askers"))
        .groupBy(*keys, "block_x", "block_y")
        .agg(*_conditional_sums())
    )


def _conditional_sums(condition: str = "true") -> list[Column]:
    return [
        expr(f"sum(if({condition}, {name}, 0)) AS {name}")
        for name in ("total", "squares")
    ]


def _exclusive_prefix_sums(window: WindowSpec) -> dict[str, Column]:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: coalesce(F.sum(name).over(preceding_rows), lit(0))
        for name in ("total", "squares")
    }
