"""Visualization: bounding-box overlays and grayscale score heatmaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from patchscout.batches import OutputChunk, map_rows, columns_except
from patchscout.functions.images import IMAGE_TYPE
from patchscout.kernels.correlation import TileStack, to_millionths
from patchscout.kernels.rasters import array_to_image, image_to_lum3
from patchscout.operators.bank import KeyedVariants, TemplateBank
from patchscout.operators.images import distinct_valid_images
from patchscout.operators.joins import salted_join
from patchscout.operators.reports import BOX

WHITE = 255


def draw_boxes(boxes: DataFrame, images: DataFrame) -> DataFrame:
    """Draw white box outlines on a grayscale copy of each valid image that has boxes, and add its distinct ``box_count``."""
    image_sizes = images.select("image_id", "image.width", "image.height")
    boxes_with_image_size = salted_join(
        boxes.select("image_id", *BOX), image_sizes, "image_id"
    )
    images_with_edges = (
        distinct_valid_images(images.select("image_id", "image"))
        .hint("merge")
        .join(
            boxes_with_image_size.groupBy("image_id").agg(
                count("*").alias("box_count")
            ),
            "image_id",
        )
        .join(_visible_box_edges(boxes_with_image_size), "image_id", "left")
    )

    def draw_edges(image: dict, edges: np.ndarray) -> Iterator[OutputChunk]:
        canvas = image_to_lum3(image) // 3
        for is_vertical, line_index, first, last in edges.tolist():
            (canvas.T if is_vertical else canvas)[line_index, first : last + 1] = WHITE
        yield {"image": array_to_image(canvas)}

    return map_rows(
        images_with_edges,
        draw_edges,
        ["image", "strokes"],
        f"image {IMAGE_TYPE}",
        ["image_id", "box_count"],
    )


def _visible_box_edges(boxes: DataFrame) -> DataFrame:
    """Collect each image's visible box edges as (is vertical, row or column index, first pixel, last pixel).

    Edges are clipped to the image and merged by start pixel before they are collected, so an
    image has at most two edges per pixel regardless of its number of boxes.
    """
    right = "bigint(x) + template_width - 1"
    bottom = "bigint(y) + template_height - 1"
    horizontal_bounds = f"greatest(x, 0), least({right}, width - 1), height"
    vertical_bounds = f"greatest(y, 0), least({bottom}, height - 1), width"
    edges_sql = f"""stack(4,
        false, bigint(y), {horizontal_bounds},
        false, {bottom}, {horizontal_bounds},
        true, bigint(x), {vertical_bounds},
        true, {right}, {vertical_bounds})"""
    return (
        boxes.selectExpr(
            "image_id", f"{edges_sql} AS (upright, line, first, last, lines)"
        )
        .where("line >= 0 AND line < lines AND first <= last")
        .groupBy("image_id", "upright", "line", "first")
        .agg(F.max("last").alias("last"))
        .groupBy("image_id")
        .agg(collect_list(struct("upright", "line", "first", "last")).alias("strokes"))
    )


def render_score_heatmaps(images: DataFrame, bank: TemplateBank) -> DataFrame:
    """For each valid image, render a grayscale ``image`` of the best full-resolution score per anchor, with its ``max_byte``.

    A score of 1 is white; negative and missing scores are black.
    """

    def render_tiles(
        stack: TileStack, variants: KeyedVariants
    ) -> Iterator[OutputChunk]:
        x_span, y_span = stack.across, stack.down
        max_scores = np.zeros(
            (
                len(stack.grays),
                y_span.own_stop - y_span.own_start,
                x_span.own_stop - x_span.own_start,
            )
        )
        for _, variant in variants:
            if variant.fits(stack.grays):
                scores = stack.owned(stack.scores(variant.pattern())).values
                target_view = max_scores[:, : scores.shape[1], : scores.shape[2]]
                np.fmax(target_view, scores, out=target_view)
        geometry = {
            "width": x_span.side,
            "height": y_span.side,
            "x": x_span.own_start,
            "y": y_span.own_start,
        }
        for layer, intensities in enumerate(
            (WHITE * to_millionths(max_scores).astype(np.int32) // 1_000_000).astype(
                np.uint8
            )
        ):
            yield {
                "layer": layer,
                **geometry,
                "tile_width": intensities.shape[1],
                "shades": intensities.tobytes(),
            }

    def stitch_tiles(
        width: int, height: int, tiles: np.ndarray
    ) -> Iterator[OutputChunk]:
        canvas = np.zeros((height, width), np.uint8)
        for x, y, tile_width, data in tiles.tolist():
            intensities = np.frombuffer(data, np.uint8).reshape(-1, tile_width)
            target_view = canvas[y : y + len(intensities), x : x + tile_width]
            np.maximum(target_view, intensities, out=target_view)
        yield {"max_byte": int(canvas.max()), "image": array_to_image(canvas)}

    keys = columns_except(images, "image")
    schema = "width int, height int, x int, y int, tile_width int, shades binary"
    tiles_per_image = (
        bank.scan_tiles(bank.tiling().cut(images), render_tiles, schema)
        .groupBy(*keys, "width", "height")
        .agg(collect_list(struct("x", "y", "tile_width", "shades")).alias("tiles"))
    )
    return map_rows(
        tiles_per_image,
        stitch_tiles,
        ["width", "height", "tiles"],
        f"max_byte int, image {IMAGE_TYPE}",
        keys,
    )
