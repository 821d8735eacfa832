"""Reference implementations of the image, scan line and pixel table jobs that do not compute match scores."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np

from tests.brute_force.basics import (
    ANGLES,
    centered_norm,
    group_rows,
    halve,
    in_region,
    is_valid,
    resize,
    sources,
    make_variant,
)


def raster_sha256(values):
    return hashlib.sha256(np.floor(values).astype(np.uint8).tobytes()).hexdigest()


def raster_to_cells(raster):
    return [
        (x, y, value)
        for y, row in enumerate(raster.tolist())
        for x, value in enumerate(row)
    ]


def to_dense_raster(width, height, cells):
    raster = np.full((height, width), np.nan)
    for (x, y), color in cells.items():
        raster[y, x] = color
    return raster


def _hex_row(key, pixels):
    return (
        key,
        pixels.shape[1],
        pixels.shape[0],
        pixels.shape[2],
        pixels.tobytes().hex(),
    )


def image_headers(tables):
    for row in tables.image_rows:
        image, valid = row["image"] or {}, is_valid(row["image"])
        header = (
            image.get(name) for name in ("origin", "width", "height", "n_channels")
        )
        yield row["image_id"], *header, valid, (
            image["n_channels"] == 1 if valid else None
        )


def channel_samples(tables):
    for image_id, pixels in tables.image_samples.items():
        yield from (
            (image_id, x, y, channel, value)
            for x, y, values in raster_to_cells(pixels)
            for channel, value in enumerate(values)
        )


def drop_alpha(tables):
    return [
        _hex_row(image_id, pixels[..., :3])
        for image_id, pixels in tables.image_samples.items()
    ]


def resize_images(tables):
    resized = {
        image_id: resize(pixels, 0.75)
        for image_id, pixels in tables.image_samples.items()
    }
    return [
        _hex_row(image_id, pixels)
        for image_id, pixels in resized.items()
        if pixels.size
    ]


def gray_pixels(tables):
    return [
        (image_id, *cell)
        for image_id, image in tables.images.items()
        for cell in raster_to_cells(image)
    ]


def image_pyramid(tables):
    for (image_id, image), level in product(tables.images.items(), (1, 2, 3)):
        raster = halve(image, 3 - level)
        yield from (
            (image_id, level, raster.shape[1], raster.shape[0], *cell)
            for cell in raster_to_cells(raster)
        )


def template_variant_bank(tables):
    scales = (0.5, 1.0, 1.5, 2.0)
    for (template_id, template), rotation, scale, level in product(
        tables.templates.items(), ANGLES, scales, (1, 2)
    ):
        raster = halve(make_variant(template, rotation, scale), 2 - level)
        if raster.size:
            yield template_id, rotation, scale, level, raster.shape[1], raster.shape[
                0
            ], raster.mean(), centered_norm(raster)


def crop_regions(tables):
    for request in tables.rows("search_requests", "request_id"):
        if request["image_id"] in tables.images:
            for x, y, color in raster_to_cells(tables.images[request["image_id"]]):
                if in_region(request, x, y):
                    yield request["request_id"], request["image_id"], x, y, color


def unpack_argb(tables):
    for line in tables.rows("scan_lines", "line_id"):
        for x, pixel in enumerate(line["argb"] or []):
            channels = (
                [None] * 4 if pixel is None else pixel.to_bytes(4, "big", signed=True)
            )
            yield line["line_id"], line["scan_id"], line["y"], x, *channels


def grayscale_argb(tables):
    for line_id, _, _, x, alpha, *rgb in unpack_argb(tables):
        yield (
            line_id,
            x,
            (
                None
                if alpha is None
                else int.from_bytes([alpha, *[sum(rgb) // 3] * 3], "big", signed=True)
            ),
        )


def pixel_extent(tables):
    for raster_id, width, height, cells in tables.rasters:
        null_count = list(cells.values()).count(None)
        yield raster_id, width, height, len(
            cells
        ) - null_count, null_count, width * height - len(cells)


def missing_pixels(tables):
    for raster_id, width, height, cells in tables.rasters:
        for position in product(range(width), range(height)):
            if cells.get(position) is None:
                yield raster_id, *position, (
                    "null_color" if position in cells else "absent"
                )


def raster_statistics(tables):
    for raster_id, _, _, cells in tables.rasters:
        values = [color for color in cells.values() if color is not None]
        yield (
            (raster_id, len(values), np.mean(values), centered_norm(values))
            if values
            else (raster_id, 0, None, None)
        )


def remap_pixels(tables):
    for (raster_id, _, _, cells), entry in product(
        tables.rasters, tables.rows("pixel_maps")
    ):
        yield raster_id, entry["map_id"], entry["x"], entry["y"], cells.get(
            (entry["source_x"], entry["source_y"])
        )


def scale_sweep(tables):
    for (raster_id, width, height, cells), scale in product(
        tables.rasters, (0.5, 1.0, 1.5, 2.0)
    ):
        columns = sources(width, scale, False)
        rows = sources(height, scale, False)
        for (x, source_x), (y, source_y) in product(
            enumerate(columns), enumerate(rows)
        ):
            yield raster_id, scale, len(columns), len(rows), x, y, cells.get(
                (source_x, source_y)
            )


def rotation_sweep(tables):
    for raster_id, width, height, cells in tables.rasters:
        for (x, y), color in cells.items():
            rotated_width, rotated_height = width, height
            for rotation in ANGLES:
                yield raster_id, rotation, rotated_width, rotated_height, x, y, color
                rotated_width, rotated_height, x, y = (
                    rotated_height,
                    rotated_width,
                    y,
                    rotated_width - 1 - x,
                )


def pack_raster_tiles(tables):
    for raster_id, width, height, cells in tables.rasters:
        raster = np.nan_to_num(to_dense_raster(width, height, cells)).astype(np.uint8)
        for tile_x, tile_y in {(x // 32, y // 32) for x, y in cells}:
            tile = raster[
                32 * tile_y : 32 * tile_y + 32, 32 * tile_x : 32 * tile_x + 32
            ]
            yield raster_id, tile_x, tile_y, tile.shape[1], tile.shape[
                0
            ], tile.tobytes().hex()


def export_rasters_as_png(tables):
    return [
        (
            raster_id,
            width,
            height,
            raster_sha256(np.nan_to_num(to_dense_raster(width, height, cells))),
        )
        for raster_id, width, height, cells in tables.rasters
    ]


def sliding_patches(tables):
    for raster_id, width, height, cells in tables.rasters:
        for x, y, dx, dy in product(
            range(width - 3), range(height - 2), range(3), range(2)
        ):
            if (x + dx, y + dy) in cells:
                yield raster_id, x, y, dx, dy, cells[x + dx, y + dy]


def _get_window_values(cells, columns, rows):
    return [
        cells[position]
        for position in product(columns, rows)
        if cells.get(position) is not None
    ]


def neighborhood_sums(tables):
    for raster_id, _, _, cells in tables.rasters:
        for (x, y), color in cells.items():
            windows = (
                _get_window_values(
                    cells,
                    range(x + offset, x + offset + 3),
                    range(y + offset, y + offset + 3),
                )
                for offset in (-1, 0)
            )
            yield raster_id, x, y, color, *(
                sum(values) if values else None for values in windows
            )


def box_sums(tables):
    for raster_id, width, height, cells in tables.rasters:
        for x, y in product(range(width - 7), range(height - 5)):
            if values := _get_window_values(cells, range(x, x + 8), range(y, y + 6)):
                yield raster_id, x, y, sum(values), len(values)


def summed_area_table(tables):
    for raster_id, width, height, cells in tables.rasters:
        raster = np.nan_to_num(to_dense_raster(width, height, cells))
        sums, sums_of_squares = (
            (raster**power).cumsum(axis=0).cumsum(axis=1) for power in (1, 2)
        )
        yield from (
            (raster_id, x, y, sums[y, x], sums_of_squares[y, x]) for x, y in cells
        )


def full_pyramids(tables):
    for raster_id, width, height, cells in tables.rasters:
        levels = [to_dense_raster(width, height, cells)]
        while min(levels[0].shape) > 1:
            levels.insert(0, halve(levels[0]))
        for level, raster in enumerate(levels, start=1):
            values = raster[~np.isnan(raster)]
            stats = (
                (values.mean(), values.min(), values.max())
                if len(values)
                else (None, None, None)
            )
            yield raster_id, level, raster.shape[1], raster.shape[0], len(
                values
            ), *stats


def draw_match_boxes(tables):
    for (image_id,), reports in group_rows(tables.accepted, "image_id").items():
        if image_id in tables.images:
            canvas = tables.images[image_id].copy()
            row, column = np.indices(canvas.shape)
            boxes = group_rows(reports, "x", "y", "template_width", "template_height")
            for x, y, width, height in boxes:
                right, bottom = x + width - 1, y + height - 1
                box_mask = (
                    (column >= x) & (column <= right) & (row >= y) & (row <= bottom)
                )
                canvas[
                    box_mask
                    & ((column == x) | (column == right) | (row == y) | (row == bottom))
                ] = 255
            yield image_id, canvas.shape[1], canvas.shape[0], len(boxes), raster_sha256(
                canvas
            )
