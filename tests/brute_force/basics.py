"""Naive reference implementations of raster operations, match scoring and image decoding."""

from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view

ANGLES = (0, 90, 180, 270)


def is_valid(image):
    if image is None or any(
        image[name] is None for name in ("width", "height", "n_channels", "data")
    ):
        return False
    width = image["width"]
    height = image["height"]
    channels = image["n_channels"]
    return (
        width > 0
        and height > 0
        and channels in (1, 3, 4)
        and len(image["data"]) == width * height * channels
    )


def image_to_array(image):
    return np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], image["n_channels"]
    )


def to_gray(pixels):
    return pixels[..., :3].mean(axis=2)


@cache
def sources(side, scale, clamp=True):
    target_size = int(side * scale)
    source_indices = [
        int(Decimal(index / target_size * side).quantize(1, ROUND_HALF_UP))
        for index in range(target_size)
    ]
    return (
        [min(index, side - 1) for index in source_indices] if clamp else source_indices
    )


def resize(raster, scale):
    return raster[sources(raster.shape[0], scale)][:, sources(raster.shape[1], scale)]


def halve(raster, times=1):
    for _ in range(min(times, 40)):
        raster = resize(raster, 0.5)
    return raster


def make_variant(raster, rotation, scale):
    return resize(np.rot90(raster, rotation // 90), scale)


def score_map(image, template, inner=False, used=None):
    """Return Pearson correlations indexed by [y, x], with NaN where the window or template is constant or has a NaN."""
    rows, columns = (
        max(image_dim - template_dim + 1 - inner, 0)
        for image_dim, template_dim in zip(image.shape, template.shape)
    )
    if not (rows and columns and template.size):
        return np.empty((0, 0))
    used = np.ones(template.shape, bool) if used is None else used
    values = template[used]
    scores = np.full((rows, columns), np.nan)
    if len(set(values)) > 1:
        values = values - values.mean()
        for y, window_row in enumerate(
            sliding_window_view(image, template.shape)[:rows, :columns]
        ):
            windows = window_row[:, used]
            has_variance = windows.max(axis=1) > windows.min(axis=1)
            centered = windows[has_variance] - windows[has_variance].mean(
                axis=1, keepdims=True
            )
            scores[y, has_variance] = (
                centered
                @ values
                / np.sqrt((centered**2).sum(axis=1) * (values @ values))
            )
    return scores


def window(image, shape, x, y):
    """Return the window of the given shape anchored at (x, y), or None if it is empty or out of bounds."""
    height, width = shape[:2]
    in_bounds = (
        height
        and width
        and 0 <= x <= image.shape[1] - width
        and 0 <= y <= image.shape[0] - height
    )
    return image[y : y + height, x : x + width] if in_bounds else None


def score_at(image, template, x, y):
    patch = window(image, template.shape, x, y)
    if patch is None or patch.max() == patch.min() or template.max() == template.min():
        return None
    return float(np.corrcoef(patch.ravel(), template.ravel())[0, 1])


def to_millionths(coef):
    """Convert a score to integer millionths, rounding half away from zero."""
    return int(math.copysign(math.floor(abs(coef) * 1e6 + 0.5), coef))


def anchors(scores):
    """Return (x, y, coef) for every anchor, ordered by x and then y."""
    return [
        (x, y, None if math.isnan(coef) else coef)
        for x, column in enumerate(scores.T.tolist())
        for y, coef in enumerate(column)
    ]


def anchors_above(scores, min_score):
    return [
        (x, y, float(scores[y, x]))
        for x, y in np.argwhere(scores.T >= min_score).tolist()
    ]


def matches(scores, success_rate=70):
    return [
        anchor
        for anchor in anchors_above(scores, success_rate / 100 - 0.01)
        if to_millionths(anchor[2]) >= success_rate * 10_000
    ]


def best(candidates):
    """Return the tuple with the highest rounded score (its last field), breaking ties by the other fields ascending."""
    return min(
        candidates, key=lambda row: (-to_millionths(row[-1]), row[:-1]), default=None
    )


def best_anchor(scores):
    return (
        None
        if np.isnan(scores).all()
        else best(anchors_above(scores, np.nanmax(scores) - 0.01))
    )


def refine_matches_by_level(image, template, levels, success_rate=70):
    """Run a coarse-to-fine search and return the matches at each pyramid level."""
    if levels > 40:
        return {}
    matches_by_level = {
        1: matches(
            score_map(
                halve(image, levels - 1), halve(template, levels - 1), inner=True
            ),
            success_rate,
        )
    }
    for level in range(2, levels + 1):
        candidates = {
            (2 * x + dx, 2 * y + dy)
            for x, y, _ in matches_by_level[level - 1]
            for dx in range(-2, 3)
            for dy in range(-2, 3)
        }
        all_matches = (
            matches(
                score_map(
                    halve(image, levels - level), halve(template, levels - level)
                ),
                success_rate,
            )
            if candidates
            else []
        )
        matches_by_level[level] = [
            match for match in all_matches if match[:2] in candidates
        ]
    return matches_by_level


def in_region(request, x, y):
    meets_lower_bounds = all(
        request[name] is None or value >= request[name]
        for name, value in (("x_min", x), ("y_min", y))
    )
    return meets_lower_bounds and all(
        request[name] is None or value < request[name]
        for name, value in (("x_max", x), ("y_max", y))
    )


def is_accepted(report):
    coefficient = report["coefficient"]
    width = report["template_width"]
    height = report["template_height"]
    if None in (coefficient, width, height) or not math.isfinite(coefficient):
        return False
    return (
        to_millionths(max(min(coefficient, 2), -2)) >= 700_000
        and width > 0
        and height > 0
    )


def centered_norm(values):
    return (
        0.0
        if np.ptp(values) == 0
        else float(np.linalg.norm(np.ravel(values) - np.mean(values)))
    )


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def predict_png_byte(filter_type, left, above, upper_left):
    estimate = left + above - upper_left
    paeth = min((left, above, upper_left), key=lambda value: abs(estimate - value))
    return (0, left, above, (left + above) // 2, paeth)[filter_type]


def decode(content):
    """Decode a PNG or BMP into a grayscale or BGR(A) array. Return None for any other content."""
    try:
        if content[:2] == b"BM":
            offset, _, width, height = struct.unpack_from("<IIii", content, 10)
            stride = -(-3 * width // 4) * 4
            lines = np.frombuffer(
                content, np.uint8, stride * abs(height), offset
            ).reshape(-1, stride)
            return lines[:: -1 if height > 0 else 1, : 3 * width].reshape(-1, width, 3)
        chunks, position = defaultdict(bytes), 8
        while b"IEND" not in chunks:
            length, chunk_type = struct.unpack_from(">I4s", content, position)
            body, checksum = struct.unpack_from(f">{length}sI", content, position + 8)
            assert checksum == zlib.crc32(chunk_type + body)
            chunks[chunk_type], position = (
                chunks[chunk_type] + body,
                position + length + 12,
            )
    except (TypeError, ValueError, struct.error):
        return None
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    bytes_per_pixel = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    filtered = zlib.decompress(chunks[b"IDAT"])
    lines = [[0] * (width + 1) * bytes_per_pixel]
    for start in range(0, len(filtered), width * bytes_per_pixel + 1):
        line = [0] * bytes_per_pixel
        for index, residual in enumerate(
            filtered[start + 1 : start + 1 + width * bytes_per_pixel]
        ):
            line.append(
                (
                    residual
                    + predict_png_byte(
                        filtered[start],
                        line[index],
                        lines[-1][index + bytes_per_pixel],
                        lines[-1][index],
                    )
                )
                % 256
            )
        lines.append(line)
    pixels = np.array(lines, np.uint8).reshape(height + 1, width + 1, bytes_per_pixel)[
        1:, 1:
    ]
    if colour_type == 3:
        pixels = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[..., 0]]
    return (
        pixels[..., :1]
        if pixels.shape[2] < 3
        else np.dstack([pixels[..., 2::-1], pixels[..., 3:]])
    )


class Tables:
    """Loads the Parquet tables in a folder as Python objects."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table, *keys):
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return (
            [group[0] for group in group_rows(rows, *keys).values()] if keys else rows
        )

    def _grays(self, table, key):
        return {
            row[key]: to_gray(image_to_array(row["image"]))
            for row in self.rows(table)
            if is_valid(row["image"])
        }

    @cached_property
    def image_rows(self):
        return self.rows("images", "image_id")

    @cached_property
    def image_samples(self):
        return {
            row["image_id"]: image_to_array(row["image"])
            for row in self.image_rows
            if is_valid(row["image"])
        }

    @cached_property
    def images(self):
        return self._grays("images", "image_id")

    @cached_property
    def templates(self):
        return self._grays("templates", "template_id")

    @cached_property
    def full_maps(self):
        return {
            (image_id, template_id): score_map(image, template)
            for image_id, image, template_id, template in self.pairs()
        }

    def pairs(self):
        return [
            (*image, *template)
            for image in self.images.items()
            for template in self.templates.items()
        ]

    def known(self, rows):
        """Return (row, grayscale image, grayscale template) for each row whose image and template are valid."""
        valid_rows = (
            row
            for row in rows
            if row["image_id"] in self.images and row["template_id"] in self.templates
        )
        return [
            (row, self.images[row["image_id"]], self.templates[row["template_id"]])
            for row in valid_rows
        ]

    @cached_property
    def rasters(self):
        """A (raster_id, width, height, colors keyed by (x, y)) tuple for each raster."""
        colors = defaultdict(dict)
        for row in self.rows("pixels"):
            colors[row["raster_id"]][row["x"], row["y"]] = row["color"]
        return [
            (key, max(x for x, _ in cells) + 1, max(y for _, y in cells) + 1, cells)
            for key, cells in colors.items()
        ]

    @cached_property
    def accepted(self):
        return [
            report
            for report in self.rows("match_reports", "report_id")
            if is_accepted(report)
        ]

    @cached_property
    def pictures(self):
        """The pixel array of each decodable image file, keyed by role and file name."""
        decoded = {
            role: {
                row["file_name"]: decode(row["content"])
                for row in self.rows(f"{role}_files")
            }
            for role in ("image", "template")
        }
        return {
            role: {name: pixels for name, pixels in files.items() if pixels is not None}
            for role, files in decoded.items()
        }
