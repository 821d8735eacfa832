"""Small test tables covering edge cases. All images, names and corrupt data are synthetic."""

from __future__ import annotations

import math
import struct
import zlib
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchscout.sources.tables import SCHEMAS
from tests.brute_force.basics import predict_png_byte, resize

INT_MAX = 2**31 - 1
BIG_ID = 2**60
START_TIME = datetime(2024, 3, 9, 23, 50, tzinfo=UTC)


def image_struct(pixels, origin=None):
    pixels = np.atleast_3d(np.asarray(pixels, np.uint8))
    height, width, channels = pixels.shape
    mode = 8 * (channels - 1)
    return {
        "origin": origin,
        "height": height,
        "width": width,
        "n_channels": channels,
        "mode": mode,
        "data": pixels.tobytes(),
    }


def png_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def build_png(samples, colour_type, filters=(0, 1, 2, 3, 4), extra=b"", bit_depth=8):
    """Build a PNG from samples already in PNG byte order, cycling through ``filters`` by scanline."""
    height, width, bytes_per_pixel = samples.shape
    lines = np.pad(samples, ((1, 0), (1, 0), (0, 0))).reshape(height + 1, -1).tolist()
    filtered = bytearray()
    for y in range(height):
        filter_type, above, line = filters[y % len(filters)], lines[y], lines[y + 1]
        filtered.append(filter_type)
        filtered.extend(
            (
                line[i + bytes_per_pixel]
                - predict_png_byte(
                    filter_type, line[i], above[i + bytes_per_pixel], above[i]
                )
            )
            % 256
            for i in range(width * bytes_per_pixel)
        )
    data = zlib.compress(filtered)
    header = png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0)
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + extra
        + png_chunk(b"IDAT", data[:9])
        + png_chunk(b"IDAT", data[9:])
        + png_chunk(b"IEND", b"")
    )


def encode_png(pixels):
    """Encode pixels as a PNG. Color input must be in BGR(A) channel order."""
    channels = pixels.shape[2]
    samples = (
        pixels if channels < 3 else np.dstack([pixels[..., 2::-1], pixels[..., 3:]])
    )
    return build_png(samples, {1: 0, 2: 4, 3: 2, 4: 6}[channels])


def encode_bmp(pixels, top_down=False):
    height, width, _ = pixels.shape
    lines = np.pad(pixels.reshape(height, -1), ((0, 0), (0, -3 * width % 4)))[
        :: 1 if top_down else -1
    ]
    header = struct.pack("<IiiHH24x", 40, width, -height if top_down else height, 1, 24)
    return struct.pack("<2sI4xI", b"BM", 54 + lines.size, 54) + header + lines.tobytes()


def write_rows(path, table, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


class EdgeCaseTables:
    """Generates all test tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)
        self.patterns = self._patterns()
        self.planted: list[dict] = []
        self.pictures = self._pictures()

    def write(self, folder: Path) -> Path:
        for table in SCHEMAS:
            rows = getattr(self, table)()
            if table not in (
                "image_files",
                "template_files",
                "mixed_files",
                "templates",
                "pixel_maps",
            ):
                rows += rows[::7] + rows[:1] * 20
            write_rows(
                folder / f"{table}.parquet",
                table,
                [rows[index] for index in self.random.permutation(len(rows))],
            )
        return folder

    def _noise(self, *shape, low=0, high=256):
        return self.random.integers(low, high, shape).astype(np.uint8)

    def _number(self, low, high):
        return int(self.random.integers(low, high))

    def _pick(self, *options):
        return options[self._number(0, len(options))]

    def _mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.88 else self._pick(*edge_cases)

    def _patterns(self):
        masked = self._noise(6, 5, 4)
        blob = 250 * np.exp(-((np.indices((8, 9)) - 3.7) ** 2).sum(axis=0) / 14)
        masked[:2, :3, 3] = 0
        return {
            1: self._noise(4, 6, 1),
            2: masked,
            BIG_ID + 3: blob.astype(np.uint8)[..., None].repeat(3, axis=2),
            4: np.full((3, 4, 3), (31, 20, 10), np.uint8),
            5: self._noise(1, 1, 1),
            6: self._noise(2, 49, 1),
            7: self._noise(3, 3, 4) * np.array([1, 1, 1, 0], np.uint8),
            8: (np.indices((4, 4)).sum(axis=0) % 2 * 200).astype(np.uint8)[..., None],
        }

    def _plant(self, image_id, canvas, x, y):
        template_id = self._pick(1, 2, BIG_ID + 3)
        rotation = self._mostly(0, 90, 180, 270)
        scale = self._mostly(1.0, 1.5)
        patch = resize(
            np.rot90(self.patterns[template_id][..., :3].mean(axis=2), rotation // 90),
            scale,
        )
        x = min(x, canvas.shape[1] - patch.shape[1])
        y = min(y, canvas.shape[0] - patch.shape[0])
        noisy_patch = 0.8 * patch + self._noise(*patch.shape, high=40)
        canvas[y : y + patch.shape[0], x : x + patch.shape[1], :3] = noisy_patch[
            ..., None
        ]
        self.planted.append(
            {
                "image_id": image_id,
                "template_id": template_id,
                "rotation": rotation,
                "scale": scale,
                "x": x,
                "y": y,
            }
        )

    def _pictures(self):
        images = {}
        for index in range(24):
            canvas = self._noise(
                *self._mostly((17, 22), (16, 15), (14, 55)),
                self._pick(1, 3, 4),
                low=90,
                high=150,
            )
            self._plant(
                BIG_ID + index, canvas, self._number(0, 20), self._number(0, 15)
            )
            self._plant(BIG_ID + index, canvas, self._pick(0, 2, 4), self._pick(0, 4))
            images[BIG_ID + index] = canvas
        images[30] = self._noise(18, 530, 1, low=90, high=150)
        for x in (20, 252, 508, 600):
            self._plant(30, images[30], x, 4)
        images[31] = np.full((17, 22, 3), (31, 20, 10), np.uint8)
        images[32] = np.tile(self.patterns[8], (3, 3, 1))
        images[33] = self.patterns[1]
        images[34] = self._noise(1, 1, 4)
        images[35] = self._noise(9, 1, 3)
        images[36] = (
            250 * np.exp(-((np.indices((30, 31)) - 15) ** 2).sum(axis=0) / 90)
        ).astype(np.uint8)[..., None]
        return images

    def templates(self):
        rows = [
            {"template_id": key, "image": image_struct(pixels)}
            for key, pixels in self.patterns.items()
        ]
        return [
            *rows,
            {"template_id": 9, "image": None},
            {"template_id": 10, "image": {**rows[0]["image"], "data": b"x"}},
        ]

    def images(self):
        structs = {
            image_id: image_struct(
                pixels, self._mostly(f"cam/{image_id % 29}", None, "Cam/1")
            )
            for image_id, pixels in self.pictures.items()
        }
        valid_image = image_struct(self._noise(8, 8, 1), "cam/3")
        invalid_fields = [
            {"data": None},
            {"width": None},
            {"width": -8, "height": -8},
            {"width": 4, "n_channels": 2},
            {"width": INT_MAX, "height": INT_MAX, "n_channels": 4},
            {"width": 0, "data": b""},
        ]
        structs |= {40: None} | {
            41 + index: valid_image | fields
            for index, fields in enumerate(invalid_fields)
        }
        rows, captured_at = [], START_TIME
        for image_id, image in structs.items():
            captured_at += timedelta(
                seconds=self._pick(0, 0, 5, 30, 60, 60.000001, 300)
            )
            timestamps = {
                "captured_at": self._mostly(captured_at, None, START_TIME),
                "arrived_at": START_TIME + timedelta(hours=self._pick(0, 1, 30)),
            }
            rows.append(
                {
                    "image_id": image_id,
                    "camera_id": self._mostly(7, BIG_ID, None),
                    **timestamps,
                    "image": image,
                }
            )
        return rows

    def _files(self, images):
        name_formats = [
            "_hidden {}.png",
            ".{}",
            "50% [a]#{},+.PNG",
            "zdjęcie 検査 {}.bmp",
            "a:b{{c}}*{}?",
            "%41{}",
            "x" * 230 + "{}",
            "{}.gz",
        ]
        files = {}
        for index, pixels in enumerate(images):
            as_bmp = pixels.shape[2] == 3 and index % 3
            name = name_formats[index % len(name_formats)].format(index)
            files[name] = (
                encode_bmp(pixels, top_down=index % 3 == 1)
                if as_bmp
                else encode_png(pixels)
            )
        valid_png = encode_png(self._noise(6, 7, 2))
        palette = png_chunk(b"PLTE", self._noise(5, 3).tobytes())
        files |= {
            "twin.png": valid_png,
            "Twin.png": valid_png,
            "palette": build_png(self._noise(9, 8, 1, high=5), 3, extra=palette),
        }
        files |= {
            "cut.png": valid_png[:-1],
            "half.png": valid_png[:60],
            "cut.bmp": encode_bmp(self._noise(4, 4, 3))[:-2],
        }
        files |= {
            "empty.png": b"",
            "notes.txt": b"BM is not a bitmap",
            "folder.png": None,
        }
        return [
            {"file_name": name, "modified_at": START_TIME, "content": content}
            for name, content in files.items()
        ]

    def image_files(self):
        return self._files(list(self.pictures.values())[12:])

    def template_files(self):
        return self._files(self.patterns.values())

    def mixed_files(self):
        return self.template_files()

    def panels(self):
        return self.images()

    def pixels(self):
        rows = []
        rasters = {
            key: self.pictures[key][..., :3].mean(axis=2)
            for key in (BIG_ID, BIG_ID + 1, 30, 31, 32, 34, 35)
        }
        rasters |= {50: self._noise(3, 49) / 3, 51: self._noise(140, 133) / 3}
        for raster_id, raster in rasters.items():
            for (y, x), color in np.ndenumerate(raster):
                rand = self.random.random() if raster_id in (BIG_ID, 30, 51) else 1
                if rand > (0.9 if raster_id == 51 else 0.004):
                    rows.append(
                        {
                            "raster_id": raster_id,
                            "x": x,
                            "y": y,
                            "color": None if 0.995 < rand < 1 else float(color),
                        }
                    )
        sparse_rows = [
            (52, 3, 2, None),
            (52, 0, 0, None),
            (53, 300, 5, 255.0),
            (53, 1, 270, 0.0),
            (53, 299, 269, 1 / 3),
        ]
        return rows + [
            dict(zip(("raster_id", "x", "y", "color"), row)) for row in sparse_rows
        ]

    def pixel_maps(self):
        source_coords = [
            (0, 0),
            (0, 0),
            (3, 2),
            (None, 1),
            (1, None),
            (-1, 0),
            (300, 5),
            (INT_MAX, INT_MAX),
        ]
        return [
            {"map_id": index % 2, "x": index, "y": 0, "source_x": x, "source_y": y}
            for index, (x, y) in enumerate(source_coords)
        ]

    def scan_lines(self):
        rows = []
        for scan_id in range(30):
            height = self._number(1, 4)
            for y in [*range(height), self._mostly(0, -1, height, INT_MAX)][
                self._mostly(0, 2) :
            ]:
                argb = [
                    self._number(-(2**31), 2**31),
                    self._pick(-1, 0, INT_MAX, -(2**31)),
                ]
                line = {
                    "height": self._mostly(height, height, None, 9),
                    "argb": self._mostly(argb, None, [], [None, 5], [7]),
                }
                sent_at = START_TIME + timedelta(seconds=self._number(0, 2))
                rows.append(
                    {
                        "line_id": BIG_ID + len(rows),
                        "scan_id": scan_id,
                        "y": y,
                        **line,
                        "sent_at": sent_at,
                    }
                )
        return rows

    def _near_planted(self):
        placement = dict(self._pick(*self.planted, *self.planted[:2] * 10))
        placement["image_id"] = self._mostly(
            placement["image_id"], 31, 32, 36, 36, 40, 999
        )
        placement["template_id"] = self._mostly(placement["template_id"], 4, 8, 9, 999)
        for axis in "xy":
            placement[axis] = self._mostly(
                placement[axis] + self._pick(0, 0, 0, 0, 1, -1, 2, -3),
                8,
                15,
                -1,
                INT_MAX,
                -(2**31),
            )
        return placement

    def search_requests(self):
        rows = []
        scale_ranges = [
            ("0.9", "1.2", "0.1"),
            ("0.1", "0.3", "0.1"),
            ("1", "99.99", "49"),
            ("1", "2", "0"),
            ("0", "1", "1"),
            ("2", None, None),
        ]
        for index in range(160):
            placement = self._near_planted()
            scales = self._pick(
                (None, None, None), ("1", "1.5", None), self._pick(*scale_ranges)
            )
            rows.append(
                {
                    "request_id": BIG_ID + index,
                    "requested_at": START_TIME,
                    "image_id": self._mostly(placement["image_id"], None, 30, 30),
                    "template_id": self._mostly(placement["template_id"], None, 1),
                    **{
                        name: self._pick(None, None, None, -(2**31), 0, 3, INT_MAX)
                        for name in ("x_min", "y_min")
                    },
                    **{
                        name: self._pick(None, None, None, INT_MAX, 300, 9, -4)
                        for name in ("x_max", "y_max")
                    },
                    "rotations": self._mostly(
                        self._pick(None, [0, 90, 90], [270, 180, 0]),
                        [],
                        [0, None],
                        [45],
                    ),
                    **{
                        f"scale_{name}": value and Decimal(value)
                        for name, value in zip(("min", "max", "step"), scales)
                    },
                    "levels": self._mostly(
                        self._pick(None, 1, 2, 3), 0, -1, 6, INT_MAX
                    ),
                    "success_rate": self._mostly(
                        self._pick(None, 60, 90), 0, 0, 100, 101, -1
                    ),
                }
            )
        return rows

    def match_reports(self):
        rows = []
        for index in range(900):
            placement = self._near_planted()
            placement["rotation"] = self._mostly(
                placement["rotation"], 45, -90, 360, 90
            )
            placement["scale"] = self._mostly(
                placement["scale"], 0.0, -1.0, 0.1, 0.75, 1e300, math.inf
            )
            seen_at = START_TIME + timedelta(
                seconds=60 * self._number(0, 200) + self._pick(0, 0, 0.000001, 59)
            )
            coefficient = self._pick(0.8, 0.9, self.random.uniform(0.5, 1))
            rows.append(
                {
                    "report_id": BIG_ID + index,
                    "camera_id": self._mostly(7, BIG_ID, None),
                    **placement,
                    **{
                        f"template_{dimension}": self._mostly(
                            self._pick(4, 6, 9), None, 0, 1, 70, INT_MAX
                        )
                        for dimension in ("width", "height")
                    },
                    "coefficient": self._mostly(
                        coefficient,
                        None,
                        math.nan,
                        math.inf,
                        -math.inf,
                        0.6999996,
                        0.6999994,
                        1e308,
                    ),
                    "seen_at": self._mostly(seen_at, None),
                    "received_at": seen_at
                    + timedelta(seconds=self._pick(0, 600, 600.000001, 90_000)),
                }
            )
        return rows

    def reviews(self):
        rows = []
        for index in range(400):
            placement = self._near_planted()
            is_match = self._mostly(placement in self.planted, None, True, False)
            rows.append(
                {
                    "review_id": BIG_ID + index,
                    **placement,
                    "is_match": is_match,
                    "reviewed_at": START_TIME,
                }
            )
        return rows
