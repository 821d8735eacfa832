"""Pack pixel rows into runs of 32 pixels, the format in which pixel tables are shuffled.

A run row has the raster's keys, ``y``, ``run`` (its first x divided by 32) and eight bigint words
with a 16-bit code per pixel. Packing is a single ``bit_or`` hash aggregate: it runs before the
shuffle, deduplicates rows and reduces shuffle data to about two bytes per pixel. One raster may
make up a large share of a table, so to avoid skew, runs are never collected by raster alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from patchscout.batches import columns_except, repartition_by_keys
from patchscout.functions.geometry import explode_range

RUN_LENGTH = 32
WORDS = [f"word_{index}" for index in range(8)]

# A pixel is encoded as lum3 + CODE_OFFSET. The two codes below the offset decode to these sentinels.
CODE_OFFSET = 2
ABSENT, NULL = -2, -1

# Side of the square regions used to join raster sizes to runs, and the batch size for generating grids.
REGION_SIDE = 512
RUNS_PER_LOT = 1 << 16


def raster_keys(df: DataFrame) -> list[str]:
    """Return the key columns that identify a raster in a table of pixel rows or runs."""
    return columns_except(df, "width", "height", "x", "y", "lum3", "run", *WORDS)


def pack(pixels: DataFrame) -> DataFrame:
    """Pack pixel rows into runs, omitting empty runs."""
    run_keys = [*columns_except(pixels, "x", "y", "lum3"), "y", "run"]
    bits_sql = f"shiftleft(bigint(coalesce(lum3, {NULL}) + {CODE_OFFSET}), 16 * (x & 3)) AS bits"
    encoded = pixels.selectExpr(
        "*", "shiftright(x, 5) AS run", "shiftright(x, 2) & 7 AS word", bits_sql
    )
    word_aggregates = [
        expr(f"coalesce(bit_or(bits) FILTER (WHERE word = {index}), 0)").alias(name)
        for index, name in enumerate(WORDS)
    ]
    return (
        encoded.where(" AND ".join(f"{name} IS NOT NULL" for name in run_keys))
        .groupBy(*run_keys)
        .agg(*word_aggregates)
    )


def decode_value_sql(word: str, x: str) -> str:
    """Build SQL that decodes a word's value at column ``x`` to a lum3, ``NULL`` or ``ABSENT``."""
    return f"(int(shiftright({word}, 16 * int({x} & 3)) & 65535) - {CODE_OFFSET})"


def value_at_sql(x: str) -> str:
    """Build SQL that decodes a run's value at column ``x``."""
    word_cases = " ".join(
        f"WHEN {index} THEN {name}" for index, name in enumerate(WORDS)
    )
    return decode_value_sql(f"CASE shiftright({x}, 2) & 7 {word_cases} END", x)


def explode_positions(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per position, with ``x`` and the decoded ``value``."""
    keys = columns_except(runs, "y", "run", *WORDS)
    words = runs.selectExpr(
        *keys, "y", "run", f"posexplode(array({', '.join(WORDS)})) AS (place, word)"
    )
    lanes = words.selectExpr("*", "explode(array(0, 1, 2, 3)) AS lane")
    x = f"run * {RUN_LENGTH} + place * 4 + lane"
    return lanes.selectExpr(
        *keys, f"{x} AS x", "y", f"{decode_value_sql('word', 'lane')} AS value"
    )


def unpack(runs: DataFrame) -> DataFrame:
    """Unpack runs into pixel rows."""
    pixels = explode_positions(runs).where(f"value != {ABSENT}")
    return pixels.selectExpr(
        *columns_except(pixels, "value"), f"nullif(value, {NULL}) AS lum3"
    )


def _extents(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``width`` and ``height`` per group as the maximum coordinates plus one.

    A run ends at the last code of its last nonzero word; each code takes four hex digits.
    """
    end_cases = [
        f"WHEN {name} != 0 THEN {4 * index} + ceil(length(hex({name})) / 4)"
        for index, name in enumerate(WORDS)
    ]
    width_sql = f"int(max(run * {RUN_LENGTH} + CASE {' '.join(reversed(end_cases))} END)) AS width"
    return runs.groupBy(*keys).agg(expr(width_sql), expr("max(y) + 1 AS height"))


def raster_sizes(runs: DataFrame) -> DataFrame:
    """Return ``width`` and ``height`` per raster, inferred as the maximum coordinates plus one if not provided."""
    keys = raster_keys(runs)
    return (
        runs.select(*keys, "width", "height").distinct()
        if "width" in runs.columns
        else _extents(runs, keys)
    )


def with_size(runs: DataFrame) -> DataFrame:
    """Add the raster size to each run, joining by region so that a large raster does not become a hot key."""
    if "width" in runs.columns:
        return runs
    keys = raster_keys(runs)
    region_keys = [*keys, "region_x", "region_y"]
    runs_per_side = REGION_SIDE // RUN_LENGTH
    region_runs = runs.selectExpr(
        "*", f"run div {runs_per_side} AS region_x", f"y div {REGION_SIDE} AS region_y"
    )
    size_columns = {
        side: F.max(side).over(Window.partitionBy(*keys))
        for side in ("width", "height")
    }
    sizes = _extents(region_runs, region_keys).withColumns(size_columns)
    return (
        repartition_by_keys(region_runs, *region_keys)
        .join(sizes, region_keys, "left")
        .drop("region_x", "region_y")
    )


def explode_grid(
    sizes: DataFrame, step_x: int, step_y: int, column: str, row: str
) -> DataFrame:
    """Generate the ``column`` and ``row`` of every grid cell of each raster, splitting large grids across tasks."""
    column_count = f"ceil(width / {step_x})"
    cell_count = f"ceil(width / {step_x}) * ceil(height / {step_y})"
    batches = sizes.withColumn(
        "lot", explode_range("0L", f"ceil({cell_count} / {RUNS_PER_LOT})")
    )
    cells = batches.repartition(*batches.columns).withColumn(
        "cell",
        explode_range(
            f"lot * {RUNS_PER_LOT}", f"least((lot + 1) * {RUNS_PER_LOT}, {cell_count})"
        ),
    )
    return cells.selectExpr(
        *sizes.columns,
        f"int(cell % {column_count}) AS {column}",
        f"int(cell div {column_count}) AS {row}",
    )


def with_gaps_filled(runs: DataFrame) -> DataFrame:
    """Fill the gaps within each raster's bounds with empty runs and add the raster size."""
    run_keys = [*raster_keys(runs), "y", "run"]
    all_runs = explode_grid(raster_sizes(runs), RUN_LENGTH, 1, "run", "y").unionByName(
        runs, allowMissingColumns=True
    )
    aggregates = (
        expr(f"coalesce(max({name}), 0) AS {name}")
        for name in ("width", "height", *WORDS)
    )
    return repartition_by_keys(all_runs, *run_keys).groupBy(*run_keys).agg(*aggregates)


def collect_runs_sql() -> str:
    """Build SQL that collects a group's runs for :func:`decode_runs`. The group must be bounded in size."""
    return f"collect_list(struct(bigint(y) AS y, bigint(run) AS run, {', '.join(WORDS)})) AS runs"


def decode_runs(runs: np.ndarray) -> np.ndarray:
    """Decode collected runs into an array of pixel values with one row per run."""
    words = runs.view(np.int64).reshape(-1, 2 + len(WORDS))[:, 2:]
    return np.ascontiguousarray(words, "<i8").view("<i2") - np.int16(CODE_OFFSET)


def paint(runs: np.ndarray, left: int, top: int, width: int, height: int) -> np.ndarray:
    """Decode the runs that overlap a rectangle into a dense array, filling missing pixels with ``ABSENT``."""
    first_run = left // RUN_LENGTH
    canvas = np.full(
        (height, (left + width - 1) // RUN_LENGTH - first_run + 1, RUN_LENGTH),
        ABSENT,
        np.int16,
    )
    canvas[runs["y"] - top, runs["run"] - first_run] = decode_runs(runs)
    return canvas.reshape(height, -1)[:, left % RUN_LENGTH :][:, :width]


@dataclass(frozen=True)
class BlockLayout:
    """Layout for grouping runs into square blocks. Each block also includes the runs in its margins."""

    side: int
    before: int = 0
    after_x: int = 0
    after_y: int = 0

    def gather(self, runs: DataFrame) -> DataFrame:
        """Group runs into one row per non-empty block, with ``block_x``, ``block_y`` and a ``runs`` array."""
        block_keys = [*columns_except(runs, "y", "run", *WORDS), "block_x", "block_y"]
        axes = (
            ("x", f"run * {RUN_LENGTH}", RUN_LENGTH, self.after_x),
            ("y", "y", 1, self.after_y),
        )
        for axis, start, length, margin_after in axes:
            lower_bound = f"greatest({start} - {margin_after}, 0)"
            upper_bound = f"({start} + {length - 1 + self.before}L)"
            blocks_sql = f"explode(sequence(int({lower_bound} div {self.side}), int({upper_bound} div {self.side})))"
            runs = runs.selectExpr("*", f"{blocks_sql} AS block_{axis}")
        if "width" in runs.columns:
            runs = runs.where(
                f"block_x * {self.side}L < width AND block_y * {self.side}L < height"
            )
        return (
            repartition_by_keys(runs, *block_keys)
            .groupBy(*block_keys)
            .agg(expr(collect_runs_sql()))
        )

    def paint(
        self, block_x: int, block_y: int, runs: np.ndarray
    ) -> tuple[int, int, np.ndarray]:
        """Return ``(left, top, values)`` for a block and its margins, trimmed to the last populated column and row."""
        left = block_x * self.side - self.before
        top = block_y * self.side - self.before
        width = min(
            (runs["run"].max() + 1) * RUN_LENGTH - left,
            self.before + self.side + self.after_x,
        )
        values = paint(runs, left, top, width, runs["y"].max() + 1 - top)
        return (
            left,
            top,
            values[:, : np.flatnonzero(values.max(axis=0) > ABSENT).max(initial=0) + 1],
        )
