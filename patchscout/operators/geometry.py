"""Geometric transforms on pixel rows: cropping, rotation, resizing, pyramids and coordinate maps.

Except in :func:`remap`, target coordinates are computed from each source pixel (forward mapping), so
the output needs no join with the input and no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    lit,
    struct,
)

from patchscout.batches import columns_except, repartition_by_keys
from patchscout.functions.geometry import (
    explode_range,
    is_sampled_by_halving,
    source_index,
    rotate_coordinates,
)
from patchscout.operators import runs
from patchscout.operators.joins import LOOKUP_ROWS_PER_BLOCK, cross_join_lookup
from patchscout.operators.pixels import distinct_pixels_with_size
from patchscout.operators.runs import RUN_LENGTH, raster_keys
from patchscout.settings import validate_levels, validate_rotations, validate_scales

AXES = (("x", "width"), ("y", "height"))

# Number of pyramid levels when a raster is halved until its shorter side is one pixel.
FULL_DEPTH = "length(bin(least(width, height)))"
MAX_HALVINGS = 31

# Number of halving checks unrolled into generated code. Only one pixel in 64 reaches the slower loop for the rest.
UNROLLED_HALVINGS = 3

TARGETS_PER_CHUNK = 64


def filter_region(
    df: DataFrame,
    x_min: int | None = None,
    x_max: int | None = None,
    y_min: int | None = None,
    y_max: int | None = None,
) -> DataFrame:
    """Filter pixels or anchors to a half-open rectangle; None means unbounded."""
    for axis, lower, upper in (("x", x_min, x_max), ("y", y_min, y_max)):
        if lower is not None:
            df = df.where(col(axis) >= lower)
        if upper is not None:
            df = df.where(col(axis) < upper)
    return df


def rotation_sweep(pixels: DataFrame, degrees: Iterable[int]) -> DataFrame:
    """Rotate each raster counter-clockwise by each given multiple of 90 degrees, keyed by ``rotation``."""
    angles = explode(lit(list(validate_rotations(degrees))))
    exploded = distinct_pixels_with_size(pixels).withColumn("rotation", angles)
    return exploded.selectExpr(
        *raster_keys(pixels), "rotation", *rotate_coordinates("rotation"), "lum3"
    )


def rotate(pixels: DataFrame, degrees: int) -> DataFrame:
    """Rotate each raster counter-clockwise by 0, 90, 180 or 270 degrees."""
    (angle,) = validate_rotations([degrees])
    return distinct_pixels_with_size(pixels).selectExpr(
        *raster_keys(pixels), *rotate_coordinates(angle), "lum3"
    )


def scale_sweep(
    pixels: DataFrame, scales: Iterable[float], clamp: bool = False
) -> DataFrame:
    """Resample each raster at each scale using nearest-neighbour interpolation, keyed by ``scale``.

    Every position in the output grid gets a row. At scales of 2 or more, the last positions map just
    outside the source raster and are null, unless ``clamp`` is set to repeat the edge pixels.
    """
    factors = explode(lit(list(validate_scales(scales))))
    return _resample(pixels, factors, clamp).withColumnRenamed("factor", "scale")


def resize(pixels: DataFrame, scale: float, clamp: bool = False) -> DataFrame:
    """Resample each raster at a single scale; see :func:`scale_sweep`."""
    (factor,) = validate_scales([scale])
    return _resample(pixels, lit(factor), clamp).drop("factor")


def _first_target_index(index: str, size_col: str) -> Column:
    """Return the first target index whose source index is at least ``index``, or the target size if there is none.

    Source indices are non-decreasing, so this is the target nearest to where they cross ``index - 0.5``, or the next.
    """
    nearest_sql = (
        f"greatest(floor(({index} - 0.5D) * new_{size_col} / {size_col} + 0.5D), 0)"
    )
    first_sql = f"{nearest_sql} + if({source_index(nearest_sql, f'new_{size_col}', size_col)} < {index}, 1, 0)"
    return expr(
        f"if({nearest_sql} < new_{size_col} AND {index} < {size_col}, int({first_sql}), new_{size_col})"
    )


def _explode_target_indices(
    df: DataFrame, axis: str, size_col: str, start: str, length: int
) -> DataFrame:
    """Emit a row per target index that maps into a source range; the last range also gets out-of-bounds targets."""
    start_col = f"first_new_{axis}"
    stop_col = f"beyond_new_{axis}"
    return (
        df.withColumns(
            {
                start_col: _first_target_index(start, size_col),
                stop_col: _first_target_index(f"{start} + {length}L", size_col),
            }
        )
        .withColumn(f"new_{axis}", explode_range(start_col, stop_col))
        .withColumn(
            f"source_{axis}",
            expr(source_index(f"new_{axis}", f"new_{size_col}", size_col)),
        )
    )


def _resample(pixels: DataFrame, factor: Column, clamp: bool) -> DataFrame:
    with_target_size = (
        runs.with_gaps_filled(runs.pack(pixels))
        .withColumn("factor", factor)
        .selectExpr(
            "*",
            "int(width * factor) AS new_width",
            "int(height * factor) AS new_height",
        )
    )
    targets = _explode_target_indices(
        _explode_target_indices(with_target_size, "y", "height", "y", 1),
        "x",
        "width",
        f"run * {RUN_LENGTH}",
        RUN_LENGTH,
    )
    in_bounds_sql = "true" if clamp else "source_x < width AND source_y < height"
    return targets.withColumn(
        "value", expr(runs.value_at_sql("least(source_x, width - 1)"))
    ).selectExpr(
        *raster_keys(pixels),
        "factor",
        *(f"new_{name} AS {name}" for name in ("width", "height", "x", "y")),
        f"if({in_bounds_sql} AND value >= 0, value, NULL) AS lum3",
    )


def _survives_halving_sql(halvings: str | int) -> str:
    """Build a SQL predicate for whether a pixel retained after ``halvings`` halvings is sampled by the next one."""
    return " AND ".join(
        is_sampled_by_halving(*(f"shiftright({name}, {halvings})" for name in axis))
        for axis in AXES
    )


def _halving_count_sql(max_halvings: int) -> str:
    """Build SQL that counts the consecutive halvings that sample a pixel, up to ``max_halvings``."""
    depth_sql = num_unrolled = min(max_halvings, UNROLLED_HALVINGS)
    if max_halvings > num_unrolled:
        merge_sql = f"(depth, done) -> if(depth = done AND {_survives_halving_sql('done')}, depth + 1, depth)"
        depth_sql = f"aggregate(sequence({num_unrolled}, least({FULL_DEPTH}, {max_halvings}) - 1), {num_unrolled}, {merge_sql})"
    for halvings in reversed(range(num_unrolled)):
        depth_sql = f"if({_survives_halving_sql(halvings)}, {depth_sql}, {halvings})"
    return str(depth_sql)


def pyramid(pixels: DataFrame, levels: int | None = None) -> DataFrame:
    """Build each raster's image pyramid by repeated halving, keyed by ``level``; level 1 is the smallest.

    ``levels`` is the number of the full-size level. If omitted, each raster is halved until its shorter
    side is one pixel. Index ``i`` of a halved raster samples ``2i`` or ``2i + 1``, so a pixel can only map
    to its own coordinates halved, and all levels are computed in a single pass.
    """
    top_level = FULL_DEPTH if levels is None else validate_levels(levels)
    depth_sql = _halving_count_sql(
        MAX_HALVINGS if levels is None else min(levels - 1, MAX_HALVINGS)
    )
    with_depth = distinct_pixels_with_size(pixels).selectExpr(
        "*", f"{top_level} AS top", f"{depth_sql} AS depth"
    )
    return with_depth.selectExpr(
        "*", "explode(sequence(0, depth)) AS halvings"
    ).selectExpr(
        *raster_keys(pixels),
        "top - halvings AS level",
        *(
            f"shiftright({name}, halvings) AS {name}"
            for name in ("width", "height", "x", "y")
        ),
        "lum3",
    )


def pyramid_sizes(pixels: DataFrame) -> DataFrame:
    """Return ``level``, ``width`` and ``height`` for each raster's full pyramid, including levels with no pixel rows."""
    if "width" not in pixels.columns:
        pixels = pixels.selectExpr("*", "x + 1 AS width", "y + 1 AS height")
    sizes = pixels.groupBy(*raster_keys(pixels)).agg(
        F.max("width").alias("width"), F.max("height").alias("height")
    )
    levels = sizes.withColumn("halvings", explode_range(0, FULL_DEPTH))
    size_exprs = (
        f"shiftright({size_col}, halvings) AS {size_col}"
        for size_col in ("width", "height")
    )
    return levels.selectExpr(
        *raster_keys(pixels), f"{FULL_DEPTH} - halvings AS level", *size_exprs
    )


def remap(pixels: DataFrame, maps: DataFrame, how: str = "left") -> DataFrame:
    """Apply coordinate maps to every raster: target ``(x, y)`` copies ``(source_x, source_y)``.

    If the source pixel is missing, ``how="left"`` yields a null and ``"inner"`` drops the row. Targets
    that read the same run of pixels are grouped before the join.
    """
    keys = raster_keys(pixels)
    join_keys = [*keys, "y", "run"]
    rasters = pixels.select(*keys).distinct()
    targets = cross_join_lookup(
        rasters, _group_targets_by_run(maps), LOOKUP_ROWS_PER_BLOCK // TARGETS_PER_CHUNK
    )
    joined = (
        repartition_by_keys(targets, *join_keys)
        .join(runs.pack(pixels).hint("merge"), join_keys, how)
        .select(*keys, *runs.WORDS, inline("targets"))
        .withColumn("value", expr(runs.value_at_sql("source_x")))
    )
    remapped = joined if how == "left" else joined.where(f"value != {runs.ABSENT}")
    return remapped.selectExpr(
        *keys,
        *columns_except(maps, "source_x", "source_y"),
        "if(value >= 0, value, NULL) AS lum3",
    )


def _group_targets_by_run(maps: DataFrame) -> DataFrame:
    """Group map entries by source ``y`` and ``run`` into ``targets`` arrays of bounded size."""
    row_number = F.row_number().over(
        Window.partitionBy("source_y", "run").orderBy(*maps.columns)
    )
    return (
        maps.withColumn("run", expr(f"int(floor(source_x / {RUN_LENGTH}))"))
        .withColumn("lot", floor(row_number / TARGETS_PER_CHUNK))
        .groupBy("source_y", "run", "lot")
        .agg(collect_list(struct(*columns_except(maps, "source_y"))).alias("targets"))
        .selectExpr("source_y AS y", "run", "targets")
    )
