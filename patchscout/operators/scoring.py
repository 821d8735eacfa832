"""Score every template variant against every raster at level 1 of the bank's pyramid.

The score, ``coef``, is the Pearson correlation of a variant's gray values with those of the window
whose top-left corner is the anchor ``(x, y)``. It is null if either has zero variance or the window
has a missing pixel. Rasters may be image rows or pixel rows. Result rows start with the raster's
keys, the template's key, ``rotation`` and ``scale``.

``include_last=False`` keeps only *inner* anchors, which exclude the last column and row at
which the variant fits.

A ``region`` restricts scoring to a subset of the level-1 anchors. It is either one rectangle for all
rasters or a table of rectangles, as accepted by :func:`~patchscout.operators.regions.with_regions`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from patchscout.batches import OutputChunk, columns_except
from patchscout.kernels.correlation import AnchorMap, TemplateRaster, TileStack, reaches
from patchscout.kernels.search import Variant
from patchscout.operators.bank import NO_PRUNING, TemplateBank
from patchscout.operators.regions import with_regions, within_region
from patchscout.settings import Region

ANCHOR_SCHEMA = "x int, y int, coef double"
SIZE_SCHEMA = "template_width int, template_height int"

# A rectangle of anchors whose values are stored in column-major arrays, starting at (first_x, first_y).
RECTANGLE_SCHEMA = "first_x int, first_y int, column_length int"

# A compact score map stores each score losslessly, as the fraction numerator / (sqrt(spread) * contrast).
FRACTION_SCHEMA = (
    "contrast double, numerator array<bigint> NOT NULL, spread array<bigint> NOT NULL"
)
FRACTION_COLUMNS = ("contrast", "numerator", "spread")

# For variants of up to this many pixels, the fraction's integer terms fit in a bigint.
FRACTION_PIXELS = 1 << 22

# Same-size variants are adjacent and have identical spreads, so zstd on large pages effectively deduplicates them.
# Statistics on array elements are disabled because readers cannot use them for data skipping.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "2",
    "parquet.column.statistics.enabled#numerator.array": "false",
    "parquet.column.statistics.enabled#spread.array": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
    "parquet.page.size": str(4 << 20),
    "parquet.page.size.row.check.max": "100",
    "parquet.block.size": str(32 << 20),
}


def get_size_columns(template: TemplateRaster) -> OutputChunk:
    """Return the template's dimensions as the ``SIZE_SCHEMA`` columns."""
    return {"template_width": template.width, "template_height": template.height}


def as_rectangle(anchors: AnchorMap, name: str = "coef") -> OutputChunk:
    """Convert an anchor map to one row per layer, with the ``RECTANGLE_SCHEMA`` columns and an array of values."""
    layer_count, row_count, column_count = anchors.values.shape
    return {
        "layer": np.arange(layer_count),
        "first_x": anchors.left,
        "first_y": anchors.top,
        "column_length": row_count,
        name: anchors.values.transpose(0, 2, 1).reshape(
            layer_count, row_count * column_count
        ),
    }


def with_coef(score_maps: DataFrame) -> DataFrame:
    """Replace the fractions of compact score maps with a ``coef`` array, bit-identical to the non-compact scores."""
    score_sql = "if(s > 0, least(greatest(n / (sqrt(s) * contrast), -1), 1), NULL)"
    return score_maps.withColumn(
        "coef", expr(f"zip_with(numerator, spread, (n, s) -> {score_sql})")
    ).drop(*FRACTION_COLUMNS)


def explode_anchors(
    rectangles: DataFrame, value_column: str = "coef", *extra_columns: str
) -> DataFrame:
    """Explode each rectangle into one row per anchor ``(x, y)``, with its values from the named array columns."""
    if value_column not in rectangles.columns:
        rectangles = with_coef(rectangles)
    keys = columns_except(
        rectangles, "first_x", "first_y", "column_length", value_column, *extra_columns
    )
    return rectangles.selectExpr("*", f"posexplode({value_column})").selectExpr(
        *keys,
        "first_x + int(pos div column_length) AS x",
        "first_y + pos % column_length AS y",
        f"col AS {value_column}",
        *(f"{name}[pos] AS {name}" for name in extra_columns),
    )


def _scan_level_one(
    rasters: DataFrame,
    bank: TemplateBank,
    kernel: Callable[[TileStack, TemplateRaster], Iterable[OutputChunk]],
    schema: str,
    padded: bool = False,
    region: Region | DataFrame | None = None,
    halved: bool = False,
) -> DataFrame:
    halvings = bank.settings.levels - 1

    def apply_kernel_if_fits(
        stack: TileStack, variant: Variant
    ) -> Iterable[OutputChunk]:
        return (
            kernel(stack, variant.pattern(halvings))
            if variant.fits(stack.grays, halvings)
            else ()
        )

    is_single_region = isinstance(region, Region)
    tiling = bank.tiling(
        halvings, padded=padded, region=region if is_single_region else Region()
    )
    tiles = (replace(tiling, halvings=0) if halved else tiling).cut(rasters)
    pruning = within_region(region, halvings) if is_single_region else NO_PRUNING
    if isinstance(region, DataFrame):
        tiles, pruning = with_regions(tiles, region, bank.key, halvings)
    return bank.scan(tiles, apply_kernel_if_fits, schema, pruning)


def reduce_scores(
    rasters: DataFrame,
    bank: TemplateBank,
    reducer: Callable[[AnchorMap, TemplateRaster], Iterable[OutputChunk]],
    schema: str,
    include_last: bool,
    padded: bool = False,
    region: Region | DataFrame | None = None,
) -> DataFrame:
    """Apply a reducer to the scores each tile owns, so that tasks emit only the reduced output."""

    def kernel(stack: TileStack, template: TemplateRaster) -> Iterable[OutputChunk]:
        scores = stack.owned(stack.scores(template, include_last))
        return reducer(scores, template) if scores.values.size else ()

    return _scan_level_one(rasters, bank, kernel, schema, padded, region)


def ncc(
    rasters: DataFrame,
    bank: TemplateBank,
    include_last: bool = False,
    region: Region | DataFrame | None = None,
) -> DataFrame:
    """Compute the normalized cross-correlation, returning ``x``, ``y`` and ``coef`` for every anchor."""

    def emit_all_scores(scores: AnchorMap, _: TemplateRaster) -> Iterator[OutputChunk]:
        yield as_rectangle(scores)

    schema = f"{RECTANGLE_SCHEMA}, coef array<double>"
    return explode_anchors(
        reduce_scores(
            rasters, bank, emit_all_scores, schema, include_last, region=region
        )
    )


def complete_scores(rasters: DataFrame, bank: TemplateBank) -> DataFrame:
    """Compute :func:`ncc` only for windows with no missing pixels, so that a null score always means zero variance."""

    def kernel(stack: TileStack, template: TemplateRaster) -> Iterator[OutputChunk]:
        masked_scores = np.where(
            stack.complete(template), stack.scores(template).values, np.inf
        )
        yield as_rectangle(
            stack.owned(stack.placed(masked_scores, template, include_last=False))
        )

    scores = explode_anchors(
        _scan_level_one(
            rasters, bank, kernel, f"{RECTANGLE_SCHEMA}, coef array<double>"
        )
    )
    return scores.where("coef IS NULL OR coef <= 1")


def match_templates(
    rasters: DataFrame, bank: TemplateBank, compact: bool = False
) -> DataFrame:
    """Compute score maps at the inner anchors in their storage format: one rectangle per tile and variant.

    Each row has the ``level``, the variant's size at that level, the first anchor and a ``coef`` array,
    which :func:`explode_anchors` expands to one row per anchor. It also has counts and min/max scores,
    so :func:`summarize_scores` does not need to read the arrays.

    Doubles compress poorly. With ``compact``, scores are returned as exact fractions instead, unless a
    variant is too large. Write them with ``COMPACT_PARQUET_OPTIONS``, within
    :func:`~patchscout.sources.storage.two_level_lists`. Both :func:`explode_anchors` and
    :func:`summarize_scores` accept either format.
    """
    success_rate = bank.settings.success_rate
    compact = compact and math.prod(bank.largest) <= FRACTION_PIXELS

    def build_score_map(
        stack: TileStack, template: TemplateRaster
    ) -> Iterator[OutputChunk]:
        rectangle = {}
        arrays = (
            stack.score_terms(template) if compact else [stack.scores(template).values]
        )
        for name, values in zip(("coef", "numerator", "spread"), arrays):
            rectangle |= as_rectangle(
                stack.owned(stack.placed(values, template, include_last=False)), name
            )
        coef = rectangle["coef"]
        if not coef.size:
            return
        yield {
            **rectangle,
            **get_size_columns(template),
            "level": 1,
            "contrast": template.contrast,
            "anchor_count": coef.shape[1],
            "null_count": np.isnan(coef).sum(axis=1),
            "match_count": reaches(coef, success_rate).sum(axis=1),
            "min_coef": np.fmin.reduce(coef, axis=1),
            "max_coef": np.fmax.reduce(coef, axis=1),
        }

    summary_schema = "anchor_count bigint, null_count bigint, match_count bigint, min_coef double, max_coef double"
    score_schema = FRACTION_SCHEMA if compact else "coef array<double>"
    schema = f"level int, {SIZE_SCHEMA}, {summary_schema}, {RECTANGLE_SCHEMA}, {score_schema}"
    return _scan_level_one(rasters, bank, build_score_map, schema)


def summarize_scores(score_maps: DataFrame) -> DataFrame:
    """Aggregate anchor, null and match counts and min/max scores per score map from :func:`match_templates`."""
    aggregations = {
        "anchor_count": F.sum,
        "null_count": F.sum,
        "match_count": F.sum,
        "min_coef": F.min,
        "max_coef": F.max,
    }
    keys = columns_except(
        score_maps,
        "first_x",
        "first_y",
        "column_length",
        "coef",
        *FRACTION_COLUMNS,
        *aggregations,
    )
    return score_maps.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def leading_scores(
    rasters: DataFrame, bank: TemplateBank, limit: int, halved: bool = False
) -> DataFrame:
    """Return the first ``limit`` inner anchors of each score map, ordered by x and then y.

    Equivalent to applying :func:`first_scores` to :func:`ncc`, but an anchor's rank is derived from its
    position, so scores are never sorted or shuffled, and unneeded pixels are pruned before the shuffle.
    Set ``halved`` if the rasters are already downsampled to level 1.
    """

    def kernel(stack: TileStack, template: TemplateRaster) -> Iterator[OutputChunk]:
        column_length = stack.down.side - template.height
        remaining_count = (
            limit - stack.across.own_start * column_length - stack.down.own_start
        )
        if remaining_count > 0 and column_length:
            rectangle = as_rectangle(
                stack.owned(stack.scores(template, include_last=False))
            )
            full_columns, extra_rows = divmod(remaining_count, column_length)
            tile_limit = full_columns * rectangle["column_length"] + min(
                extra_rows, rectangle["column_length"]
            )
            yield {**rectangle, "coef": rectangle["coef"][:, :tile_limit].copy()}

    schema = f"{RECTANGLE_SCHEMA}, coef array<double>"
    top_left_region = Region(x_max=limit, y_max=limit)
    return explode_anchors(
        _scan_level_one(
            rasters, bank, kernel, schema, region=top_left_region, halved=halved
        )
    )


def first_non_null_scores(
    rasters: DataFrame, bank: TemplateBank, limit: int
) -> DataFrame:
    """Return the first ``limit`` inner anchors with a non-null score per score map. Each tile is limited first."""

    def take_first_non_null(
        scores: AnchorMap, _: TemplateRaster
    ) -> Iterator[OutputChunk]:
        has_score = ~np.isnan(scores.values.transpose(0, 2, 1))
        ranks = (
            has_score.reshape(len(has_score), -1)
            .cumsum(axis=1)
            .reshape(has_score.shape)
        )
        yield scores.where((has_score & (ranks <= limit)).transpose(0, 2, 1))._asdict()

    return first_scores(
        reduce_scores(
            rasters, bank, take_first_non_null, ANCHOR_SCHEMA, include_last=False
        ),
        limit,
    )


def first_scores(scores: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` anchors of each stored score map, ordered by x and then y, regardless of score."""
    position_window = Window.partitionBy(
        *columns_except(scores, "x", "y", "coef")
    ).orderBy("x", "y")
    return (
        scores.withColumn("place", row_number().over(position_window))
        .where(col("place") <= limit)
        .drop("place")
    )


def window_moments(
    rasters: DataFrame, bank: TemplateBank, include_last: bool = False
) -> DataFrame:
    """Sum the gray values, their squares and their products with the variant for each window with no missing pixels."""
    divisors = {"gray_sum": 3, "square_sum": 9, "cross_sum": 9}

    def kernel(stack: TileStack, template: TemplateRaster) -> Iterator[OutputChunk]:
        is_complete, chunk = stack.complete(template), {}
        for (name, divisor), sums in zip(divisors.items(), stack.moments(template)):
            values = stack.placed(
                np.where(is_complete, sums / divisor, np.nan), template, include_last
            )
            chunk |= as_rectangle(stack.owned(values), name)
        yield chunk

    schema = ", ".join(
        [RECTANGLE_SCHEMA, *(f"{name} array<double>" for name in divisors)]
    )
    return explode_anchors(
        _scan_level_one(rasters, bank, kernel, schema), *divisors
    ).where("gray_sum IS NOT NULL")


def summarize_tiles(
    rasters: DataFrame, bank: TemplateBank, include_last: bool = True
) -> DataFrame:
    """Return ``match_count``, ``max_coef`` and the best-scoring anchor, if any, per tile and variant with anchors.

    Callers merge these partial aggregates, so the raw scores are never shuffled.
    """
    success_rate = bank.settings.success_rate

    def summarize(scores: AnchorMap, template: TemplateRaster) -> Iterator[OutputChunk]:
        layer_count = len(scores.values)
        best = scores.best()
        x, y, coef = np.full((3, layer_count), np.nan)
        x[best.layer], y[best.layer], coef[best.layer] = best.x, best.y, best.coef
        yield {
            "layer": np.arange(layer_count),
            "template_is_flat": not template.contrast,
            "match_count": np.bincount(
                scores.matches(success_rate).layer, minlength=layer_count
            ),
            "max_coef": np.fmax.reduce(scores.values, axis=(1, 2)),
            "x": x,
            "y": y,
            "coef": coef,
        }

    schema = f"template_is_flat boolean, match_count bigint, max_coef double, {ANCHOR_SCHEMA}"
    return reduce_scores(rasters, bank, summarize, schema, include_last)
