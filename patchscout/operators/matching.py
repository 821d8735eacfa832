"""Template matching: find the anchors whose score meets the success rate threshold.

Rasters and result rows are as in :mod:`patchscout.operators.scoring`. Scores are thresholded in
the task that computes them, so only matches are sent downstream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from patchscout.batches import OutputChunk
from patchscout.functions.scores import is_match
from patchscout.kernels.correlation import (
    AnchorMap,
    TemplateRaster,
    TileStack,
    to_millionths,
)
from patchscout.kernels.search import Variant, coarse_to_fine, match_with_prefilter
from patchscout.operators.bank import TemplateBank
from patchscout.operators.overlaps import suppress_overlaps_across_variants
from patchscout.operators.scoring import (
    ANCHOR_SCHEMA,
    SIZE_SCHEMA,
    reduce_scores,
    get_size_columns,
)
from patchscout.settings import DEFAULT_SUCCESS_RATE, Region

MATCH_SCHEMA = f"x int, y int, {SIZE_SCHEMA}, coef double"


def threshold_matches(
    scores: DataFrame, success_rate: int = DEFAULT_SUCCESS_RATE
) -> DataFrame:
    """Filter a stored score table to the rows that meet ``success_rate``."""
    return scores.where(is_match("coef", success_rate))


def merge_matches(*matches: DataFrame) -> DataFrame:
    """Union several match sets and remove duplicates."""
    return reduce(DataFrame.unionByName, matches).distinct()


def find_matches(
    rasters: DataFrame,
    bank: TemplateBank,
    include_last: bool = True,
    region: Region | DataFrame | None = None,
) -> DataFrame:
    """Find all matches at level 1, with the variant's size at that level and its ``used_pixels`` count."""
    success_rate = bank.settings.success_rate

    def emit_matches(
        scores: AnchorMap, template: TemplateRaster
    ) -> Iterator[OutputChunk]:
        yield {
            **scores.matches(success_rate)._asdict(),
            **get_size_columns(template),
            "used_pixels": int(template.count),
        }

    padded = include_last and "image" not in rasters.columns
    return reduce_scores(
        rasters,
        bank,
        emit_matches,
        f"{MATCH_SCHEMA}, used_pixels int",
        include_last,
        padded,
        region,
    )


def detect_objects(images: DataFrame, bank: TemplateBank) -> DataFrame:
    """Detect the objects in each image, keeping only the best-fitting variant among overlapping matches."""
    return suppress_overlaps_across_variants(
        find_matches(images, bank).drop("used_pixels"), max(bank.largest)
    )


def find_matches_with_stats(
    rasters: DataFrame, bank: TemplateBank, include_last: bool = True
) -> DataFrame:
    """Find the matches at level 1 and, in the same pass, emit summary rows that have no anchor coordinates.

    A summary row has the number of scored anchors as ``anchor_count`` (0 for a match) and their maximum score as ``coef``.
    """
    success_rate = bank.settings.success_rate

    def emit_matches_and_stats(
        scores: AnchorMap, _: TemplateRaster
    ) -> Iterator[OutputChunk]:
        yield {**scores.matches(success_rate)._asdict(), "anchor_count": 0}
        max_scores = np.fmax.reduce(scores.values, axis=(1, 2))
        null_coords = np.full(len(max_scores), np.nan)
        yield {
            "layer": np.arange(len(max_scores)),
            "x": null_coords,
            "y": null_coords,
            "coef": max_scores,
            "anchor_count": scores.values[0].size,
        }

    return reduce_scores(
        rasters,
        bank,
        emit_matches_and_stats,
        f"{ANCHOR_SCHEMA}, anchor_count bigint",
        include_last,
    )


def refine_matches(rasters: DataFrame, bank: TemplateBank) -> DataFrame:
    """Run a coarse-to-fine search and return the matches at every ``level``, in that level's coordinates.

    Level 1 is scored at its inner anchors, and each finer level only within 2 pixels of the previous level's
    doubled match coordinates. Each tile builds its own part of the pyramid, so the images are shuffled once
    regardless of the number of levels. Downsampling does not smooth, so a match at an odd offset can be missed.
    """
    levels = bank.settings.levels
    success_rate = bank.settings.success_rate

    def kernel(stack: TileStack, variant: Variant) -> Iterator[OutputChunk]:
        if variant.fits(stack.grays):
            for level, matches in coarse_to_fine(stack, variant, levels, success_rate):
                yield {
                    **matches._asdict(),
                    "level": level,
                    **get_size_columns(variant.pattern(levels - level)),
                }

    return bank.scan(
        bank.pyramid_tiling().cut(rasters), kernel, f"level int, {MATCH_SCHEMA}"
    )


def clear_matches(
    rasters: DataFrame, bank: TemplateBank, sure_rate: int = 90
) -> DataFrame:
    """Find full-size matches with a cheap prefilter that keeps nearly all that reach ``sure_rate`` and some weaker ones."""
    success_rate = bank.settings.success_rate

    def kernel(stack: TileStack, variant: Variant) -> Iterator[OutputChunk]:
        if variant.fits(stack.grays):
            yield match_with_prefilter(
                stack, variant.pattern(), success_rate, variant.screen(sure_rate)
            )._asdict()

    return bank.scan(bank.tiling().cut(rasters), kernel, ANCHOR_SCHEMA)


def peak_matches(rasters: DataFrame, bank: TemplateBank) -> DataFrame:
    """Find the full-size matches that are local maxima: none of their eight neighbours scores higher.

    ``peak_x`` and ``peak_y`` give the subpixel position, from a parabola through the match and two neighbours per axis.
    """
    success_rate = bank.settings.success_rate

    def kernel(stack: TileStack, variant: Variant) -> Iterator[OutputChunk]:
        if not variant.fits(stack.grays):
            return
        scores = stack.scores(variant.pattern())
        matches = stack.owned(scores).matches(success_rate)
        dy, dx = np.divmod(np.arange(9), 3)
        neighbourhood = to_millionths(
            scores.at(
                matches.layer[:, None],
                matches.x[:, None] + dx - 1,
                matches.y[:, None] + dy - 1,
            )
        )
        score_diffs = neighbourhood[:, 4:5] - neighbourhood
        is_peak = ~(score_diffs < 0).any(axis=1)
        peak_diffs = zip(
            ("drop_before_y", "drop_before_x", "drop_after_x", "drop_after_y"),
            score_diffs[is_peak, 1::2].T,
        )
        yield {**matches.take(is_peak)._asdict(), **dict(peak_diffs)}

    def interpolate_peak(axis: str) -> Column:
        before_col = f"drop_before_{axis}"
        after_col = f"drop_after_{axis}"
        return expr(
            f"{axis} + coalesce(try_divide({before_col} - {after_col}, 2 * ({before_col} + {after_col})), 0)"
        )

    diff_cols = [f"drop_{side}_{axis}" for side in ("before", "after") for axis in "xy"]
    schema = ", ".join([ANCHOR_SCHEMA, *(f"{name} double" for name in diff_cols)])
    peaks = bank.scan(bank.tiling(margin=1).cut(rasters), kernel, schema)
    return peaks.withColumns(
        {"peak_x": interpolate_peak("x"), "peak_y": interpolate_peak("y")}
    ).drop(*diff_cols)
