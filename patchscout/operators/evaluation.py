"""Metrics for tuning search settings: coverage, recall and score distribution."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, try_divide

from patchscout.batches import OutputChunk, columns_except
from patchscout.functions.images import is_valid
from patchscout.kernels.correlation import (
    AnchorMap,
    TemplateRaster,
    TileStack,
    to_millionths,
)
from patchscout.kernels.search import Variant, coarse_to_fine
from patchscout.operators.bank import TemplateBank
from patchscout.operators.joins import cross_join_lookup
from patchscout.operators.rankings import best_placements
from patchscout.operators.scoring import reduce_scores
from patchscout.settings import validate_levels

# A stack's sorted scores are downsampled to at least this many points, bounding rank error at 1/2500 of the total.
QUANTILE_POINTS = 1_250


def search_coverage(
    images: DataFrame, templates: DataFrame, depths: Iterable[int]
) -> DataFrame:
    """Count the inner anchors at level 1, and the images that have any, per template and pyramid depth.

    Only dimensions matter, so the images are pre-aggregated to a count per size.
    """
    image_sizes = images.where(is_valid()).select(
        *columns_except(images, "image"), "image.width", "image.height"
    )
    size_counts = image_sizes.distinct().groupBy("width", "height").count()

    def downscale(side: str) -> str:
        return f"shiftright({side}, least(levels - 1, 31))"

    variants = (
        templates.where(is_valid())
        .withColumn(
            "levels", explode(lit([validate_levels(depth) for depth in depths]))
        )
        .withColumns(
            {
                f"template_{side}": expr(downscale(f"image.{side}"))
                for side in ("width", "height")
            }
        )
        .drop("image")
    )
    axis_counts = [
        f"greatest({downscale(side)} - template_{side}, 0L)"
        for side in ("width", "height")
    ]
    anchor_count_expr = f"if(least(template_width, template_height) > 0, {axis_counts[0]} * {axis_counts[1]}, 0)"
    return (
        cross_join_lookup(size_counts, variants)
        .withColumn("anchors", expr(anchor_count_expr))
        .unionByName(variants, allowMissingColumns=True)
        .groupBy(*variants.columns)
        .agg(
            expr("sum(if(anchors > 0, count, 0)) AS covered_images"),
            expr("sum(if(anchors = 0, count, 0)) AS skipped_images"),
            expr("coalesce(sum(anchors * count), 0) AS anchor_count"),
        )
    )


def coarse_recall(images: DataFrame, bank: TemplateBank) -> DataFrame:
    """Compute coarse-to-fine recall per template, with counts of full-resolution, level-1 and recovered matches."""
    levels = bank.settings.levels
    success_rate = bank.settings.success_rate
    count_cols = ("full_count", "coarse_count", "found_count")

    def count_matches(stack: TileStack, variant: Variant) -> Iterator[OutputChunk]:
        if variant.fits(stack.grays):
            full_matches = stack.owned(stack.scores(variant.pattern())).matches(
                success_rate
            )
            level_counts = {
                level: len(matches.x)
                for level, matches in coarse_to_fine(
                    stack, variant, levels, success_rate
                )
            }
            yield {
                "layer": 0,
                **dict(
                    zip(
                        count_cols,
                        (
                            len(full_matches.x),
                            level_counts.get(1, 0),
                            level_counts.get(levels, 0),
                        ),
                    )
                ),
            }

    stack_counts = bank.scan(
        bank.pyramid_tiling().cut(images),
        count_matches,
        ", ".join(f"{name} bigint" for name in count_cols),
    )
    return (
        stack_counts.unionByName(
            bank.templates.select(bank.key), allowMissingColumns=True
        )
        .groupBy(bank.key)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("recall", try_divide("found_count", "full_count"))
    )


def _non_null_scores(scores: AnchorMap) -> np.ndarray:
    return scores.values[~np.isnan(scores.values)]


def score_histogram(
    images: DataFrame, bank: TemplateBank, bin_percent: int = 5
) -> DataFrame:
    """Build a histogram of inner level-1 scores per template, with the cumulative count at or above each bin."""
    first_bin = -100 // bin_percent
    last_bin = 99 // bin_percent

    def count_per_bin(scores: AnchorMap, _: TemplateRaster) -> Iterator[OutputChunk]:
        bins = np.minimum(
            to_millionths(_non_null_scores(scores)).astype(np.int32)
            // (bin_percent * 10_000),
            last_bin,
        )
        counts = np.bincount(bins - first_bin)
        (non_empty,) = counts.nonzero()
        yield {
            "layer": 0,
            "bin_start": (non_empty + first_bin) * bin_percent,
            "score_count": counts[non_empty],
        }

    partial_counts = reduce_scores(
        images,
        bank,
        count_per_bin,
        "bin_start int, score_count bigint",
        include_last=False,
    )
    bins = partial_counts.groupBy(bank.key, "bin_start").agg(
        F.sum("score_count").alias("score_count")
    )
    descending_window = Window.partitionBy(bank.key).orderBy(desc("bin_start"))
    return bins.withColumn(
        "at_least_count", F.sum("score_count").over(descending_window)
    )


def score_quantiles(
    images: DataFrame, bank: TemplateBank, per_mille: Iterable[int]
) -> DataFrame:
    """Compute the exact ``score_count`` and an ``estimate`` of each quantile per template, over all in-bounds anchors.

    Each task summarises short runs of sorted scores by their median, weighted by run length. The total
    rank error is at most 1/2500 of the score count, regardless of the data or partitioning.
    The merged histogram has at most one row per score value, in millionths.
    """

    def downsample_scores(
        scores: AnchorMap, _: TemplateRaster
    ) -> Iterator[OutputChunk]:
        sorted_scores = np.sort(_non_null_scores(scores))
        starts = np.arange(
            0, len(sorted_scores), max(len(sorted_scores) // QUANTILE_POINTS, 1)
        )
        lengths = np.diff(starts, append=len(sorted_scores))
        yield {
            "layer": 0,
            "score": to_millionths(sorted_scores[starts + lengths // 2]),
            "weight": lengths,
        }

    weighted_scores = reduce_scores(
        images, bank, downsample_scores, "score int, weight int", include_last=True
    )
    template_window = Window.partitionBy(bank.key)
    return (
        weighted_scores.groupBy(bank.key, "score")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reached", F.sum("weight").over(template_window.orderBy("score")))
        .withColumn("score_count", F.sum("weight").over(template_window))
        .withColumn("per_mille", explode(lit(list(per_mille))))
        .where(
            "greatest(per_mille * score_count, 1) BETWEEN 1000 * (reached - weight) + 1 AND 1000 * reached"
        )
        .selectExpr(bank.key, "per_mille", "score_count", "score / 1e6 AS estimate")
    )


def template_confusion(bank: TemplateBank) -> DataFrame:
    """Return each template's best placement in every other template (``other_id``) and whether it matches."""
    placements = best_placements(
        bank.templates.withColumnRenamed(bank.key, "other_id"), bank
    )
    return placements.where(col(bank.key) != col("other_id")).withColumnRenamed(
        "is_match", "confusable"
    )
