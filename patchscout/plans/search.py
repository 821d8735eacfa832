"""Template matching jobs over the images table or the pixel table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patchscout.operators import matching, rankings, reports, scoring
from patchscout.plans.inputs import load_bank
from patchscout.settings import (
    HALF_SIZE,
    RIGHT_ANGLES,
    ALL_ROTATIONS,
    SearchSettings,
    scale_range,
)
from patchscout.sources.storage import checkpoint, two_level_lists, write_table
from patchscout.sources.tables import load, load_images, load_pixels

RESCALED = SearchSettings(levels=1, scales=scale_range(0.5, 2.0, 0.5))
COARSE_VARIANTS = SearchSettings(
    levels=2, rotations=RIGHT_ANGLES, scales=scale_range(1.0, 2.0, 0.5)
)
ALL_VARIANTS = SearchSettings(
    levels=1, rotations=RIGHT_ANGLES, scales=scale_range(1.0, 2.0, 0.5)
)

VARIANT_COLUMNS = ("rotation", "scale")
SIZE_COLUMNS = ("template_width", "template_height")


def window_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three window sums used in each half-size score, for building other similarity measures."""
    return scoring.window_moments(
        load_images(spark, data_dir), load_bank(spark, data_dir, HALF_SIZE)
    ).drop(*VARIANT_COLUMNS)


def score_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-size NCC score of each template at every inner anchor of each image."""
    return scoring.ncc(load_images(spark, data_dir), load_bank(spark, data_dir)).drop(
        *VARIANT_COLUMNS
    )


def first_scores(spark: SparkSession, data_dir: str, count: int = 200) -> DataFrame:
    """Return the first ``count`` non-null scores of each half-size score map of the pixel table, ordered by x, then y."""
    pixels = load_pixels(spark, data_dir)
    bank = load_bank(spark, data_dir, HALF_SIZE)
    return scoring.first_non_null_scores(pixels, bank, count).drop(*VARIANT_COLUMNS)


def pixel_table_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-size template scores over the pixel table, at inner anchors whose window has no missing pixels."""
    return scoring.complete_scores(
        load_pixels(spark, data_dir), load_bank(spark, data_dir, HALF_SIZE)
    ).drop(*VARIANT_COLUMNS)


def coarse_variant_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SearchSettings = COARSE_VARIANTS,
) -> DataFrame:
    """Write the level-1 scores of every template variant in every image and return a summary of each score map."""
    scores = scoring.match_templates(
        load_images(spark, data_dir), load_bank(spark, data_dir, settings), compact=True
    )
    with two_level_lists(spark):
        stored_scores = write_table(scores, output, **scoring.COMPACT_PARQUET_OPTIONS)
    return scoring.summarize_scores(stored_scores).drop("level")


def exhaustive_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all template matches by exhaustive search, without rotation or scaling."""
    return matching.find_matches(
        load_images(spark, data_dir), load_bank(spark, data_dir)
    ).drop(*VARIANT_COLUMNS, "used_pixels")


def search_suggested_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the region where each camera usually reports a template and write the matches.

    Falls back to the full image if there is no such region. ``narrowed`` indicates whether a region was applied.
    """
    join_keys = ["camera_id", "template_id"]
    regions = checkpoint(
        reports.usual_regions(load(spark, data_dir, "match_reports")).drop(
            "report_count"
        )
    )
    images = load(spark, data_dir, "images").select("image_id", "camera_id", "image")
    matches = matching.find_matches(images, load_bank(spark, data_dir), region=regions)
    region_flags = regions.select(*join_keys, lit(True).alias("narrowed"))
    flagged_matches = matches.join(region_flags, join_keys, "left").fillna(
        False, "narrowed"
    )
    return write_table(
        flagged_matches.select("image_id", "template_id", "x", "y", "coef", "narrowed"),
        output,
    )


def detect_objects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SearchSettings = ALL_VARIANTS,
) -> DataFrame:
    """Detect objects in the panels and write the best-matching template, rotation and scale for each location."""
    detections = matching.detect_objects(
        load(spark, data_dir, "panels"), load_bank(spark, data_dir, settings)
    )
    return write_table(detections, output)


def rotated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all template matches across the four right-angle rotations."""
    matches = matching.find_matches(
        load_images(spark, data_dir), load_bank(spark, data_dir, ALL_ROTATIONS)
    )
    return matches.drop("scale", "used_pixels")


def multi_scale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all template matches at scales from 0.5 to 2.0 and return them in one DataFrame."""
    matches = matching.find_matches(
        load_images(spark, data_dir), load_bank(spark, data_dir, RESCALED)
    )
    return matches.drop("rotation", "used_pixels")


def pixel_table_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all matches in the pixel table's rasters, excluding windows with missing pixels."""
    matches = matching.find_matches(
        load_pixels(spark, data_dir), load_bank(spark, data_dir)
    )
    return matches.drop(*VARIANT_COLUMNS, *SIZE_COLUMNS, "used_pixels")


def masked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all matches with transparent template pixels masked out, to support non-rectangular templates."""
    matches = matching.find_matches(
        load_images(spark, data_dir), load_bank(spark, data_dir, masked=True)
    )
    return matches.select("image_id", "template_id", "x", "y", "used_pixels", "coef")


def peak_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matches that are local maxima, with subpixel coordinates."""
    return matching.peak_matches(
        load_images(spark, data_dir), load_bank(spark, data_dir)
    ).drop(*VARIANT_COLUMNS)


def fast_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all matches scoring at least 0.9, and some weaker ones, without scoring most windows."""
    return matching.clear_matches(
        load_images(spark, data_dir), load_bank(spark, data_dir)
    ).drop(*VARIANT_COLUMNS)


def refine_matches(spark: SparkSession, data_dir: str, levels: int = 3) -> DataFrame:
    """Run a coarse-to-fine search and return the matches at every pyramid level."""
    bank = load_bank(spark, data_dir, SearchSettings(levels))
    return matching.refine_matches(load_images(spark, data_dir), bank).drop(
        *VARIANT_COLUMNS, *SIZE_COLUMNS
    )


def best_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring position of each template in each image, regardless of the match threshold."""
    return rankings.best_placements(
        load_images(spark, data_dir), load_bank(spark, data_dir)
    ).drop(*VARIANT_COLUMNS)


def best_template_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching template and rotation for each valid image."""
    best_templates = rankings.best_template_per_image(
        load_images(spark, data_dir), load_bank(spark, data_dir, ALL_ROTATIONS)
    )
    return best_templates.drop("scale")


def top_images_per_template(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the ``count`` highest-scoring images for each template."""
    top_images = rankings.top_images(
        load_images(spark, data_dir), load_bank(spark, data_dir), count
    )
    return top_images.select("template_id", "rank", "image_id", "x", "y", "coef")


def images_without_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that match no template, with the reason for each."""
    return rankings.images_without_match(
        load_images(spark, data_dir), load_bank(spark, data_dir)
    )
