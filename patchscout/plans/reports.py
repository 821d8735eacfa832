"""Jobs that clean and aggregate match reports sent by the cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchscout.operators import detections, overlaps, placements, reports
from patchscout.plans.inputs import load_with_rasters
from patchscout.sources.storage import write_table
from patchscout.sources.tables import load


def merge_match_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge accepted reports across scales and senders and write the deduplicated matches."""
    return write_table(
        reports.merge_reports(load(spark, data_dir, "match_reports")), output
    )


def verify_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each report's score from the pixel data and mark it as confirmed or rejected."""
    return reports.verify_reports(*load_with_rasters(spark, data_dir, "match_reports"))


def climb_to_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each reported position by hill climbing to a local maximum of the score map."""
    match_reports, images, templates = load_with_rasters(
        spark, data_dir, "match_reports"
    )
    peaks = placements.climb_to_peak(
        reports.reported_placements(match_reports), images, templates
    )
    return peaks.select("report_id", "x", "y", "coef", "move_count")


def suppress_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply non-maximum suppression to keep the highest-scoring reports among overlapping boxes."""
    return overlaps.suppress_overlaps(load(spark, data_dir, "match_reports"))


def group_adjacent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group of adjacent anchors into one detection, to count objects rather than anchors."""
    return detections.group_adjacent(load(spark, data_dir, "match_reports"))


def suggest_search_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rectangle containing most matches per camera and template, to narrow later searches."""
    return reports.usual_regions(load(spark, data_dir, "match_reports"))


def approx_matched_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct images in which each template was reported."""
    return reports.matched_image_estimates(load(spark, data_dir, "match_reports"))
