"""Jobs for time-series analysis of each camera's images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchscout.operators import examples, frames, rankings, tracking
from patchscout.plans.inputs import load_bank, load_with_rasters
from patchscout.sources.tables import load


def daily_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searched and matched images per day, camera and template."""
    return rankings.daily_match_summary(
        load(spark, data_dir, "images"), load_bank(spark, data_dir)
    )


def frame_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shift between each camera's consecutive frames to detect drift and vibration."""
    return frames.estimate_frame_shifts(load(spark, data_dir, "images"))


def search_by_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for each reviewer-confirmed window in the same camera's images from the surrounding minutes."""
    return examples.search_by_example(*load_with_rasters(spark, data_dir, "reviews"))


def track_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each template across a camera's frames, searching near its last known position first."""
    return tracking.track_templates(
        load(spark, data_dir, "images"), load_bank(spark, data_dir)
    )
