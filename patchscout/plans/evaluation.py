"""Evaluation jobs for tuning pyramid depths, success rate thresholds and template selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchscout.operators import evaluation
from patchscout.plans.inputs import load_bank
from patchscout.settings import HALF_SIZE, ALL_ROTATIONS
from patchscout.sources.tables import load, load_images


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images and anchors a search would score for each template at pyramid depths 1 to 3."""
    return evaluation.search_coverage(
        load_images(spark, data_dir), load(spark, data_dir, "templates"), (1, 2, 3)
    )


def coarse_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-template recall of a search that starts at half resolution."""
    return evaluation.coarse_recall(
        load_images(spark, data_dir), load_bank(spark, data_dir, HALF_SIZE)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each template's half-resolution score histogram to show how many false positives pass a threshold."""
    return evaluation.score_histogram(
        load_images(spark, data_dir), load_bank(spark, data_dir, HALF_SIZE)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each template's full-resolution scores."""
    return evaluation.score_quantiles(
        load_images(spark, data_dir), load_bank(spark, data_dir), (500, 900, 990, 999)
    )


def template_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify template pairs that a search could confuse at any rotation."""
    pairs = evaluation.template_confusion(load_bank(spark, data_dir, ALL_ROTATIONS))
    return pairs.select(
        "template_id", "other_id", "rotation", "x", "y", "coef", "confusable"
    )
