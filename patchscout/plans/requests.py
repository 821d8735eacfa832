"""Jobs that process the search requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from patchscout.operators import requests
from patchscout.operators.pixels import with_color
from patchscout.plans.inputs import load_with_rasters
from patchscout.sources.storage import VersionedOutput, write_parquet, new_workspace


def _store_validated(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write valid requests to the ``shelf=sound`` partition and invalid ones to ``shelf=quarantine`` in one pass."""
    partition_col = expr("if(status = 'ok', 'sound', 'quarantine')")
    validated_df = requests.validate_requests(
        *load_with_rasters(spark, data_dir, "search_requests")
    ).withColumn("shelf", partition_col)
    return write_parquet(validated_df, f"{folder}/requests", partition_by=["shelf"])


def validate_search_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate settings and IDs before scoring, and write valid and quarantined requests under ``requests``."""
    with VersionedOutput(output or new_workspace(spark, "requests")).commit() as commit:
        return _store_validated(spark, data_dir, commit.folder).select(
            "request_id", "status", "variant_count"
        )


def run_search_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each valid request with its own settings and write the ``matches``. Invalid requests are quarantined."""
    _, images, templates = load_with_rasters(spark, data_dir, "search_requests")
    with VersionedOutput(output or new_workspace(spark, "answers")).commit() as commit:
        valid_requests = _store_validated(spark, data_dir, commit.folder).where(
            "shelf = 'sound'"
        )
        return write_parquet(
            requests.run_requests(valid_requests, images, templates),
            f"{commit.folder}/matches",
        )


def crop_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grayscale pixels inside each request's search region."""
    regions, images, _ = load_with_rasters(spark, data_dir, "search_requests")
    return with_color(requests.crop_regions(regions, images)).select(
        "request_id", "image_id", "x", "y", "color"
    )


def region_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-resolution scores for each request's template at the anchors inside its search region."""
    scores = requests.region_scores(
        *load_with_rasters(spark, data_dir, "search_requests")
    )
    return scores.select("request_id", "x", "y", "coef")
