"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchscout.operators.bank import TemplateBank
from patchscout.settings import FULL_SIZE, SearchSettings
from patchscout.sources.tables import load


def load_bank(
    spark: SparkSession,
    data_dir: str,
    settings: SearchSettings = FULL_SIZE,
    masked: bool = False,
) -> TemplateBank:
    """Load the templates table as a template bank with the given search settings."""
    return TemplateBank(load(spark, data_dir, "templates"), settings, masked)


def load_with_rasters(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load a requests, reports or reviews table along with the images and templates tables it references."""
    return (
        load(spark, data_dir, table),
        load(spark, data_dir, "images"),
        load(spark, data_dir, "templates"),
    )
