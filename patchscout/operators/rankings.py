"""Best-placement rankings and the reports derived from them. All in-bounds anchors are considered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, row_number

from patchscout.batches import columns_except
from patchscout.functions.images import is_valid
from patchscout.functions.scores import best_score_struct, is_match, to_millionths
from patchscout.functions.times import utc_date
from patchscout.operators.bank import TemplateBank
from patchscout.operators.joins import cross_join_lookup
from patchscout.operators.scoring import summarize_tiles

PLACEMENT_COLUMNS = ("rotation", "scale", "x", "y")


def best_placements(images: DataFrame, bank: TemplateBank) -> DataFrame:
    """Return the best variant and anchor for each scored image-template pair, with an ``is_match`` flag."""
    keys = [*columns_except(images, "image"), bank.key]
    best_per_pair = (
        summarize_tiles(images, bank)
        .where("coef IS NOT NULL")
        .groupBy(*keys)
        .agg(best_score_struct(*PLACEMENT_COLUMNS).alias("best"))
    )
    return best_per_pair.select(*keys, "best.*").withColumn(
        "is_match", is_match("coef", bank.settings.success_rate)
    )


def best_template_per_image(images: DataFrame, bank: TemplateBank) -> DataFrame:
    """Return the best template, variant and anchor for each valid image, or nulls if it has no score."""
    keys = columns_except(images, "image")
    valid_images = images.where(is_valid()).select(*keys)
    candidates = summarize_tiles(images, bank).unionByName(
        valid_images, allowMissingColumns=True
    )
    return (
        candidates.groupBy(*keys)
        .agg(best_score_struct(bank.key, *PLACEMENT_COLUMNS).alias("best"))
        .select(*keys, "best.*")
    )


def top_images(images: DataFrame, bank: TemplateBank, limit: int) -> DataFrame:
    """Return the top ``limit`` images per template by best placement score, with their ``rank``.

    Spark applies the limit within each task before the shuffle, so no task sorts all of a template's images.
    """
    rank_window = Window.partitionBy(bank.key).orderBy(
        -to_millionths(), *columns_except(images, "image")
    )
    ranked = best_placements(images, bank).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where(col("rank") <= limit)


def images_without_match(images: DataFrame, bank: TemplateBank) -> DataFrame:
    """Return the unmatched images with their ``best_coef`` and a ``reason``.

    The reason is 'invalid', 'too_small' (no non-flat template fits), 'flat' or 'below_threshold'.
    """
    keys = columns_except(images, "image")
    tile_summaries = summarize_tiles(images, bank).where("NOT template_is_flat")
    scores_and_validity = tile_summaries.unionByName(
        images.select(*keys, is_valid().alias("valid")), allowMissingColumns=True
    )
    reason_sql = """CASE
        WHEN NOT any(valid) THEN 'invalid'
        WHEN count(match_count) = 0 THEN 'too_small'
        WHEN max(max_coef) IS NULL THEN 'flat'
        WHEN sum(match_count) = 0 THEN 'below_threshold' END"""
    classified_images = scores_and_validity.groupBy(*keys).agg(
        expr(reason_sql).alias("reason"), F.max("max_coef").alias("best_coef")
    )
    return classified_images.where("reason IS NOT NULL")


def daily_match_summary(images: DataFrame, bank: TemplateBank) -> DataFrame:
    """Count searched images, matched images and matches by camera, template and UTC capture date (arrival date if null)."""
    group_keys = ["day", "camera_id"]
    dated_images = images.select(
        utc_date("coalesce(captured_at, arrived_at)").alias("day"),
        "camera_id",
        "image_id",
        "image",
    )
    image_counts = (
        dated_images.where(is_valid())
        .groupBy(*group_keys)
        .agg(count_distinct("image_id").alias("image_count"))
    )
    matches_per_image = (
        summarize_tiles(dated_images, bank)
        .groupBy(*group_keys, "image_id", bank.key)
        .agg(F.sum("match_count").alias("matches"), F.max("max_coef").alias("max_coef"))
    )
    return (
        cross_join_lookup(image_counts, bank.templates.select(bank.key))
        .unionByName(matches_per_image, allowMissingColumns=True)
        .groupBy(*group_keys, bank.key)
        .agg(
            expr("max(image_count) AS image_count"),
            expr("count_if(matches > 0) AS matched_images"),
            expr("coalesce(sum(matches), 0) AS match_count"),
            expr("max(max_coef) AS best_coef"),
        )
    )
