"""Assemble colour scans that arrive one line of packed ARGB pixels at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, when

from patchscout.functions.color import bgra_bytes
from patchscout.functions.images import image_struct


def explode_line_pixels(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and return one row per pixel: ``line_id``, ``scan_id``, ``y``, ``x`` and packed ``argb``."""
    unique_lines = lines.select("line_id", "scan_id", "y", "argb").dropDuplicates(
        ["line_id"]
    )
    return unique_lines.select(
        "line_id", "scan_id", "y", posexplode("argb").alias("x", "argb")
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the most recently sent line for each scan and y, even if it is malformed."""
    latest_line = expr(
        "max_by(struct(line_id, height, argb, sent_at), (sent_at, line_id)) AS line"
    )
    return (
        lines.groupBy("scan_id", "y").agg(latest_line).select("scan_id", "y", "line.*")
    )


def assemble_scans(lines: DataFrame) -> DataFrame:
    """Return each scan's ``line_count``, ``is_complete`` flag and, if complete, its four-channel ``image``.

    A scan is complete if its latest lines are numbered consecutively from 0, all declare a height
    equal to the line count, and have the same nonzero length with no null pixels. Completeness is
    checked with scalar aggregates, so lines are only collected for scans that produce an image.
    """
    latest_lines = get_latest_lines(lines)
    length_sql = (
        "if(size(argb) > 0 AND NOT exists(argb, pixel -> pixel IS NULL), size(argb), 0)"
    )
    scan_stats = (
        latest_lines.selectExpr(
            "scan_id", "y", "coalesce(height, 0) AS height", f"{length_sql} AS length"
        )
        .groupBy("scan_id")
        .agg(
            expr("int(count(*)) AS line_count"),
            expr("min(length) AS width"),
            expr(
                """min(y) = 0 AND max(y) = count(*) - 1 AND min(height) = count(*) AND max(height) = count(*)
                   AND min(length) > 0 AND min(length) = max(length) AS is_complete"""
            ),
        )
    )
    required_line_keys = scan_stats.where("is_complete").selectExpr(
        "scan_id", "explode(sequence(0, line_count - 1)) AS y"
    )
    pixels = (
        latest_lines.join(required_line_keys, ["scan_id", "y"])
        .withColumn("bytes", bgra_bytes(col("argb")))
        .groupBy("scan_id")
        .agg(expr("listagg(bytes) WITHIN GROUP (ORDER BY y) AS data"))
    )
    image = when(col("is_complete"), image_struct(4, height="line_count")).alias(
        "image"
    )
    return scan_stats.join(pixels, "scan_id", "left").select(
        "scan_id", "line_count", "is_complete", image
    )
