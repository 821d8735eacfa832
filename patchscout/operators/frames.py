"""Per-camera frame sequences and motion estimation between consecutive frames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    row_number,
    spark_partition_id,
    struct,
)

from patchscout.batches import OutputChunk, map_rows, repartition_by_keys
from patchscout.functions.images import is_valid
from patchscout.functions.scores import best_score_struct
from patchscout.kernels.rasters import box_totals, image_to_lum3, summed_area
from patchscout.sources.storage import checkpoint

BAND_PIXELS = 1 << 17


def filter_timestamped_frames(images: DataFrame) -> DataFrame:
    """Return the valid images with a non-null camera and capture time."""
    frames = images.where(is_valid()).dropna(subset=["camera_id", "captured_at"])
    return frames.select("image_id", "camera_id", "captured_at", "image")


def number_frames(images: DataFrame) -> DataFrame:
    """Return each frame's ``position`` within its camera, ordered by capture time and id, and its ``previous`` frame.

    A window partitioned only by camera would send all frames of a high-volume camera to one task.
    The frames are range-partitioned instead, so the per-camera window sees only one row per partition.
    """
    order_cols = ["captured_at", "image_id"]
    frames = filter_timestamped_frames(images).drop("image").distinct()
    partitioned = checkpoint(
        frames.repartitionByRange("camera_id", *order_cols).withColumn(
            "part", spark_partition_id()
        )
    )
    camera_window = Window.partitionBy("camera_id").orderBy("part")
    partition_offsets = (
        partitioned.groupBy("camera_id", "part")
        .agg(count("*").alias("frames"), F.max(struct(*order_cols)).alias("last"))
        .withColumns(
            {
                "offset": F.sum("frames").over(camera_window) - col("frames"),
                "before": lag("last").over(camera_window),
            }
        )
    )
    partition_window = Window.partitionBy("camera_id", "part").orderBy(*order_cols)
    return partitioned.join(partition_offsets, ["camera_id", "part"]).select(
        "image_id",
        "camera_id",
        "captured_at",
        (col("offset") + row_number().over(partition_window)).alias("position"),
        coalesce(lag(struct(*order_cols)).over(partition_window), "before").alias(
            "previous"
        ),
    )


def estimate_frame_shifts(images: DataFrame, radius: int = 3) -> DataFrame:
    """Estimate the scene shift, up to ``radius``, between consecutive frames of the same size.

    The template is the previous frame cropped by ``radius`` on each side. ``dx``, ``dy`` and ``coef`` come
    from the best score and are null if there is none; ties go to the shortest shift, then the smallest dx and dy.
    Frames are paired using their headers. Partial sums are then computed per horizontal band and aggregated.
    """
    sum_cols = (
        "pixels",
        "total",
        "squares",
        "template_total",
        "template_squares",
        "products",
    )

    def compute_band_sums(image: dict, previous_image: dict) -> Iterator[OutputChunk]:
        grays = image_to_lum3(image).astype(np.int64)
        template = image_to_lum3(previous_image)[radius:-radius, radius:-radius].astype(
            np.int64
        )
        totals = box_totals(
            summed_area(np.array([grays, grays * grays])), *template.shape[::-1]
        ).reshape(2, -1)
        products = np.einsum(
            "yxij,ij->yx", sliding_window_view(grays, template.shape), template
        )
        dy, dx = np.indices(products.shape).reshape(2, -1) - radius
        values = (
            template.size,
            *totals,
            template.sum(),
            np.vdot(template, template),
            products.ravel(),
        )
        yield {"dx": dx, "dy": dy, **dict(zip(sum_cols, values))}

    pair_keys = ["image_id", "previous_id", "camera_id"]
    schema = ", ".join(["dx int, dy int", *(f"{name} bigint" for name in sum_cols)])
    partial_sums = map_rows(
        _pair_consecutive_bands(images, radius),
        compute_band_sums,
        ["image", "before"],
        schema,
        pair_keys,
    )
    exact_sums = (F.sum(name).cast("decimal(18)").alias(name) for name in sum_cols)
    totals = (
        repartition_by_keys(partial_sums, *pair_keys)
        .groupBy(*pair_keys, "dx", "dy")
        .agg(*exact_sums)
    )
    norm_exprs = (
        f"sqrt(pixels * {prefix}squares - {prefix}total * {prefix}total)"
        for prefix in ("", "template_")
    )
    corr_sql = f"try_divide(double(pixels * products - total * template_total), {' * '.join(norm_exprs)})"
    scored = totals.selectExpr(
        "*",
        "abs(dx) + abs(dy) AS distance",
        f"{corr_sql} / greatest(abs({corr_sql}), 1) AS coef",
    )
    best_shifts = scored.groupBy(*pair_keys).agg(
        best_score_struct("distance", "dx", "dy").alias("best")
    )
    return best_shifts.select(*pair_keys, "best.dx", "best.dy", "best.coef")


def _pair_consecutive_bands(images: DataFrame, radius: int) -> DataFrame:
    """Pair each band (``image``) with the same band of the previous frame (``before``), for frames of equal size."""
    pair_keys = ["image_id", "previous_id", "camera_id"]
    overlap = 2 * radius
    headers = images.select("image_id", "image.width", "image.height")
    sizes = headers.where(f"least(width, height) > {overlap}").distinct()
    frames = number_frames(images).selectExpr(
        "image_id", "previous.image_id AS previous_id", "camera_id"
    )
    join_keys = ["previous_id", "width", "height"]
    pairs = frames.join(sizes, "image_id").join(sizes.toDF(*join_keys), join_keys)
    pair_members = pairs.withColumn("member", explode(array("image_id", "previous_id")))
    band_step = f"greatest({BAND_PIXELS} div width, {overlap})"
    bytes_per_line = "width * image.n_channels"
    band_data = expr(
        f"substring(image.data, top * {bytes_per_line} + 1, lines * {bytes_per_line})"
    )
    bands = (
        pair_members.join(images.selectExpr("image_id AS member", "image"), "member")
        .withColumn(
            "top",
            expr(f"explode(sequence(0, height - {overlap} - 1, int({band_step})))"),
        )
        .withColumn("lines", expr(f"int(least({band_step} + {overlap}, height - top))"))
        .withColumn(
            "band",
            col("image").withField("data", band_data).withField("height", col("lines")),
        )
    )
    key_by_alias = {"image": "image_id", "before": "previous_id"}
    band_aggs = (
        expr(f"first(band) FILTER (WHERE member = {key}) AS {alias}")
        for alias, key in key_by_alias.items()
    )
    return (
        repartition_by_keys(
            bands.select(*pair_keys, "top", "member", "band"), *pair_keys, "top"
        )
        .groupBy(*pair_keys, "top")
        .agg(*band_aggs)
    )
