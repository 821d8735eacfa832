"""Search by example: use a reviewer-confirmed window as a template for images captured around the same time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, floor, sequence

from patchscout.batches import OutputChunk, group_indices, repartition_by_keys
from patchscout.functions.scores import best_score_struct
from patchscout.functions.times import MICROS_PER_SECOND, time_bucket
from patchscout.kernels.correlation import TileStack, reaches
from patchscout.operators.bank import (
    KeyedVariants,
    VariantPruner,
    WorkItem,
    scan_blocks,
)
from patchscout.operators.frames import filter_timestamped_frames
from patchscout.operators.joins import HotKeySalter
from patchscout.operators.placements import PAIR_KEYS, crop_windows
from patchscout.operators.scoring import ANCHOR_SCHEMA
from patchscout.operators.tiles import TILE_SIDE, Tiling
from patchscout.settings import DEFAULT_SUCCESS_RATE
from patchscout.sources.storage import checkpoint

PERIOD_KEYS = ["camera_id", "period"]
EXAMPLES_PER_BLOCK = 256
ROWS_PER_PERIOD_SLICE = 1_000


def search_by_example(
    reviews: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    seconds: int = 300,
    success_rate: int = DEFAULT_SUCCESS_RATE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Search for each confirmed review's window in the same camera's other images within ``seconds`` of it.

    Output rows have ``review_id``, the image it was ``found_in`` and the best match there. The number of examples
    grows with the data, so they are joined to the tiles on camera and time bucket rather than broadcast.
    """
    confirmed = reviews.where("is_match").select(*PAIR_KEYS, "x", "y", "review_id")
    examples = checkpoint(
        crop_windows(
            confirmed,
            filter_timestamped_frames(images),
            templates,
            ["camera_id", "captured_at"],
        )
    )

    def match_examples(
        stack: TileStack, variants: KeyedVariants
    ) -> Iterator[OutputChunk]:
        match_cache = {}
        for example, variant in variants:
            if variant.fits(stack.grays):
                cache_key = variant.width, variant.height, variant.template["data"]
                if cache_key not in match_cache:
                    best = stack.owned(stack.scores(variant.pattern())).best()
                    match_cache[cache_key] = best.take(
                        reaches(best.coef, success_rate)
                    )._asdict()
                yield match_cache[cache_key] | {"review_id": example["review_id"]}

    def prune_by_time(
        batch: pa.RecordBatch,
        rows: np.ndarray,
        stack: TileStack,
        variants: KeyedVariants,
    ) -> Iterator[WorkItem]:
        image_ids, image_micros = (
            batch[name].take(rows).cast(pa.int64()).to_numpy()
            for name in ("image_id", "captured_at")
        )
        source_ids, source_micros = (
            np.array([[key[name]] for key, _ in variants])
            for name in ("source_id", "micros")
        )
        is_candidate = (image_ids != source_ids) & (
            np.abs(image_micros - source_micros) <= seconds * MICROS_PER_SECOND
        )
        for (layers,), variant_indices in group_indices(
            tuple(np.flatnonzero(mask)) for mask in is_candidate
        ).items():
            if layers:
                yield rows[list(layers)], stack.layers(layers), [
                    variants[i] for i in variant_indices
                ]

    tiles = _tiles_with_examples(images, examples, seconds, tile_side)
    return (
        scan_blocks(
            tiles,
            match_examples,
            f"review_id bigint, {ANCHOR_SCHEMA}",
            VariantPruner(prune_by_time),
        )
        .groupBy("review_id", col("image_id").alias("found_in"))
        .agg(best_score_struct("x", "y").alias("best"))
        .select("review_id", "found_in", "best.*")
    )


def _tiles_with_examples(
    images: DataFrame, examples: DataFrame, seconds: int, tile_side: int
) -> DataFrame:
    """Join each frame's tiles to the example blocks for its time bucket; each example spans two buckets."""
    width, height = examples.selectExpr(
        "coalesce(max(image.width), 1)", "coalesce(max(image.height), 1)"
    ).first()
    period = time_bucket("captured_at", 2 * seconds)
    first_period, last_period = (
        time_bucket(f"captured_at {sign} INTERVAL {seconds} SECONDS", 2 * seconds)
        for sign in "-+"
    )
    frames = filter_timestamped_frames(images).withColumn("period", period)
    examples = examples.withColumn(
        "period", explode(sequence(first_period, last_period))
    )

    # A time bucket can be a hot key for frames, examples or both, so salt each side in turn to handle skew.
    frame_salter = HotKeySalter(
        images.withColumn("period", period),
        PERIOD_KEYS,
        ROWS_PER_PERIOD_SLICE,
        "frame_salt",
    )
    example_salter = HotKeySalter(
        examples, PERIOD_KEYS, ROWS_PER_PERIOD_SLICE, "example_salt"
    )
    frames = example_salter.replicate(
        frame_salter.split(frames, "image_id"), "image_id"
    )
    examples = frame_salter.replicate(
        example_salter.split(examples, "review_id"), "review_id"
    )
    join_keys = list(
        dict.fromkeys(frame_salter.salted_keys + example_salter.salted_keys)
    )

    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy("image.data", "review_id")
    )
    key_expr = (
        "struct(review_id, image_id AS source_id, unix_micros(captured_at) AS micros)"
    )
    blocks = (
        repartition_by_keys(examples, *join_keys)
        .withColumn(
            "block", concat_ws("/", *join_keys, floor(row_number / EXAMPLES_PER_BLOCK))
        )
        .groupBy(*join_keys, "block")
        .agg(expr(f"collect_list(struct({key_expr} AS key, image)) AS members"))
    )
    tiles = Tiling(width - 1, height - 1, side=tile_side).cut(frames)
    return (
        repartition_by_keys(tiles, *join_keys)
        .join(blocks.hint("merge"), join_keys)
        .drop(*join_keys)
    )
