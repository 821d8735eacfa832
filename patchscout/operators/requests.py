"""Search requests, each matching one template against one image with its own region and settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from patchscout import settings
from patchscout.batches import OutputChunk
from patchscout.functions.images import is_valid
from patchscout.functions.scores import best_score_struct
from patchscout.kernels.correlation import AnchorMap, Anchors, TileStack
from patchscout.kernels.pairing import equi_join_indices
from patchscout.kernels.search import (
    REFINE_RADIUS,
    Variant,
    coarse_to_fine,
    pyramid_margin,
)
from patchscout.operators.images import REGION_COLUMNS, crop_to_gray
from patchscout.operators.joins import salted_join
from patchscout.operators.placements import PAIR_KEYS, group_records, map_probes
from patchscout.operators.scoring import (
    ANCHOR_SCHEMA,
    RECTANGLE_SCHEMA,
    as_rectangle,
    explode_anchors,
)
from patchscout.operators.tiles import TILE_SIDE

# A request can cover a whole image, so the hot-key threshold is lower for requests than for reports.
REQUESTS_PER_SLICE = 1_000

# Approximate number of (request, match) pairs that a task materializes at a time.
PAIRS_PER_STEP = 1 << 20

SCALE_STEPS = "(scale_max - scale_min) div scale_step"


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null request settings with their defaults."""
    defaults = {
        "rotations": "array(0)",
        "scale_min": settings.DEFAULT_SCALE_MIN,
        "scale_max": settings.DEFAULT_SCALE_MAX,
        "scale_step": settings.DEFAULT_SCALE_STEP,
        "levels": settings.DEFAULT_LEVELS,
        "success_rate": settings.DEFAULT_SUCCESS_RATE,
    }
    filled_columns = {
        name: expr(f"coalesce({name}, {value})") for name, value in defaults.items()
    }
    return requests.withColumns(filled_columns)


def validate_requests(
    requests: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Apply defaults and add ``status`` ('ok' or the first failed check) and, for valid requests, ``variant_count``."""
    valid_images = images.where(is_valid()).selectExpr("image_id", "true AS has_image")
    valid_templates = templates.where(is_valid()).selectExpr(
        "template_id", "true AS has_template"
    )
    status_sql = f"""CASE
        WHEN levels < 1 THEN 'bad_levels'
        WHEN success_rate NOT BETWEEN 0 AND 100 THEN 'bad_rate'
        WHEN size(rotations) = 0 OR size(array_except(rotations, array{settings.RIGHT_ANGLES})) > 0 THEN 'bad_rotation'
        WHEN scale_min <= 0 OR scale_step <= 0 OR scale_max < scale_min THEN 'bad_scale'
        WHEN has_image IS NULL THEN 'no_image'
        WHEN has_template IS NULL THEN 'no_template'
        ELSE 'ok' END"""
    variant_count_sql = f"CASE WHEN status = 'ok' THEN size(array_distinct(rotations)) * ({SCALE_STEPS} + 1) END"
    return (
        salted_join(with_defaults(requests), valid_images, "image_id", "left")
        .join(valid_templates, "template_id", "left")
        .selectExpr(*requests.columns, f"{status_sql} AS status")
        .withColumn("variant_count", expr(variant_count_sql))
    )


def crop_regions(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Crop each request's image to its region and return the grayscale pixel rows."""
    regions = requests.select("request_id", "image_id", *REGION_COLUMNS)
    valid_images = images.select("image_id", "image").where(is_valid())
    return crop_to_gray(
        salted_join(
            regions, valid_images, "image_id", rows_per_slice=REQUESTS_PER_SLICE
        )
    )


def _resolve_region_bounds(requests: DataFrame, *columns: str) -> DataFrame:
    """Fill null region bounds, clamp the lower bounds to zero and drop requests with an empty region."""
    bounds = [f"greatest({name}, 0) AS {name}" for name in ("x_min", "y_min")]
    bounds += [
        f"coalesce({name}, {2**31 - 1}) AS {name}" for name in ("x_max", "y_max")
    ]
    return requests.selectExpr(*PAIR_KEYS, *columns, *bounds, "request_id").where(
        "x_min < x_max AND y_min < y_max"
    )


def _select_requested_tiles(
    stack: TileStack,
    variant: Variant,
    probes: np.ndarray,
    tile_side: int,
    margin: int = 0,
) -> Iterator[tuple[TileStack, np.ndarray, np.ndarray]]:
    """For each tile that overlaps a region, yield its requested layers, its requests and their layer indices."""
    step = max(tile_side, variant.width, variant.height)
    for tile in stack.tiles(step, variant.width - 1, variant.height - 1, margin):
        overlaps_x = (probes["x_min"] < tile.across.own_stop) & (
            probes["x_max"] > tile.across.own_start
        )
        tile_probes = probes[
            overlaps_x
            & (probes["y_min"] < tile.down.own_stop)
            & (probes["y_max"] > tile.down.own_start)
        ]
        if len(tile_probes):
            requested_layers, layer_indices = np.unique(
                tile_probes["layer"], return_inverse=True
            )
            yield tile.layers(requested_layers), tile_probes, layer_indices


def _assign_matches_to_requests(
    matches: Anchors, requests: np.ndarray, layer_indices: np.ndarray
) -> Iterator[OutputChunk]:
    """Join each request to the matches in its layer and region."""
    batch_size = PAIRS_PER_STEP // np.bincount(matches.layer).max(initial=1) + 1
    for offset in range(0, len(requests), batch_size):
        request_indices, match_indices = equi_join_indices(
            layer_indices[offset : offset + batch_size], matches.layer
        )
        joined_requests, joined_matches = requests[
            offset + request_indices
        ], matches.take(match_indices)
        in_region = joined_matches.inside(
            *(joined_requests[bound] for bound in REGION_COLUMNS)
        )
        yield joined_matches.take(in_region)._asdict() | {
            name: joined_requests[name][in_region] for name in ("layer", "request_id")
        }


def _reduce_regions(
    requests: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    reducer: Callable[[AnchorMap], OutputChunk],
    schema: str,
    tile_side: int,
) -> DataFrame:
    def kernel(
        stack: TileStack, variant: Variant, probes: np.ndarray
    ) -> Iterator[OutputChunk]:
        for tile, tile_probes, layer_indices in _select_requested_tiles(
            stack, variant, probes, tile_side
        ):
            left, top, values = tile.owned(tile.scores(variant.pattern()))
            for (layer, request_id, *bounds), tile_layer in zip(
                tile_probes[["layer", "request_id", *REGION_COLUMNS]].tolist(),
                layer_indices,
            ):
                scores = AnchorMap(left, top, values[tile_layer, None]).crop(*bounds)
                yield reducer(scores) | {"layer": layer, "request_id": request_id}

    return map_probes(
        _resolve_region_bounds(requests),
        images,
        templates,
        kernel,
        f"request_id bigint, {schema}",
        REQUESTS_PER_SLICE,
    )


def region_scores(
    requests: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Score the untransformed template at full resolution at every anchor where it fits in each request's region."""
    schema = f"{RECTANGLE_SCHEMA}, coef array<double>"
    return explode_anchors(
        _reduce_regions(requests, images, templates, as_rectangle, schema, tile_side)
    )


def best_in_region(
    requests: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the best-scoring row of :func:`region_scores` for each request that has a score."""

    def select_best(scores: AnchorMap) -> OutputChunk:
        return scores.best()._asdict()

    best_per_tile = _reduce_regions(
        requests, images, templates, select_best, ANCHOR_SCHEMA, tile_side
    )
    best_per_request = best_per_tile.groupBy("request_id", *PAIR_KEYS).agg(
        best_score_struct("x", "y").alias("best")
    )
    return best_per_request.select("request_id", *PAIR_KEYS, "best.*")


def run_requests(
    valid_requests: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Run a coarse-to-fine search with each request's settings and return the full-resolution matches in its region.

    ``valid_requests`` holds the requests that :func:`validate_requests` marked 'ok'. Requests with
    the same image, variant and settings share one search.
    """
    variants = valid_requests.withColumn(
        "rotation", explode(array_distinct("rotations"))
    ).selectExpr("*", f"explode(sequence(0L, {SCALE_STEPS})) AS steps")
    probes = _resolve_region_bounds(
        variants,
        "rotation",
        "double(scale_min + steps * scale_step) AS scale",
        "levels",
        "success_rate",
    )

    def kernel(
        stack: TileStack, variant: Variant, probe_batch: np.ndarray
    ) -> Iterator[OutputChunk]:
        variant_columns = {"rotation": variant.rotation, "scale": variant.scale}
        for (levels, success_rate), probe_group in group_records(
            probe_batch, "levels", "success_rate"
        ):
            margin = pyramid_margin(levels, min(variant.width, variant.height))
            for tile, tile_probes, layer_indices in _select_requested_tiles(
                stack, variant, probe_group, tile_side, margin
            ):
                matches = dict(coarse_to_fine(tile, variant, levels, success_rate)).get(
                    levels
                )
                if matches is not None:
                    yield from (
                        chunk | variant_columns
                        for chunk in _assign_matches_to_requests(
                            matches, tile_probes, layer_indices
                        )
                    )

    schema = f"request_id bigint, rotation int, scale double, {ANCHOR_SCHEMA}"
    max_margin_sql = f"{REFINE_RADIUS + 2} * pow(2, probe.levels - 1)"
    return map_probes(
        probes, images, templates, kernel, schema, REQUESTS_PER_SLICE, max_margin_sql
    ).drop(*PAIR_KEYS)
