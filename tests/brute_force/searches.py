"""Brute-force reference implementations of the jobs that score entire images."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise, permutations, product

import numpy as np

from tests.brute_force import records
from tests.brute_force.basics import (
    ANGLES,
    anchors,
    best,
    best_anchor,
    to_gray,
    group_rows,
    halve,
    in_region,
    is_valid,
    matches,
    to_millionths,
    refine_matches_by_level,
    image_to_array,
    score_map,
    make_variant,
    window,
)
from tests.brute_force.rasters import to_dense_raster, raster_sha256

REQUEST_DEFAULTS = {
    "levels": 2,
    "success_rate": 70,
    "rotations": [0],
    "scale_min": Decimal("1.0"),
    "scale_max": Decimal("1.0"),
    "scale_step": Decimal("0.5"),
}


def drop_nan_scores(scores):
    return scores[~np.isnan(scores)].tolist()


def window_moments(tables):
    for image_id, image, template_id, template in tables.pairs():
        image, template = halve(image), halve(template)
        for x, y, _ in anchors(score_map(image, template, inner=True)):
            patch = window(image, template.shape, x, y)
            yield image_id, template_id, x, y, patch.sum(), np.vdot(
                patch, patch
            ), np.vdot(patch, template)


def score_maps(tables):
    return [
        (*pair, *anchor)
        for pair, scores in tables.full_maps.items()
        for anchor in anchors(scores[:-1, :-1])
    ]


def first_scores(tables):
    for raster_id, *raster in tables.rasters:
        downsampled = halve(to_dense_raster(*raster))
        for template_id, template in tables.templates.items():
            scored = [
                anchor
                for anchor in anchors(
                    score_map(downsampled, halve(template), inner=True)
                )
                if anchor[2] is not None
            ]
            yield from ((raster_id, template_id, *anchor) for anchor in scored[:200])


def pixel_table_scores(tables):
    for (raster_id, *raster), (template_id, template) in product(
        tables.rasters, tables.templates.items()
    ):
        gray_image = halve(to_dense_raster(*raster))
        template = halve(template)
        for x, y, coef in anchors(score_map(gray_image, template, inner=True)):
            if not np.isnan(window(gray_image, template.shape, x, y)).any():
                yield raster_id, template_id, x, y, coef


def coarse_variant_scores(tables):
    for (image_id, image, template_id, template), rotation, scale in product(
        tables.pairs(), ANGLES, (1.0, 1.5, 2.0)
    ):
        variant = halve(make_variant(template, rotation, scale))
        scores = score_map(halve(image), variant, inner=True)
        if scores.size:
            valid_scores = drop_nan_scores(scores)
            counts = scores.size, scores.size - len(valid_scores), len(matches(scores))
            yield (
                image_id,
                template_id,
                rotation,
                scale,
                *variant.shape[::-1],
                *counts,
                min(valid_scores, default=None),
                max(valid_scores, default=None),
            )


def exhaustive_matches(tables):
    for (image_id, template_id), scores in tables.full_maps.items():
        for x, y, coef in matches(scores):
            yield image_id, template_id, x, y, *tables.templates[template_id].shape[
                ::-1
            ], coef


def search_suggested_regions(tables):
    regions = {row[:2]: row[3:] for row in records.suggest_search_regions(tables)}
    camera_by_image = {row["image_id"]: row["camera_id"] for row in tables.image_rows}
    for image_id, template_id, x, y, _, _, coef in exhaustive_matches(tables):
        region = regions.get((camera_by_image[image_id], template_id))
        if region is None or (
            region[0] <= x < region[1] and region[2] <= y < region[3]
        ):
            yield image_id, template_id, x, y, coef, region is not None


def suppress_non_maxima(candidates):
    """Apply greedy non-maximum suppression to tuples ending in x, y, width, height and score."""
    detections = []
    for match in sorted(candidates, key=lambda row: (-to_millionths(row[-1]), row)):
        x, y, width, height = match[-5:-1]
        for other_x, other_y, other_width, other_height in (
            other[-5:-1] for other in detections
        ):
            overlap_x = min(x + width, other_x + other_width) - max(x, other_x)
            overlap_y = min(y + height, other_y + other_height) - max(y, other_y)
            if overlap_x > 0 and 2 * overlap_x * overlap_y > min(
                width * height, other_width * other_height
            ):
                break
        else:
            detections.append(match)
    return detections


def detect_objects(tables):
    for row in (
        row for row in tables.rows("panels", "image_id") if is_valid(row["image"])
    ):
        image = to_gray(image_to_array(row["image"]))
        candidates = []
        for (template_id, template), rotation, scale in product(
            tables.templates.items(), ANGLES, (1.0, 1.5, 2.0)
        ):
            variant = make_variant(template, rotation, scale)
            for x, y, coef in matches(score_map(image, variant)):
                candidates.append(
                    (
                        row["image_id"],
                        template_id,
                        rotation,
                        scale,
                        x,
                        y,
                        *variant.shape[::-1],
                        coef,
                    )
                )
        yield from suppress_non_maxima(candidates)


def _find_variant_matches(tables, params, transform):
    for (image_id, image, template_id, template), param in product(
        tables.pairs(), params
    ):
        variant = transform(template, param)
        for x, y, coef in matches(score_map(image, variant)):
            yield image_id, template_id, param, x, y, *variant.shape[::-1], coef


def rotated_matches(tables):
    return _find_variant_matches(
        tables, ANGLES, lambda template, rotation: make_variant(template, rotation, 1.0)
    )


def multi_scale_matches(tables):
    return _find_variant_matches(
        tables,
        (0.5, 1.0, 1.5, 2.0),
        lambda template, scale: make_variant(template, 0, scale),
    )


def pixel_table_matches(tables):
    for raster_id, *raster in tables.rasters:
        gray_image = to_dense_raster(*raster)
        for template_id, template in tables.templates.items():
            yield from (
                (raster_id, template_id, *match)
                for match in matches(score_map(gray_image, template))
            )


def masked_matches(tables):
    raw_templates = {
        row["template_id"]: image_to_array(row["image"])
        for row in tables.rows("templates")
        if is_valid(row["image"])
    }
    for image_id, image, template_id, template in tables.pairs():
        alpha_mask = (raw_templates[template_id][..., 3:] != 0).all(axis=2)
        for x, y, coef in matches(score_map(image, template, used=alpha_mask)):
            yield image_id, template_id, x, y, alpha_mask.sum(), coef


def peak_matches(tables):
    for pair, scores in tables.full_maps.items():
        padded = np.pad(scores, 1, constant_values=np.nan)
        for x, y, coef in matches(scores):
            neighborhood = {
                (dx - 1, dy - 1): to_millionths(value)
                for dx, dy, value in anchors(padded[y : y + 3, x : x + 3])
                if value is not None
            }
            center, offsets = neighborhood[0, 0], []
            for dx, dy in ((1, 0), (0, 1)):
                before = neighborhood.get((-dx, -dy))
                after = neighborhood.get((dx, dy))
                skip_interpolation = (
                    before is None or after is None or before + after == 2 * center
                )
                offsets.append(
                    0.0
                    if skip_interpolation
                    else (before - after) / (2 * (before - 2 * center + after))
                )
            if center == max(neighborhood.values()):
                yield *pair, x, y, coef, x + offsets[0], y + offsets[1]


def refine_matches(tables):
    for image_id, image, template_id, template in tables.pairs():
        for level, level_matches in refine_matches_by_level(image, template, 3).items():
            yield from (
                (image_id, template_id, level, *match) for match in level_matches
            )


def best_placements(tables):
    for pair, scores in tables.full_maps.items():
        if placement := best_anchor(scores):
            yield *pair, *placement, to_millionths(placement[2]) >= 700_000


def _find_best_rotated_placement(image, template):
    placements = (
        (rotation, best_anchor(score_map(image, make_variant(template, rotation, 1.0))))
        for rotation in ANGLES
    )
    return best(
        [(rotation, *placement) for rotation, placement in placements if placement]
    )


def best_template_per_image(tables):
    for image_id, image in tables.images.items():
        placements = (
            (template_id, _find_best_rotated_placement(image, template))
            for template_id, template in tables.templates.items()
        )
        yield image_id, *(
            best(
                [
                    (template_id, *placement)
                    for template_id, placement in placements
                    if placement
                ]
            )
            or [None] * 5
        )


def top_images_per_template(tables):
    for (template_id,), rows in group_rows(best_placements(tables), 1).items():
        ranked_rows = sorted(rows, key=lambda row: (-to_millionths(row[4]), row[0]))
        yield from (
            (template_id, rank, row[0], *row[2:5])
            for rank, row in enumerate(ranked_rows[:20], start=1)
        )


def images_without_match(tables):
    nonuniform_template_ids = [
        template_id
        for template_id, template in tables.templates.items()
        if np.ptp(template)
    ]
    for image_id in (row["image_id"] for row in tables.image_rows):
        if image_id not in tables.images:
            yield image_id, "invalid", None
            continue
        maps = [
            tables.full_maps[image_id, template_id]
            for template_id in nonuniform_template_ids
        ]
        valid_scores = [value for scores in maps for value in drop_nan_scores(scores)]
        if not valid_scores:
            yield image_id, (
                "flat" if any(scores.size for scores in maps) else "too_small"
            ), None
        elif to_millionths(max(valid_scores)) < 700_000:
            yield image_id, "below_threshold", max(valid_scores)


def daily_match_summary(tables):
    valid_rows = [row for row in tables.image_rows if row["image_id"] in tables.images]
    daily_images = [
        (
            (row["captured_at"] or row["arrived_at"]).date(),
            row["camera_id"],
            row["image_id"],
        )
        for row in valid_rows
    ]
    for (group_key, rows), template_id in product(
        group_rows(daily_images, 0, 1).items(), tables.templates
    ):
        maps = [tables.full_maps[row[2], template_id] for row in rows]
        counts = [len(matches(scores)) for scores in maps]
        max_coef = max(
            (value for scores in maps for value in drop_nan_scores(scores)),
            default=None,
        )
        yield *group_key, template_id, len(rows), np.count_nonzero(counts), sum(
            counts
        ), max_coef


def export_match_crops(tables):
    for image_id, template_id, x, y, _, is_match in best_placements(tables):
        if is_match:
            crop = window(
                tables.image_samples[image_id],
                tables.templates[template_id].shape,
                x,
                y,
            )
            yield image_id, template_id, x, y, crop.shape[1], crop.shape[0], crop.shape[
                2
            ], raster_sha256(crop)


def export_score_pngs(tables):
    for image_id, image in tables.images.items():
        heatmap = np.zeros(image.shape, int)
        for template_id in tables.templates:
            for x, y, coef in anchors(tables.full_maps[image_id, template_id]):
                if coef is not None and coef > 0:
                    heatmap[y, x] = max(
                        heatmap[y, x], 255 * to_millionths(coef) // 1_000_000
                    )
        yield image_id, *image.shape[::-1], heatmap.max(), raster_sha256(heatmap)


def search_coverage(tables):
    for (template_id, template), levels in product(tables.templates.items(), (1, 2, 3)):
        height, width = (side >> levels - 1 for side in template.shape)
        sizes = (
            [side >> levels - 1 for side in image.shape]
            for image in tables.images.values()
        )
        counts = [
            (rows - height) * (columns - width)
            for rows, columns in sizes
            if 0 < height < rows and 0 < width < columns
        ]
        yield template_id, levels, width, height, len(counts), len(tables.images) - len(
            counts
        ), sum(counts)


def coarse_search_recall(tables):
    for template_id, template in tables.templates.items():
        n_exhaustive = sum(
            len(matches(tables.full_maps[image_id, template_id]))
            for image_id in tables.images
        )
        searches = [
            refine_matches_by_level(image, template, 2)
            for image in tables.images.values()
        ]
        n_coarse, n_refined = (
            sum(len(search[level]) for search in searches) for level in (1, 2)
        )
        yield template_id, n_exhaustive, n_coarse, n_refined, (
            n_refined / n_exhaustive if n_exhaustive else None
        )


def score_histogram(tables):
    for template_id, template in tables.templates.items():
        maps = (
            score_map(halve(image), halve(template), inner=True)
            for image in tables.images.values()
        )
        bins = Counter(
            min(5 * (to_millionths(value) // 50_000), 95)
            for scores in maps
            for value in drop_nan_scores(scores)
        )
        for start, count in bins.items():
            yield template_id, start, count, sum(
                other_count
                for other_start, other_count in bins.items()
                if other_start >= start
            )


def template_confusion(tables):
    for (template_id, template), (other_id, other_template) in permutations(
        tables.templates.items(), 2
    ):
        if placement := _find_best_rotated_placement(other_template, template):
            yield template_id, other_id, *placement, to_millionths(
                placement[-1]
            ) >= 700_000


def upsert_match_table(tables):
    rows_with_origin = [
        {**row, "origin": row["image"]["origin"]}
        for row in tables.image_rows
        if row["image"]
    ]
    for (origin,), versions in group_rows(rows_with_origin, "origin").items():
        image_id = max((row["arrived_at"], row["image_id"]) for row in versions)[1]
        if origin is not None and image_id in tables.images:
            for template_id in tables.templates:
                yield from (
                    (origin, image_id, template_id, *match)
                    for match in matches(tables.full_maps[image_id, template_id])
                )


def _group_frames_by_camera(tables):
    valid_frames = [
        row
        for row in tables.image_rows
        if row["image_id"] in tables.images
        and None not in (row["camera_id"], row["captured_at"])
    ]
    return group_rows(
        sorted(valid_frames, key=lambda row: (row["captured_at"], row["image_id"])),
        "camera_id",
    )


def frame_shifts(tables):
    for (camera_id,), frames in _group_frames_by_camera(tables).items():
        for previous_id, image_id in pairwise(frame["image_id"] for frame in frames):
            previous, image = tables.images[previous_id], tables.images[image_id]
            if previous.shape == image.shape and min(image.shape) > 6:
                scored = [
                    anchor
                    for anchor in anchors(score_map(image, previous[3:-3, 3:-3]))
                    if anchor[2] is not None
                ]
                shift = (
                    best(
                        [
                            (abs(x - 3) + abs(y - 3), x - 3, y - 3, coef)
                            for x, y, coef in scored
                        ]
                    )
                    or [None] * 4
                )
                yield image_id, previous_id, camera_id, *shift[1:]


def search_by_example(tables):
    frames_by_camera = _group_frames_by_camera(tables)
    frames_by_id = {
        frame["image_id"]: frame
        for frames in frames_by_camera.values()
        for frame in frames
    }
    for review, image, template in tables.known(tables.rows("reviews", "review_id")):
        patch = window(image, template.shape, review["x"], review["y"])
        source = frames_by_id.get(review["image_id"])
        if review["is_match"] and patch is not None and source:
            for other in frames_by_camera[source["camera_id"],]:
                if other is not source and abs(
                    other["captured_at"] - source["captured_at"]
                ) <= timedelta(seconds=300):
                    if match := best(
                        matches(score_map(tables.images[other["image_id"]], patch))
                    ):
                        yield review["review_id"], other["image_id"], *match


def track_templates(tables):
    for ((camera_id,), frames), template_id in product(
        _group_frames_by_camera(tables).items(), tables.templates
    ):
        last_match = last_time = track_id = step = None
        for frame in frames:
            candidates, nearby = (
                matches(tables.full_maps[frame["image_id"], template_id]),
                [],
            )
            if last_match and frame["captured_at"] - last_time <= timedelta(seconds=60):
                nearby = [
                    match
                    for match in candidates
                    if abs(match[0] - last_match[0]) <= 4
                    and abs(match[1] - last_match[1]) <= 4
                ]
            track_id, step = (track_id, step + 1) if nearby else (frame["image_id"], 1)
            last_match, last_time = best(nearby or candidates), frame["captured_at"]
            if last_match:
                yield camera_id, template_id, frame[
                    "image_id"
                ], track_id, step, *last_match


def _validate_requests(tables):
    for raw_request in tables.rows("search_requests", "request_id"):
        request = {
            name: REQUEST_DEFAULTS.get(name) if value is None else value
            for name, value in raw_request.items()
        }
        scale, max_scale, step = (
            request["scale_min"],
            request["scale_max"],
            request["scale_step"],
        )
        error_conditions = {
            "bad_levels": request["levels"] < 1,
            "bad_rate": not 0 <= request["success_rate"] <= 100,
            "bad_rotation": not request["rotations"]
            or not set(request["rotations"]) <= set(ANGLES),
            "bad_scale": scale <= 0 or step <= 0 or max_scale < scale,
            "no_image": request["image_id"] not in tables.images,
            "no_template": request["template_id"] not in tables.templates,
        }
        status = next(
            (name for name, failed in error_conditions.items() if failed), "ok"
        )
        variants = []
        while status == "ok" and scale <= max_scale:
            variants += [
                (rotation, float(scale)) for rotation in set(request["rotations"])
            ]
            scale += step
        yield request, status, variants


def validate_search_requests(tables):
    return [
        (request["request_id"], status, len(variants) or None)
        for request, status, variants in _validate_requests(tables)
    ]


def run_search_requests(tables):
    for request, _, variants in _validate_requests(tables):
        for rotation, scale in variants:
            variant = make_variant(
                tables.templates[request["template_id"]], rotation, scale
            )
            matches_by_level = refine_matches_by_level(
                tables.images[request["image_id"]],
                variant,
                request["levels"],
                request["success_rate"],
            )
            for x, y, coef in matches_by_level.get(request["levels"], []):
                if in_region(request, x, y):
                    yield request["request_id"], rotation, scale, x, y, coef


def _scores_per_request(tables):
    for request, _, _ in tables.known(tables.rows("search_requests", "request_id")):
        scores = tables.full_maps[request["image_id"], request["template_id"]]
        yield request, [
            anchor for anchor in anchors(scores) if in_region(request, *anchor[:2])
        ]


def region_scores(tables):
    return [
        (request["request_id"], *anchor)
        for request, region_anchors in _scores_per_request(tables)
        for anchor in region_anchors
    ]


def stream_request_answers(tables):
    for request, region_anchors in _scores_per_request(tables):
        if best_placement := best(
            [anchor for anchor in region_anchors if anchor[2] is not None]
        ):
            yield request["request_id"], request["image_id"], request[
                "template_id"
            ], *best_placement
