"""Reference implementations of the jobs that process folders of image files."""

from __future__ import annotations

from itertools import product

from tests.brute_force.basics import (
    ANGLES,
    anchors,
    centered_norm,
    to_gray,
    halve,
    matches,
    refine_matches_by_level,
    score_map,
    make_variant,
)
from tests.brute_force.rasters import raster_sha256
from tests.brute_force.searches import drop_nan_scores


def _image_template_pairs(tables):
    images, templates = (
        [(name, to_gray(pixels)) for name, pixels in files.items()]
        for files in tables.pictures.values()
    )
    return [(*image, *template) for image, template in product(images, templates)]


def list_folder_entries(tables):
    for role in ("image", "template"):
        for row in tables.rows(f"{role}_files"):
            is_file = row["content"] is not None
            yield role, row["file_name"], is_file, (
                len(row["content"]) if is_file else None
            )


def search_folders(tables, levels=2, rotations=(0,), scales=(1.0,)):
    for (image_name, image, template_name, template), rotation, scale in product(
        _image_template_pairs(tables), rotations, scales
    ):
        scores = score_map(
            halve(image, levels - 1),
            halve(make_variant(template, rotation, scale), levels - 1),
            inner=True,
        )
        yield from (
            (image_name, template_name, rotation, scale, 1, *anchor)
            for anchor in anchors(scores)[:200]
        )


def dump_coarse_rasters(tables):
    for role, files in tables.pictures.items():
        for name, raster in (
            (name, halve(to_gray(pixels))) for name, pixels in files.items()
        ):
            if raster.size:
                yield role, name, *raster.shape[
                    ::-1
                ], raster.size, raster.mean(), centered_norm(raster), raster_sha256(
                    raster
                )


def convert_folders_to_gray(tables):
    for role, files in tables.pictures.items():
        for name, pixels in files.items():
            converted, (height, width, channels) = pixels.astype(float), pixels.shape
            converted[..., :3] = to_gray(pixels)[..., None]
            yield role, name, channels == 1, width, height, channels, raster_sha256(
                converted
            )


def find_matches_in_folders(tables):
    for (image_name, image, template_name, template), rotation, scale in product(
        _image_template_pairs(tables), ANGLES, (1.0, 1.5)
    ):
        variant = make_variant(template, rotation, scale)
        for x, y, coef in refine_matches_by_level(image, variant, 2)[2]:
            yield image_name, template_name, rotation, scale, x, y, *variant.shape[
                ::-1
            ], coef


def ingest_image_folder(tables):
    for row in tables.rows("image_files"):
        pixels = tables.pictures["image"].get(row["file_name"])
        if pixels is None:
            yield row["file_name"], {None: "not_a_file", b"": "empty"}.get(
                row["content"], "undecodable"
            ), *[None] * 5
        else:
            height, width, channels = pixels.shape
            yield row["file_name"], "ok", width, height, channels, {1: 0, 3: 16, 4: 24}[
                channels
            ], raster_sha256(pixels)


def resume_folder_search(tables):
    templates = [
        halve(to_gray(pixels)) for pixels in tables.pictures["template"].values()
    ]
    for row in tables.rows("image_files"):
        pixels = tables.pictures["image"].get(row["file_name"])
        score_maps = (
            []
            if pixels is None
            else [
                score_map(halve(to_gray(pixels)), template, inner=True)
                for template in templates
            ]
        )
        counts = sum(scores.size for scores in score_maps), sum(
            len(matches(scores)) for scores in score_maps
        )
        max_score = max(
            (value for scores in score_maps for value in drop_nan_scores(scores)),
            default=None,
        )
        yield row["file_name"], (
            "skipped" if pixels is None else "searched"
        ), *counts, max_score


def stream_folder_matches(tables):
    for image_name, image, template_name, template in _image_template_pairs(tables):
        yield from (
            (image_name, template_name, *match)
            for match in matches(score_map(image, template))
        )
