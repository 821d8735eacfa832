"""Tests that jobs avoid unnecessary scoring, shuffles and scans."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import size

from patchscout import Region, SearchSettings, streaming
from patchscout.kernels import correlation, search
from patchscout.kernels.correlation import MASKED_PIXEL, TemplateRaster, TileStack
from patchscout.operators import (
    filters,
    joins,
    matching,
    neighborhoods,
    overlaps,
    placements,
    scoring,
)
from patchscout.operators.bank import TemplateBank
from patchscout.operators.geometry import filter_region
from patchscout.operators.images import to_gray
from patchscout.operators.regions import with_regions, within_region
from patchscout.operators.tiles import Tiling, stack_tiles
from patchscout.settings import RIGHT_ANGLES
from patchscout.sources.change_log import ChangeLog
from patchscout.sources.tables import SCHEMAS
from tests.awkward import START_TIME, image_struct
from tests.building import create_dataframe, image_rows, create_template_df
from tests.comparing import assert_rows, assert_same

NOISE_IMAGE = np.random.default_rng(0).integers(0, 256, (200, 300))
REGION = Region(50, 75, 90, 100)
REGIONS_SCHEMA = (
    "image_id bigint, template_id bigint, x_min int, x_max int, y_min int, y_max int"
)
MATCHES_SCHEMA = f"image_id bigint, template_id bigint, rotation int, scale double, {matching.MATCH_SCHEMA}"


@pytest.fixture(scope="module")
def scene(spark):
    templates = create_template_df(
        spark, [NOISE_IMAGE[92:98, 60:68], NOISE_IMAGE[10:22, 20:32]]
    )
    return image_rows(spark, [NOISE_IMAGE, NOISE_IMAGE[:95, :60]]), TemplateBank(
        templates, tile_side=16
    )


def count_scored_anchors(bank, tiles, region_filter):
    def count_anchors(stack, variant):
        yield {"layer": 0, "anchors": stack.scores(variant.pattern()).values.size}

    counts = bank.scan(tiles, count_anchors, "anchors bigint", region_filter).where(
        "image_id = 0"
    )
    return dict(counts.groupBy("template_id").sum("anchors").collect())


@pytest.mark.parametrize("operator", [scoring.ncc, matching.find_matches])
def test_region_search_equals_filtered_full_search(scene, operator):
    images, bank = scene
    expected = filter_region(operator(images, bank), *REGION).cache()
    assert expected.count()
    assert_same(operator(images, bank, region=REGION), expected)
    assert_same(
        operator(to_gray(images).drop("width", "height"), bank, region=REGION), expected
    )


def test_tiles_and_anchors_outside_region_are_pruned(scene):
    images, bank = scene
    tiles = bank.tiling(region=REGION).cut(images)
    assert tiles.count() == 3
    assert count_scored_anchors(bank, tiles, within_region(REGION, 0)) == {
        0: 250,
        1: 250,
    }


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_noisy_tiles_are_encoded_losslessly_under_12_bits_per_pixel(spark, channels):
    image = np.random.default_rng(3).integers(90, 170, (60, 80, channels))
    (batch,) = Tiling(7, 7).cut(image_rows(spark, [image])).toArrow().to_batches()
    assert len(batch["grays"][0].as_py()) < 1.5 * 60 * 80
    ((_, stack),) = stack_tiles(batch, [0])
    assert (
        stack.grays[0] == image[..., :3].sum(axis=2) * (3 if channels == 1 else 1)
    ).all()


@pytest.mark.parametrize("ids", [[], [None, 1, 1, None, 2]])
def test_detect_objects_handles_duplicate_ids_null_ids_and_degenerate_images(
    spark, scene, ids
):
    degenerate_rows = [
        (3, None),
        (4, image_struct([[7]])),
        (5, image_struct(np.zeros((30, 30)))),
    ]
    rows = [
        (image_id, image_struct(NOISE_IMAGE[:40, :40])) for image_id in ids
    ] + degenerate_rows
    objects = matching.detect_objects(
        create_dataframe(spark, rows, SCHEMAS["panels"]).repartition(3), scene[1]
    )
    assert_rows(
        objects.select("image_id", "template_id", "x", "y"),
        [(image_id, 1, 20, 10) for image_id in set(ids)],
    )


def test_regions_table_restricts_only_listed_image_template_pairs(spark, scene):
    images, bank = scene
    regions = create_dataframe(
        spark, [(0, 0, 50, 75, None, 100), (1, 1, 9, 3, 0, 5)], REGIONS_SCHEMA
    )
    tiles, region_filter = with_regions(
        bank.tiling().cut(images), regions, "template_id", 0
    )
    assert count_scored_anchors(bank, tiles, region_filter) == {0: 2500, 1: 189 * 289}
    matches = matching.find_matches(images, bank, region=regions).select(
        "image_id", "template_id", "x", "y"
    )
    assert_rows(matches, [(0, 0, 60, 92), (0, 1, 20, 10)])


@pytest.mark.parametrize("shape", [(6, 8), (32, 32), (64, 64)])
def test_prefilter_prunes_most_windows_at_any_template_size(monkeypatch, shape):
    scored_counts = []
    original_scores_at = TileStack.scores_at
    monkeypatch.setattr(
        TileStack,
        "scores_at",
        lambda *args: scored_counts.append(len(args[-1])) or original_scores_at(*args),
    )
    crop = NOISE_IMAGE[31 : 31 + shape[0], 17 : 17 + shape[1]]
    template = TemplateRaster(crop + np.random.default_rng(1).integers(0, 100, shape))
    matches = search.match_with_prefilter(
        TileStack.whole(NOISE_IMAGE.astype(np.int16)),
        template,
        70,
        search.Prefilter.of(template, 90),
    )
    assert (matches.x.tolist(), matches.y.tolist()) == ([17], [31]) and sum(
        scored_counts
    ) < 0.05 * NOISE_IMAGE.size


def test_score_terms_reuse_window_sums_for_same_size_templates(monkeypatch):
    stack = TileStack.whole(NOISE_IMAGE.astype(np.int16))
    stack.score_terms(TemplateRaster(NOISE_IMAGE[:6, :8]))
    window_sizes = []
    original_box_totals = correlation.box_totals
    monkeypatch.setattr(
        correlation,
        "box_totals",
        lambda *args: window_sizes.append(args[1:]) or original_box_totals(*args),
    )
    for template in (
        NOISE_IMAGE[6:12, :8],
        NOISE_IMAGE[12:18, :8],
        np.full((5, 5), 7),
        NOISE_IMAGE[:4, :3],
    ):
        stack.score_terms(TemplateRaster(template))
    assert set(window_sizes) == {(3, 4)}


def test_cached_window_sums_handle_missing_pixels_masks_and_constant_regions():
    image = NOISE_IMAGE[:20, :20].astype(np.int16)
    image[:8, :8], image[15, 15] = 9, MASKED_PIXEL
    stack = TileStack.whole(image)
    crop = NOISE_IMAGE[30:34, :4]
    masked = [TemplateRaster(crop, crop > threshold) for threshold in (60, 120)]
    for template in (
        TemplateRaster(crop),
        TemplateRaster(crop * 0),
        TemplateRaster(crop.T),
        *masked,
        TemplateRaster(crop),
    ):
        coef, numerator, scaled_variance = stack.score_terms(template)
        np.testing.assert_array_equal(
            coef, TileStack.whole(image).scores(template).values
        )
        valid = ~np.isnan(coef)
        assert not numerator[~valid].any() and not scaled_variance[~valid].any()
        np.testing.assert_array_equal(
            coef[valid],
            numerator[valid] / (np.sqrt(scaled_variance[valid]) * template.contrast),
        )


def test_small_bank_with_many_variants_uses_one_shuffle_and_no_join(spark, capsys):
    images = np.random.default_rng(2).integers(0, 256, (80, 64, 64, 3))
    bank = TemplateBank(
        create_template_df(spark, images),
        SearchSettings(1, RIGHT_ANGLES, (0.5, 1.0, 1.5, 2.0)),
    )
    matches = matching.find_matches(
        image_rows(spark, [images[0], np.rot90(images[79])]), bank
    )
    matches.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
    assert_rows(
        matches.select("image_id", "template_id", "rotation"), [(0, 0, 0), (1, 79, 90)]
    )


def test_nms_pass_uses_one_shuffle_and_one_sort(spark, monkeypatch, capsys):
    original_checkpoint = overlaps.checkpoint
    monkeypatch.setattr(
        overlaps, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    matches = [(1, 1, 0, 1.0, 3, 3, 8, 6, 0.9), (1, 2, 0, 1.0, 4, 3, 8, 6, 0.8)]
    assert_rows(
        overlaps.suppress_overlaps_across_variants(
            original_checkpoint(create_dataframe(spark, matches, MATCHES_SCHEMA)), 8
        ),
        matches[:1],
    )
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort"), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("ids", [[], [None, 1, 1, None, 2]])
def test_nms_handles_duplicate_and_null_image_ids(spark, ids):
    strong = (1, 0, 1.0, 3, 3, 8, 6, 0.9)
    weak = (2, 0, 1.0, 4, 3, 8, 6, 0.8)
    matches = create_dataframe(
        spark,
        [(image_id, *box) for image_id in ids for box in (weak, strong)],
        MATCHES_SCHEMA,
    )
    assert_rows(
        overlaps.suppress_overlaps_across_variants(matches, 8),
        [(image_id, *strong) for image_id in set(ids)],
    )


def test_bundle_by_image_returns_one_row_per_image(spark, scene):
    images, bank = scene
    probes = spark.range(40).selectExpr("0L AS image_id", "id % 2 AS template_id", "id")
    assert placements.bundle_by_image(probes, images, bank.templates).select(
        size("bundles")
    ).collect() == [(2,)]


def test_summed_area_table_skips_gaps_in_sparse_raster(spark):
    max_coord = 2_000_000_000
    pixels = [
        (0, 0, 3),
        (max_coord, 5, 6),
        (7, max_coord, 12),
        (max_coord, max_coord, 24),
        (max_coord - 300, max_coord - 300, 48),
    ]
    pixels_df = create_dataframe(
        spark,
        [(1, *pixel) for pixel in pixels],
        "raster_id bigint, x int, y int, lum3 int",
    )
    expected = [
        (x, y, sum(lum3 for left, top, lum3 in pixels if left <= x and top <= y) / 3)
        for x, y, _ in pixels
    ]
    assert_rows(
        neighborhoods.summed_area_table(pixels_df).select("x", "y", "area_sum"),
        expected,
    )


def test_large_correlation_filter_is_fitted_without_gram_matrix(spark):
    samples = [(0, 0, True), (40, 9, False), (100, 50, True), (170, 70, False)]
    schema = "review_id bigint, image_id bigint, template_id bigint, x int, y int, is_match boolean"
    reviews = create_dataframe(
        spark, [(index, 0, 0, *sample) for index, sample in enumerate(samples)], schema
    )
    templates = create_template_df(spark, [NOISE_IMAGE[:128, :128]])
    filters_df = filters.fit_correlation_filters(
        reviews, image_rows(spark, [NOISE_IMAGE]), templates
    )
    rows = filters_df.orderBy("dy", "dx").collect()
    weights = np.array([*(row.weight for row in rows), rows[0].bias])
    windows = np.array(
        [NOISE_IMAGE[y : y + 128, x : x + 128].ravel() for x, y, _ in samples], float
    )
    windows -= windows.mean(axis=1, keepdims=True)
    design_matrix = np.column_stack(
        [windows / np.linalg.norm(windows, axis=1, keepdims=True), np.ones(4)]
    )
    np.testing.assert_allclose(
        ([1, -1, 1, -1] - design_matrix @ weights) @ design_matrix, weights, atol=1e-12
    )


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    aqe_key = "spark.sql.adaptive.enabled"
    df.sparkSession.conf.set(aqe_key, False)
    try:
        df.collect()
    finally:
        df.sparkSession.conf.unset(aqe_key)
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(index)
        for index in range(leaves.size())
        if "parquet" in leaves.apply(index).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("key", ["id", "xxhash64(id)"])
def test_rows_scanned_for_late_key_do_not_grow_with_history(spark, tmp_path, key):
    log = ChangeLog(spark, str(tmp_path), "key bigint", order=["key"])
    scanned_counts = []
    for end_id in range(1000, 9000, 1000):
        log.append(
            spark.range(end_id - 1000, end_id, numPartitions=1).selectExpr(
                f"{key} AS key"
            )
        )
        if end_id in (2000, 8000):
            batch = spark.createDataFrame(
                [(3,), (end_id - 9,), (end_id - 1,)], "id bigint"
            ).selectExpr(f"{key} AS key")
            scanned_counts.append(
                count_scanned_rows(joins.filter_by_ids(log.rows(), batch, "key"))
            )
    assert scanned_counts == [2000, 2000]


def test_late_report_selects_only_sightings_close_in_time(spark, tmp_path):
    table = streaming.Sightings(spark, str(tmp_path))
    history = [
        (camera, 1, START_TIME + timedelta(hours=hour), 0.9)
        for camera in range(20)
        for hour in range(50)
    ]
    table.apply(
        create_dataframe(
            spark,
            history,
            "camera_id bigint, template_id bigint, seen_at timestamp, coefficient double",
        ),
        0,
    )
    new_rows = [
        (camera, 1, *[START_TIME + timedelta(hours=hour, seconds=60)] * 2)
        for camera, hour in ((3, 0), (4, 49))
    ]
    sessions = create_dataframe(
        spark,
        new_rows,
        "camera_id bigint, template_id bigint, first_seen timestamp, last_seen timestamp",
    )
    assert sorted(row.camera_id for row in table.within_reach(sessions).collect()) == [
        3,
        4,
    ]
