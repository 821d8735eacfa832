"""Tests for the code paths that handle large or skewed data, triggered on small data by lowering thresholds."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from patchscout import SearchSettings
from patchscout.batches import map_batches
from patchscout.operators import (
    detections,
    examples,
    frames,
    geometry,
    joins,
    matching,
    neighborhoods,
    overlaps,
    pixels,
    placements,
    rendering,
    requests,
    runs,
    scoring,
    tracking,
)
from patchscout.operators.bank import TemplateBank
from patchscout.operators.images import to_gray
from patchscout.plans import cameras, reports
from patchscout.sources.tables import load, load_pixels
from tests.awkward import START_TIME, image_struct
from tests.brute_force import rasters, records, searches
from tests.building import (
    create_dataframe,
    image_rows,
    make_match_report,
    create_tables,
    create_template_df,
)
from tests.comparing import assert_rows, assert_same

SEARCHES = {
    "scores": (SearchSettings(2, (0, 90)), scoring.ncc),
    "leading scores": (
        SearchSettings(1),
        lambda *args: scoring.leading_scores(*args, 150),
    ),
    "moments": (SearchSettings(2), scoring.window_moments),
    "matches": (SearchSettings(1, (0, 270), (0.5, 1.5)), matching.find_matches),
    "peaks": (SearchSettings(1, success_rate=30), matching.peak_matches),
    "screened": (SearchSettings(1), matching.clear_matches),
    "refined": (SearchSettings(3, (0, 90), success_rate=40), matching.refine_matches),
    "summaries": (
        SearchSettings(2),
        lambda *args: scoring.summarize_scores(scoring.match_templates(*args)),
    ),
}


@pytest.fixture(scope="module")
def scene(spark):
    """Return odd- and even-sized images and templates with approximate matches throughout them."""
    noise = np.random.default_rng(3).integers(0, 28, (106, 122))
    texture = sum(
        np.roll(noise, (dy, dx), (0, 1)) for dx in range(3) for dy in range(3)
    )
    templates = [texture[8:17, 4:15], texture[40:52, 60:68], texture[1:5, 3:8]]
    return (
        image_rows(spark, [texture[:103, :119], texture[:70, :96], texture[:9, :11]]),
        create_template_df(spark, templates),
    )


@pytest.mark.parametrize("name", SEARCHES)
def test_results_are_independent_of_tile_size_block_size_and_raster_format(scene, name):
    (images, templates), (settings, search) = scene, SEARCHES[name]
    broadcast_bank = TemplateBank(templates, settings)
    partitioned_bank = TemplateBank(
        templates, settings, tile_side=7, broadcast_weight=0, block_weight=1
    )
    assert broadcast_bank.is_broadcast and not partitioned_bank.is_broadcast
    expected = search(images, broadcast_bank).cache()
    assert expected.count()
    assert_same(search(images, partitioned_bank), expected)
    assert_same(
        search(to_gray(images).drop("width", "height"), partitioned_bank), expected
    )


def test_score_heatmaps_are_stitched_from_tiles_and_blocks(scene):
    images, templates = scene
    partitioned_bank = TemplateBank(
        templates, tile_side=16, broadcast_weight=0, block_weight=1
    )
    expected, stitched = (
        rendering.render_score_heatmaps(images, bank).select("image_id", "image.data")
        for bank in (TemplateBank(templates), partitioned_bank)
    )
    assert_same(stitched, expected)


@pytest.mark.parametrize(("budget", "fits"), [(200_000, False), (300_000, True)])
def test_large_template_is_broadcast_only_within_budget(spark, budget, fits):
    image = np.random.default_rng(4).integers(0, 256, (540, 530))
    bank = TemplateBank(
        create_template_df(spark, [image[9:529, 3:523]]), broadcast_weight=budget
    )
    assert bank.is_broadcast == fits
    assert_rows(
        matching.find_matches(image_rows(spark, [image]), bank).select(
            "x", "y", "coef"
        ),
        [(3, 9, 1.0)],
    )


@pytest.mark.parametrize("budget", [100_000, 10_000_000])
def test_all_templates_in_large_bank_are_matched(spark, budget):
    image = np.random.default_rng(4).integers(0, 256, (27, 27))
    positions = [(x, y) for x in range(20) for y in range(20)]
    templates = create_template_df(
        spark, [image[y : y + 8, x : x + 8] for x, y in positions]
    )
    bank = TemplateBank(templates, broadcast_weight=budget, block_weight=50_000)
    matches = matching.find_matches(image_rows(spark, [image]), bank).select(
        "template_id", "x", "y"
    )
    assert_rows(
        matches,
        [(template_id, *position) for template_id, position in enumerate(positions)],
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    facts = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 50, 49)) AS key", "id"
    )
    dimension = spark.range(200).selectExpr("id % 40 AS key", "id % 40 * 2 AS value")
    joined = joins.salted_join(
        facts.union(facts), dimension, "key", "left", rows_per_slice=100
    )
    assert_same(joined, facts.join(dimension.distinct(), "key", "left"))
    assert (
        joined.withColumn("task", spark_partition_id())
        .where("key = 7")
        .select("task")
        .distinct()
        .count()
        > 4
    )


def test_bundle_size_is_bounded_for_hot_image(spark, scene):
    probes = spark.range(5000).selectExpr(
        "0L AS image_id", "0L AS template_id", "id % 4000 AS probe_id"
    )
    sizes = [
        len(row.probes)
        for row in placements.bundle_probes(probes, *scene, rows_per_slice=50)
        .select("probes")
        .collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) <= 50


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_filter_by_ids_with_and_without_broadcast(spark, max_broadcast):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id % 50) AS key", "id % 60000 AS id"
    )
    ids_df = spark.range(20).selectExpr("id % 10 * 2 + 1 AS key")
    assert_same(
        joins.filter_by_ids(df, ids_df, "key", max_broadcast),
        df.where("key % 2 = 1 AND key < 20"),
    )


def test_large_lookup_is_cross_joined_in_blocks(spark):
    df = spark.range(5).toDF("row")
    lookup_df = spark.range(23).toDF("entry")
    assert_rows(
        joins.cross_join_lookup(df, lookup_df, rows_per_block=4),
        [(row, entry) for row in range(5) for entry in range(23)],
    )


def test_requests_on_hot_and_tiled_images(spark, awkward, monkeypatch):
    monkeypatch.setattr(requests, "REQUESTS_PER_SLICE", 3)
    monkeypatch.setattr(requests, "PAIRS_PER_STEP", 1)
    monkeypatch.setattr(placements, "BAND_PIXELS", 1)
    requests_df, *sources = (
        load(spark, awkward.folder, table)
        for table in ("search_requests", "images", "templates")
    )
    valid_df = (
        requests.validate_requests(requests_df, *sources).where("status = 'ok'").cache()
    )
    assert_rows(
        requests.run_requests(valid_df, *sources, tile_side=5),
        searches.run_search_requests(awkward),
    )
    assert_rows(
        requests.best_in_region(requests_df, *sources, tile_side=5),
        searches.stream_request_answers(awkward),
    )


def test_report_verification_and_frame_shifts_on_images_split_into_bands(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(placements, "BAND_PIXELS", 1)
    monkeypatch.setattr(frames, "BAND_PIXELS", 1)
    assert_rows(
        reports.verify_match_reports(spark, awkward.folder),
        records.verify_match_reports(awkward),
    )
    assert_rows(
        cameras.frame_shifts(spark, awkward.folder), searches.frame_shifts(awkward)
    )


def test_search_by_example_with_skewed_periods(spark, awkward, monkeypatch):
    monkeypatch.setattr(examples, "ROWS_PER_PERIOD_SLICE", 4)
    monkeypatch.setattr(examples, "EXAMPLES_PER_BLOCK", 3)
    tables = (
        load(spark, awkward.folder, table)
        for table in ("reviews", "images", "templates")
    )
    assert_rows(
        examples.search_by_example(*tables, tile_side=9),
        searches.search_by_example(awkward),
    )


def test_periods_with_overlapping_example_sets_are_not_merged(spark, tmp_path):
    image = image_struct(np.random.default_rng(9).integers(0, 256, (5, 5)))
    timestamps = [START_TIME + timedelta(seconds=250 * index) for index in range(150)]
    images = [
        {"image_id": image_id, "camera_id": 1, "captured_at": ts, "image": image}
        for image_id, ts in enumerate(timestamps)
    ]
    confirmed = {"template_id": 1, "x": 0, "y": 0, "is_match": True}
    reviews = [
        {"review_id": image_id * 37 % 151, "image_id": image_id, **confirmed}
        for image_id in range(150)
    ]
    tables = create_tables(
        tmp_path,
        images=images,
        reviews=reviews,
        templates=[{"template_id": 1, "image": image}],
    )
    assert_rows(
        cameras.search_by_example(spark, tables.folder),
        searches.search_by_example(tables),
    )


def test_window_sums_across_many_blocks(spark, awkward):
    pixels_df = load_pixels(spark, awkward.folder)
    window_bounds = {"centered_sum": (-1, 1), "forward_sum": (0, 2)}
    assert_rows(
        neighborhoods.box_sum(pixels_df, 8, 6, block_side=13), rasters.box_sums(awkward)
    )
    assert_rows(
        neighborhoods.neighborhood_sum(pixels_df, window_bounds, block_side=13),
        rasters.neighborhood_sums(awkward),
    )
    assert_rows(
        neighborhoods.summed_area_table(pixels_df, block_side=13),
        rasters.summed_area_table(awkward),
    )


def test_pixel_grids_and_raster_sizes_across_many_chunks_and_regions(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(runs, "RUNS_PER_LOT", 11)
    monkeypatch.setattr(runs, "REGION_SIDE", 32)
    pixels_df = load_pixels(spark, awkward.folder)
    assert_rows(pixels.missing_pixels(pixels_df), rasters.missing_pixels(awkward))
    assert_rows(
        pixels.with_color(neighborhoods.sliding_patches(pixels_df, 3, 2)),
        rasters.sliding_patches(awkward),
    )


@pytest.mark.parametrize("clamp", [False, True])
def test_resampling_across_runs_at_irregular_scales_with_duplicates_gaps_and_nulls(
    spark, clamp
):
    def get_source_index(index, new_side, side):
        integer_part, fraction = divmod(index / new_side * side, 1)
        nearest = int(integer_part) + (fraction >= 0.5)
        return min(nearest, side - 1) if clamp else nearest

    sizes = [
        (1, 1),
        (2, 7),
        (31, 2),
        (32, 3),
        (33, 1),
        (64, 2),
        (65, 5),
        (190, 2),
        (3, 49),
    ]
    scales = (0.01, 0.1, 1 / 3, 0.5, 0.7, 1.0, 1.1, 1.5, 2.0, 3.7, 6.0)
    rows = [(None, 0, 0, 1), (0, None, 0, 1), (0, 0, None, 1)]
    expected = []
    for raster_id, (width, height) in enumerate(sizes):
        pixel_values = {
            (x, y): (3 * x + y) % 23 or None
            for x, y in np.ndindex(width, height)
            if x // 32 != 3 and y != 20
        }
        rows += [
            (raster_id, *position, lum3) for position, lum3 in pixel_values.items()
        ] * 2
        for scale in scales:
            size = int(width * scale), int(height * scale)
            for x, y in np.ndindex(size):
                source = get_source_index(x, size[0], width), get_source_index(
                    y, size[1], height
                )
                expected.append(
                    (raster_id, scale, *size, x, y, pixel_values.get(source))
                )
    pixels_df = create_dataframe(
        spark, rows, "raster_id bigint, x int, y int, lum3 int"
    )
    assert_rows(geometry.scale_sweep(pixels_df, scales, clamp), expected)
    assert_rows(geometry.scale_sweep(pixels_df.limit(0), scales, clamp), [])


def test_large_sparse_raster_size_is_computed_without_dense_grid(spark):
    max_coord = 2**31 - 2
    pixels_df = create_dataframe(
        spark,
        [(1, 0, 0, 3), (1, max_coord, 5, None), (1, 5, max_coord, 6)],
        "raster_id bigint, x int, y int, lum3 int",
    )
    assert_rows(
        pixels.distinct_pixels_with_size(pixels_df).select("x", "y", "width", "height"),
        [
            (x, y, max_coord + 1, max_coord + 1)
            for x, y in ((0, 0), (max_coord, 5), (5, max_coord))
        ],
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_nms_across_cells_sizes_and_batches(spark, tmp_path, tiny_batches, monkeypatch):
    monkeypatch.setattr(overlaps, "PASSES_PER_MERGE", 2)
    rng = np.random.default_rng(5)
    chained_reports = [
        make_match_report(index, 2 * index, 500, 0.99 - index / 1000)
        for index in range(60)
    ]
    dense_reports = [
        make_match_report(
            100 + index,
            *rng.integers(-20, 50, 2),
            round(rng.uniform(0.7, 1), 2),
            *rng.integers(1, 40, 2),
        )
        for index in range(900)
    ]
    tables = create_tables(tmp_path, match_reports=chained_reports + dense_reports)
    result = overlaps.suppress_overlaps(
        load(spark, tables.folder, "match_reports"), cell_side=32
    )
    assert_rows(result, records.suppress_overlaps(tables))
    assert_same(overlaps.suppress_overlaps(result), result)


@pytest.mark.parametrize("cell_side", [1, 256])
def test_nms_with_mixed_box_sizes_across_cells(spark, cell_side):
    rng = np.random.default_rng(11)
    boxes = np.hstack(
        [rng.integers(0, 150, (900, 2)), rng.choice([2, 3, 9, 20], (900, 2))]
    ).tolist()
    matches = [
        (1, template_id, 0, 1.0, *box, round(rng.random(), 2))
        for template_id, box in enumerate(boxes)
    ]
    schema = f"image_id bigint, template_id bigint, rotation int, scale double, {matching.MATCH_SCHEMA}"
    assert_rows(
        overlaps.suppress_overlaps_across_variants(
            create_dataframe(spark, matches, schema), 20, cell_side
        ),
        searches.suppress_non_maxima(matches),
    )


def test_nms_with_dense_cells_spanning_many_batches(spark, tiny_batches):
    rng = np.random.default_rng(12)
    boxes = np.hstack(
        [rng.integers(0, 60, (300, 2)), rng.choice([3, 9, 20], (300, 2))]
    ).tolist()
    candidates = [
        (template_id, 0, 1.0, *box, round(rng.random(), 2))
        for template_id, box in enumerate(boxes)
    ]
    matches_by_image = [
        [(image_id, *box) for box in candidates[:count]]
        for image_id, count in enumerate([300, 1, 37, 74, 5, 120] * 4)
    ]
    schema = f"image_id bigint, template_id bigint, rotation int, scale double, {matching.MATCH_SCHEMA}"
    matches = create_dataframe(
        spark,
        [match for image_matches in matches_by_image for match in image_matches],
        schema,
    )
    expected = [
        match
        for image_matches in matches_by_image
        for match in searches.suppress_non_maxima(image_matches)
    ]
    assert_rows(overlaps.suppress_overlaps_across_variants(matches, 20), expected)


def test_adjacent_matches_are_grouped_across_many_cells(spark, tmp_path, tiny_batches):
    random_anchors = np.argwhere(np.random.default_rng(6).random((40, 40)) < 0.38) - 20
    anchors = [*random_anchors, *((step, 100 - step) for step in range(30, 130))]
    tables = create_tables(
        tmp_path,
        match_reports=[
            make_match_report(index, x, y, 0.7 + index / 9999)
            for index, (x, y) in enumerate(anchors)
        ],
    )
    result = detections.group_adjacent(
        load(spark, tables.folder, "match_reports"), cell_side=4
    )
    assert_rows(result, records.group_adjacent_matches(tables))


def test_tracks_are_linked_across_many_segments(spark, tmp_path):
    rng = np.random.default_rng(7)
    template = rng.integers(0, 256, (4, 4))
    positions = np.array([4, 14, 24])
    timestamp = START_TIME
    rows = []
    for index in range(90):
        frame = rng.integers(100, 130, (6, 36))
        positions = (positions + rng.integers(-2, 3, 3)).clip(0, 32)
        for x in positions[rng.random(3) < 0.93]:
            frame[1:5, x : x + 4] = 0.8 * template + rng.integers(0, 45, (4, 4))
        timestamp += timedelta(
            seconds=61 if index in (50, 54) else int(rng.choice([0, 60]))
        )
        rows.append(
            {
                "image_id": index,
                "camera_id": 1,
                "captured_at": timestamp,
                "arrived_at": timestamp,
                "image": image_struct(frame),
            }
        )
    tables = create_tables(
        tmp_path,
        images=rows,
        templates=[{"template_id": 1, "image": image_struct(template)}],
    )
    expected = list(searches.track_templates(tables))
    assert max(row[4] for row in expected) > 12
    bank = TemplateBank(load(spark, tables.folder, "templates"))
    assert_rows(
        tracking.track_templates(
            load(spark, tables.folder, "images"), bank, frames_per_leg=3
        ),
        expected,
    )


def test_arrow_batch_size_is_bounded_for_large_raster_blocks(spark):
    word_exprs = (f"xxhash64(id) AS {name}" for name in runs.WORDS)
    runs_df = (
        spark.newSession()
        .range(400_000)
        .selectExpr("int(id div 8) AS y", "int(id % 8) AS run", *word_exprs)
    )

    def measure_batch(batch):
        yield {"bytes": batch.nbytes, "runs": len(batch["runs"].flatten())}

    batches = map_batches(
        runs.BlockLayout(256).gather(runs_df).coalesce(1),
        measure_batch,
        "bytes bigint, runs bigint",
    ).collect()
    assert sum(batch.runs for batch in batches) == 400_000
    assert max(batch.bytes for batch in batches) < 10 << 20
