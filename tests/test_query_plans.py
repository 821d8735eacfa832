"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import pytest

from patchscout.operators import geometry
from patchscout.plans import (
    cameras,
    evaluation,
    images,
    pixels,
    reports,
    requests,
    search,
)
from patchscout.sources.tables import load_pixels


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        search.score_maps,
        search.rotated_matches,
        search.refine_matches,
        search.peak_matches,
    ],
)
def test_search_uses_one_scan_one_shuffle_and_no_join(spark, small, plan_of, job):
    plan = plan_of(job(spark, small.folder))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "camera_id" not in plan


@pytest.mark.parametrize(
    "job",
    [
        pixels.remap_pixels,
        pixels.scale_sweep,
        evaluation.search_coverage,
        cameras.daily_match_summary,
        cameras.search_by_example,
        requests.region_scores,
        reports.verify_match_reports,
    ],
)
def test_plan_avoids_non_equi_joins_single_partitions_and_python_udfs(
    spark, small, plan_of, job
):
    plan = plan_of(job(spark, small.folder)).split("Subquery")[0]
    assert not [
        keyword
        for keyword in ("Cartesian", "NestedLoop", "SinglePartition", "BatchEvalPython")
        if keyword in plan
    ]


@pytest.mark.parametrize(
    "job",
    [
        images.channel_samples,
        pixels.rotation_sweep,
        pixels.scale_sweep,
        pixels.missing_pixels,
    ],
)
def test_pixel_arithmetic_stays_in_the_jvm(spark, small, plan_of, job):
    assert "Arrow" not in plan_of(job(spark, small.folder))


@pytest.mark.parametrize(
    "job",
    [pixels.rotation_sweep, pixels.scale_sweep, pixels.missing_pixels, pixels.box_sums],
)
def test_raster_sizes_are_computed_without_extra_scan(spark, small, plan_of, job):
    result = job(spark, small.folder)
    result.toArrow()
    assert plan_of(result).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_resampling_does_not_filter_generated_rows(spark, small, plan_of):
    last_stage = plan_of(pixels.scale_sweep(spark, small.folder)).split("Exchange")[0]
    assert "Generate" in last_stage and "Filter" not in last_stage


def test_region_predicate_is_pushed_down(spark, small, plan_of):
    assert "LessThan(x,9)" in plan_of(
        geometry.filter_region(load_pixels(spark, small.folder), x_max=9)
    )


def test_top_images_are_limited_before_the_shuffle(spark, small, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        search.top_images_per_template(spark, small.folder)
    )
