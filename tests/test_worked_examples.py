"""Hand-checkable test cases that document the library's conventions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patchscout import SearchSettings, scale_range
from patchscout.functions.color import grayscale_argb, to_lum3
from patchscout.operators import (
    geometry,
    images,
    matching,
    neighborhoods,
    pixels,
    scoring,
)
from patchscout.operators.bank import TemplateBank
from tests.building import (
    pixels_to_matrix,
    create_dataframe,
    image_rows,
    create_pixel_df,
    create_template_df,
)
from tests.comparing import assert_rows

IMAGE = [[1, 2, 9, 4, 7], [3, 5, 0, 8, 6], [9, 8, 2, 4, 1], [7, 5, 6, 10, 3]]
TEMPLATE = [[1, 2], [3, 5]]
EXPECTED_SCORES = [
    [1.0, -0.4486, -0.035591, 0.371429],
    [0.797366, -0.125473, 0.2, -0.996791],
    [-1.0, -0.058554, 1.0, 0.075593],
]


@pytest.fixture(scope="module")
def search(spark):
    return image_rows(spark, [IMAGE]), TemplateBank(
        create_template_df(spark, [TEMPLATE])
    )


@pytest.mark.parametrize(
    ("include_last", "columns", "rows"), [(False, 3, 2), (True, 4, 3)]
)
def test_ncc_scores(search, include_last, columns, rows):
    scores = scoring.ncc(*search, include_last).select("x", "y", F.round("coef", 6))
    assert_rows(
        scores,
        [(x, y, EXPECTED_SCORES[y][x]) for x in range(columns) for y in range(rows)],
    )


def test_window_moments(search):
    moments = geometry.filter_region(
        scoring.window_moments(*search), x_max=2, y_min=0, y_max=1
    )
    assert_rows(
        moments.select("x", "gray_sum", "square_sum", "cross_sum"),
        [(0, 11, 39, 39), (1, 16, 110, 35)],
    )


def test_first_scores_are_selected_by_position_not_score(search):
    for scores in (
        scoring.first_scores(scoring.ncc(*search), 3),
        scoring.leading_scores(*search, 3),
    ):
        assert_rows(scores.select("x", "y"), [(0, 0), (0, 1), (1, 0)])


def test_merge_deduplicates_thresholded_matches(search):
    inner_matches, all_matches = (
        matching.threshold_matches(scoring.ncc(*search, include_last))
        for include_last in (False, True)
    )
    assert_rows(inner_matches.select("x", "y"), [(0, 0), (0, 1)])
    assert_rows(
        matching.merge_matches(inner_matches, all_matches, inner_matches).select(
            "x", "y"
        ),
        [(0, 0), (0, 1), (2, 2)],
    )


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [
        (0, [[1, 2, 3], [4, 5, 6]]),
        (90, [[3, 6], [2, 5], [1, 4]]),
        (180, [[6, 5, 4], [3, 2, 1]]),
        (270, [[4, 1], [5, 2], [6, 3]]),
    ],
)
def test_rotation_is_counterclockwise(spark, degrees, expected):
    assert (
        pixels_to_matrix(
            geometry.rotate(create_pixel_df(spark, [[1, 2, 3], [4, 5, 6]]), degrees)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("side", "scale", "clamp", "expected"),
    [
        (5, 0.5, False, [0, 3]),
        (7, 0.5, False, [0, 2, 5]),
        (3, 1.5, False, [0, 1, 2, 2]),
        (2, 2.0, False, [0, 1, 1, None]),
        (2, 2.0, True, [0, 1, 1, 1]),
    ],
)
def test_resize_samples_expected_source_columns(spark, side, scale, clamp, expected):
    assert (
        pixels_to_matrix(
            geometry.resize(create_pixel_df(spark, [range(side)] * 2), scale, clamp)
        )[0]
        == expected
    )


def test_downscaling_can_produce_empty_raster(spark):
    assert pixels_to_matrix(geometry.resize(create_pixel_df(spark, [[7]]), 0.5)) == []


def test_inner_remap_drops_targets_without_a_source(spark):
    mapping_df = create_dataframe(
        spark, [(0, 0, 1, 0), (1, 0, 9, 9)], "x int, y int, source_x int, source_y int"
    )
    assert_rows(
        geometry.remap(create_pixel_df(spark, TEMPLATE), mapping_df, "inner"),
        [(0, 0, 0, 2)],
    )


def test_sliding_patches_can_include_last_positions(spark):
    assert (
        neighborhoods.sliding_patches(
            create_pixel_df(spark, IMAGE), 2, 2, include_last=True
        ).count()
        == 4 * 3 * 4
    )


def test_grayscale_is_unweighted_mean_floored_only_on_byte_conversion(spark):
    gray = images.to_gray(image_rows(spark, [[[(31, 20, 10, 0), (0, 128, 255, 200)]]]))
    assert pixels_to_matrix(gray) == [[61, 383]]
    assert pixels.to_raster(gray).first().image.data == bytes([20, 127])


def test_grayscale_argb_preserves_alpha(spark):
    assert (
        spark.range(1).select(grayscale_argb(lit(0xC8FF8000 - 2**32))).first()[0]
        == -931168385
    )


def test_out_of_range_gray_value_raises(spark):
    with pytest.raises(Exception, match="0..255"):
        spark.range(256, 257).select(to_lum3(col("id"))).collect()


def test_scale_range_uses_decimal_steps():
    assert scale_range(0.1, 0.3, 0.1) == (0.1, 0.2, 0.3)
    assert scale_range() == (1.0,)


@pytest.mark.parametrize(
    "make",
    [
        lambda: SearchSettings(rotations=(0, 45)),
        lambda: SearchSettings(rotations=()),
        lambda: SearchSettings(levels=0),
        lambda: SearchSettings(success_rate=101),
        lambda: SearchSettings(scales=(float("nan"),)),
        lambda: scale_range(1, 2, 0),
        lambda: scale_range(2, 1, 0.5),
        lambda: geometry.rotation_sweep(None, [360]),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
