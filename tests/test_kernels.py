"""Properties of the arithmetic that runs inside tasks."""

from __future__ import annotations

import io
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.lib.stride_tricks import sliding_window_view

from patchscout.kernels import logistic, overlaps, rasters
from patchscout.kernels.correlation import TemplateRaster, TileStack
from patchscout.kernels.search import (
    Prefilter,
    Variant,
    coarse_to_fine,
    pyramid_margin,
    match_with_prefilter,
)
from tests.awkward import image_struct
from tests.brute_force import basics

deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def grays(longest):
    return arrays(
        np.int16,
        st.tuples(st.integers(1, longest), st.integers(1, longest)),
        elements=st.integers(0, 765),
    )


def pictures(channels=st.integers(1, 4)):
    return arrays(
        np.uint8,
        st.tuples(st.integers(1, 4), st.integers(1, 4), channels),
        fill=st.nothing(),
    )


def scores(image, template):
    return TileStack.whole(image).scores(TemplateRaster(template)).values[0]


@deterministic_settings
@given(grays(40), grays(14))
def test_scores_are_pearson_correlations(image, template):
    np.testing.assert_allclose(
        scores(image, template), basics.score_map(image / 3, template / 3), atol=1e-9
    )


@deterministic_settings
@given(grays(12), grays(5), st.integers(1, 5), st.integers(0, 50))
def test_gain_and_offset_change_nothing_and_inversion_negates(
    image, template, gain, offset
):
    np.testing.assert_allclose(
        scores(image * gain + offset, template), scores(image, template), atol=1e-12
    )
    np.testing.assert_allclose(
        scores(image, 765 - template), -scores(image, template), atol=1e-12
    )


@pytest.mark.parametrize(
    "shape", [(1, 9, 9), (3, 45, 31), (20, 45, 31), (20, 30, 15), (9, 100, 20)]
)
def test_every_way_of_multiplying_is_exact(shape):
    random = np.random.default_rng(0)
    layers = random.integers(0, 766, shape).astype(np.int16)
    template = random.integers(0, 766, (7, 8))
    expected = np.einsum(
        "lyxij,ij->lyx", sliding_window_view(layers, template.shape, (1, 2)), template
    )
    assert (
        TileStack.whole(layers).moments(TemplateRaster(template))[2] == expected
    ).all()


def test_products_stay_exact_for_large_bright_rasters():
    image = np.random.default_rng(0).integers(760, 766, (1500, 2000)).astype(np.int16)
    template = image[2:-1, 1:-2]
    expected = [
        [
            np.vdot(image[y : y + 1497, x : x + 1997].astype(np.int64), template)
            for x in range(4)
        ]
        for y in range(4)
    ]
    assert (
        TileStack.whole(image).moments(TemplateRaster(template))[2][0].tolist()
        == expected
    )
    assert np.isnan(scores(np.full_like(image, 761), template)).all()


@pytest.mark.parametrize(
    "shape", [(1, 2), (2, 2), (3, 4), (6, 8), (3, 40), (16, 20), (25, 25)]
)
def test_screening_loses_no_clear_match(shape):
    random = np.random.default_rng(1)
    smooth = random.normal(size=(70, 80)).cumsum(axis=0).cumsum(axis=1)
    image = (
        700 * (smooth - smooth.min()) / np.ptp(smooth)
        + random.integers(0, 9, smooth.shape)
    ).astype(np.int16)
    stack = TileStack.whole(image)
    pattern = TemplateRaster(image[30 : 30 + shape[0], 20 : 20 + shape[1]])
    clear, every = (set(zip(*stack.scores(pattern).matches(rate))) for rate in (90, 70))
    assert (
        clear
        and clear
        <= set(
            zip(*match_with_prefilter(stack, pattern, 70, Prefilter.of(pattern, 90)))
        )
        <= every
    )


@pytest.mark.parametrize("seed", range(12))
def test_tiles_with_the_pyramid_margin_find_what_the_whole_image_does(seed):
    random = np.random.default_rng(seed)
    levels = 2 + seed % 3
    image = (
        random.normal(size=random.integers(100, 190, 2)).cumsum(axis=0).cumsum(axis=1)
    )
    image = (255 * (image - image.min()) / np.ptp(image)).astype(np.int16)
    height, width = random.integers(2**levels, 2**levels + 6, 2)
    template = image[9 : 9 + height, 30 : 30 + width]
    step = int(random.integers(15, 40))
    variant = Variant(image_struct(template))
    found = []
    for tile in TileStack.whole(3 * image).tiles(
        step, width - 1, height - 1, pyramid_margin(levels, variant.width)
    ):
        for level, anchors in coarse_to_fine(tile, variant, levels, 50):
            found += [(level, *anchor) for anchor in zip(anchors.x, anchors.y)]
    expected = basics.refine_matches_by_level(
        image.astype(float), template.astype(float), levels, 50
    )
    assert expected[levels]
    assert sorted(found) == [
        (level, x, y) for level, matches in expected.items() for x, y, _ in matches
    ]


@pytest.mark.parametrize("scale", [0.1, 0.5, 0.75, 1.1, 1.5, 2.0, 3.0])
def test_resampling_rounds_half_up_in_doubles(scale):
    for side in range(10, 120):
        assert rasters.resize(np.tile(np.arange(side), (10, 1)), scale)[
            0
        ].tolist() == basics.sources(side, scale)


def test_newton_settles_from_a_bad_start_on_separable_data():
    features = np.array([[1, 0.69], [1, 0.71]])
    truth = np.array([False, True])
    counts = np.full((1, 2), 1e9)
    weights = logistic.minimise(
        lambda at: logistic.loss_terms(at, features, truth, counts),
        np.array([[30.0, -5.0]]),
        0.05,
    )
    np.testing.assert_allclose(
        logistic.loss_terms(weights, features, truth, counts)[:, 1:3],
        -0.1 * weights,
        rtol=1e-6,
    )


def test_the_memory_to_settle_overlaps_does_not_grow_with_the_number_of_cells():
    def peak_bytes(cells):
        numbers = [
            (name, int)
            for name in ("cell", "x", "y", "template_width", "template_height")
        ]
        boxes = np.zeros(100 * cells, [*numbers, ("home", bool), ("kept", bool)])
        boxes["cell"], place = np.divmod(np.arange(len(boxes)), 100)
        boxes["x"], boxes["y"] = np.divmod(place, 10)
        boxes["template_width"], boxes["template_height"], boxes["home"] = 40, 40, True
        tracemalloc.start()
        fates = overlaps.non_max_suppression(boxes, overlaps.over_half_of_smaller)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert np.array_equal(
            fates, np.where(place, overlaps.SUPPRESSED, overlaps.KEPT)
        )
        return peak

    assert peak_bytes(200) < 1.5 * peak_bytes(25)
