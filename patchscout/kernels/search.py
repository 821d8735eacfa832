"""Search strategies that find matches in a tile without scoring every window."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from patchscout.kernels.correlation import (
    Anchors,
    TemplateRaster,
    TileStack,
    to_millionths,
    reaches,
)
from patchscout.kernels.rasters import (
    halve,
    image_to_lum3,
    image_to_array,
    rotate_and_resize,
)

# For a match at (x, y), anchors within this distance of (2x, 2y) are candidates on the next finer level.
REFINE_RADIUS = 2

# Maximum number of pixel pairs the prefilter compares per window, regardless of template size.
PREFILTER_PAIRS = 32


class Variant:
    """A rotated and then resized template with a lazily built image pyramid."""

    def __init__(
        self,
        template: dict,
        rotation: int = 0,
        scale: float = 1.0,
        masked: bool = False,
    ):
        self.template = template
        self.rotation = rotation
        self.scale = scale
        self.masked = masked and template["n_channels"] == 4
        dims = ("height", "width") if rotation % 180 else ("width", "height")
        self.width, self.height = (
            int(min(template[dim] * scale, 2**31)) for dim in dims
        )
        self._patterns: dict[int, TemplateRaster] = {}
        self._screens: dict[int, Prefilter] = {}

    def pattern(self, halvings: int = 0) -> TemplateRaster:
        """Return the cached template raster, downsampled by a factor of two ``halvings`` times."""

        def transform(raster: np.ndarray) -> np.ndarray:
            return halve(rotate_and_resize(raster, self.rotation, self.scale), halvings)

        if halvings not in self._patterns:
            mask = (
                transform(image_to_array(self.template)[..., 3] > 0)
                if self.masked
                else None
            )
            self._patterns[halvings] = TemplateRaster(
                transform(image_to_lum3(self.template)), mask
            )
        return self._patterns[halvings]

    def screen(self, target_score: int) -> Prefilter:
        """Return the cached prefilter for full-resolution matches that reach ``target_score``."""
        if target_score not in self._screens:
            self._screens[target_score] = Prefilter.of(self.pattern(), target_score)
        return self._screens[target_score]

    def fits(self, pixels: np.ndarray, halvings: int = 0) -> bool:
        """Return whether the variant fits inside ``pixels``, without building its potentially huge raster."""
        return (
            0 < self.height >> halvings <= pixels.shape[-2]
            and 0 < self.width >> halvings <= pixels.shape[-1]
        )


def pyramid_margin(levels: int, template_extent: int) -> int:
    """Return the margin a tile needs around its own anchors for a coarse-to-fine search to be exact.

    The radii of all levels sum to less than two pixels on the coarsest level, and downsampling shifts
    positions by less than one more. A pyramid too deep for ``template_extent`` has no anchors at all.
    """
    return (
        0
        if levels == 1
        else (REFINE_RADIUS + 2) << min(levels - 1, template_extent.bit_length())
    )


def _neighbours(
    anchors: Anchors, radius: int, factor: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return layer, x and y around each anchor scaled by ``factor``, one row per anchor, ordered by x then y."""
    dx, dy = np.divmod(np.arange((2 * radius + 1) ** 2), 2 * radius + 1)
    x = factor * anchors.x[:, None] + (dx - radius)
    y = factor * anchors.y[:, None] + (dy - radius)
    return anchors.layer[:, None].repeat(len(dx), axis=1), x, y


def coarse_to_fine(
    stack: TileStack, variant: Variant, levels: int, threshold: int
) -> Iterator[tuple[int, Anchors]]:
    """Yield the matches the tile owns at each pyramid level, from level 1 until a level has no matches.

    Level 1 (the coarsest) is scored at every anchor except the last valid column and row. Each finer
    level is scored only around the previous level's matches.
    """
    if min(variant.width, variant.height).bit_length() < levels:
        return
    pyramid = [stack]
    while len(pyramid) < levels:
        pyramid.insert(0, pyramid[0].halved())
    matches = (
        pyramid[0]
        .scores(variant.pattern(levels - 1), include_last=False)
        .matches(threshold)
    )
    for level, tile in enumerate(pyramid, start=1):
        if level > 1:
            matches = _refine(tile, variant.pattern(levels - level), matches, threshold)
        if not len(matches.x):
            return
        yield level, matches.take(tile.owns(matches))


def _refine(
    stack: TileStack, template: TemplateRaster, coarse_matches: Anchors, threshold: int
) -> Anchors:
    layer, x, y = _neighbours(coarse_matches, REFINE_RADIUS, factor=2)
    in_bounds = stack.holds(template, x, y)
    candidate_mask = np.zeros(stack.anchor_shape(template), bool)
    candidate_mask[
        layer[in_bounds],
        y[in_bounds] - stack.down.start,
        x[in_bounds] - stack.across.start,
    ] = True
    return _match_candidates(stack, template, candidate_mask, threshold)


def _match_candidates(
    stack: TileStack,
    template: TemplateRaster,
    candidate_mask: np.ndarray,
    threshold: int,
) -> Anchors:
    layer, x, y, _ = stack.placed(candidate_mask, template).where(candidate_mask)
    scored = stack.scores_at(template, layer, x, y)
    return scored.take(reaches(scored.coef, threshold))


class Prefilter(NamedTuple):
    """A template's bright/dark pixel pairs, as row-major indices, and the number of pairs a window may invert."""

    bright: np.ndarray
    dark: np.ndarray
    allowance: int

    @classmethod
    def of(cls, template: TemplateRaster, target_score: int) -> Prefilter:
        """Pair the brightest third of the pixels with the darkest third, and sample the pairs evenly.

        Inverting a pair adds a squared error of at least half its squared intensity difference, and a
        window that reaches ``target_score`` has a bounded error budget. Such a window always passes if
        all pairs are sampled. Otherwise it fails only if its errors are concentrated on the sampled pairs.
        """
        valid = (
            np.arange(template.weights.size)
            if template.mask is None
            else np.flatnonzero(template.mask)
        )
        weights = template.weights.ravel()
        order = valid[np.argsort(weights[valid], kind="stable")]
        n_pairs = (len(valid) + 1) // 3
        sampled = np.linspace(0, n_pairs - 1, min(n_pairs, PREFILTER_PAIRS)).astype(int)
        bright = order[len(valid) - n_pairs + sampled]
        dark = order[sampled]
        costs = (
            np.sort((weights[bright] - weights[dark]) ** 2 / 2)
            * n_pairs
            / max(len(sampled), 1)
        )
        error_budget = (
            (1 - (target_score / 100 - 1e-6) ** 2)
            * template.contrast**2
            / max(template.count, 1)
        )
        return cls(bright, dark, int((costs.cumsum() <= error_budget).sum()))


def match_with_prefilter(
    stack: TileStack, template: TemplateRaster, threshold: int, prefilter: Prefilter
) -> Anchors:
    """Return the matches the tile owns, scoring only windows where enough bright/dark pairs keep their order.

    The prefilter costs a few integer comparisons per anchor and needs no window sums or transforms.
    """
    _, n_rows, n_cols = stack.anchor_shape(template)
    flat = stack.grays.ravel()
    votes = np.zeros(stack.grays.shape, np.uint8)
    stride = stack.grays.shape[2]
    length = len(flat) - (template.height - 1) * stride - template.width + 1
    flat_votes = votes.ravel()[:length]
    offsets = [
        (indices // template.width * stride + indices % template.width).tolist()
        for indices in prefilter[:2]
    ]
    for bright, dark in zip(*offsets):
        flat_votes += (
            flat[bright : bright + length] > flat[dark : dark + length]
        ).view(np.uint8)
    min_votes = (
        len(prefilter.bright) - prefilter.allowance
        if template.contrast
        else PREFILTER_PAIRS + 1
    )
    candidate_mask = votes[:, :n_rows, :n_cols] >= min_votes
    if stack.has_holes():
        candidate_mask &= stack.complete(template)
    matches = _match_candidates(stack, template, candidate_mask, threshold)
    return matches.take(stack.owns(matches))


def hill_climb(
    stack: TileStack, template: TemplateRaster, start: Anchors
) -> tuple[Anchors, np.ndarray]:
    """Move each anchor to its best neighbour while the score improves. Return the anchors and move counts."""
    position = Anchors(*(values.copy() for values in start))
    move_counts = np.zeros(len(start.x), np.int32)
    active = np.arange(len(start.x))
    while len(active):
        layer, x, y = _neighbours(position.take(active), 1)
        in_bounds = stack.holds(template, x, y)
        coef = np.full(x.shape, -np.inf)
        coef[in_bounds] = stack.scores_at(
            template, layer[in_bounds], x[in_bounds], y[in_bounds]
        ).coef
        scores = np.fmax(to_millionths(coef), -np.inf)
        improved = np.flatnonzero(
            scores.max(axis=1) > to_millionths(position.coef[active])
        )
        best = (improved, scores[improved].argmax(axis=1))
        active = active[improved]
        position.x[active], position.y[active], position.coef[active] = (
            x[best],
            y[best],
            coef[best],
        )
        move_counts[active] += 1
    return position, move_counts
