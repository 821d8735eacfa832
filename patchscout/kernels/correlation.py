"""Zero-mean normalized cross-correlation (ZNCC) of tiles with a template.

With ``n`` pixels, image values ``I`` and template values ``T``, the score of a window is

    (n*sum(I*T) - sum(I)*sum(T)) / (sqrt(n*sum(I^2) - sum(I)^2) * sqrt(n*sum(T^2) - sum(T)^2))

``sum(I)`` and ``sum(I^2)`` come from summed-area tables and ``sum(I*T)`` from an FFT (J. P. Lewis, "Fast
Normalized Cross-Correlation", 1995), so the cost per anchor does not grow with template size.
All three are integers, and the FFT result is rounded to the nearest integer. A constant window
therefore has a denominator of exactly 0 and a score of NaN, which becomes null in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from patchscout.kernels.rasters import box_totals, source_indices, summed_area

# Sentinel for a missing pixel. Windows that contain one have no score.
MASKED_PIXEL = -1

# Below this many multiplications, summing products directly is faster than three FFTs.
MAX_DIRECT_PRODUCTS = 60_000

# With at least this many layers and at most this side length, matrix products are faster than inverse FFTs.
MATRIX_DFT_LAYERS = 8
MATRIX_DFT_SIDE = 80

# Scoring all windows costs about as much per pixel as gathering this many window pixels individually.
GATHERS_PER_FFT_PIXEL = 12

# Limit on the number of window pixels gathered from a tile per batch.
GATHER_PIXELS = 1 << 18


def to_millionths(coef: np.ndarray) -> np.ndarray:
    """Convert scores to millionths, rounding half away from zero and preserving NaN."""
    return np.copysign(np.floor(np.abs(coef) * 1e6 + 0.5), coef)


def reaches(coef: np.ndarray, success_rate: int) -> np.ndarray:
    """Return a mask of the scores that are at least ``success_rate`` percent after rounding to millionths."""
    return coef * 1e6 + 0.5 >= success_rate * 10_000


def correlate(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute the per-layer correlation of two raster stacks, or 0 where either layer is constant or empty."""
    if not first.size:
        return np.zeros(len(first))
    first, second = (
        values - values.mean(axis=(1, 2), keepdims=True) for values in (first, second)
    )
    norms = np.sqrt(
        (first * first).sum(axis=(1, 2)) * (second * second).sum(axis=(1, 2))
    )
    return (first * second).sum(axis=(1, 2)) / (norms + 1e-6)


def _fast_length(length: int) -> int:
    """Round up to an efficient FFT length: a power of two times 1, 3, 5, 9 or 15."""
    return min(
        factor << ((length - 1) // factor).bit_length() for factor in (1, 3, 5, 9, 15)
    )


def _padded_spectrum(weights: np.ndarray, height: int, width: int) -> np.ndarray:
    """Compute ``rfft2`` of zero-padded weights. With few rows, use a matrix product to skip the padding."""
    if len(weights) > MATRIX_DFT_SIDE:
        return np.fft.rfft2(weights, (height, width))
    return np.fft.fft(np.eye(len(weights), height)).T @ np.fft.rfft(weights, width)


def _inverse_dft_matrices(height: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrices that invert ``rfft2``: a complex one for the rows and a real one for the columns."""
    basis = np.eye(2 * (width // 2 + 1)).view(np.complex128)
    return np.fft.ifft(np.eye(height)), np.fft.irfft(basis, width)


class TemplateRaster:
    """A grayscale template raster, with an optional ``mask`` marking the pixels to include."""

    def __init__(self, grays: np.ndarray, mask: np.ndarray | None = None):
        self.height, self.width = grays.shape
        self.mask = mask
        self.weights = np.ascontiguousarray(
            grays if mask is None else grays * mask, np.float64
        )
        self.count = float(grays.size if mask is None else mask.sum())
        self.total = self.weights.sum()
        self.contrast = np.sqrt(
            self.count * np.vdot(self.weights, self.weights) - self.total**2
        )

    def window_contrast(self, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Compute each window's factor in the ZNCC denominator, or NaN for constant windows."""
        scaled_variance = self.count * squares - sums * sums
        scaled_variance[scaled_variance <= 0] = np.nan
        return np.sqrt(scaled_variance, out=scaled_variance)

    def coefficients(
        self, sums: np.ndarray, contrast: np.ndarray, products: np.ndarray
    ) -> np.ndarray:
        """Compute ZNCC scores from each window's ``sum(I)``, contrast and ``sum(I*T)``."""
        coef = self.count * products
        coef -= sums * self.total
        coef /= contrast * (self.contrast or np.nan)
        return coef.clip(-1, 1, out=coef)

    def score(self, windows: np.ndarray) -> np.ndarray:
        """Score unmasked windows, given as one flattened window per row."""
        windows = windows.astype(np.float64)
        sums = windows.sum(axis=1)
        contrast = self.window_contrast(sums, np.einsum("ij,ij->i", windows, windows))
        return self.coefficients(sums, contrast, windows @ self.weights.ravel())


class TileSpan(NamedTuple):
    """A tile's extent along one raster axis: its pixel range and the range of anchors it owns."""

    side: int
    start: int
    stop: int
    own_start: int
    own_stop: int

    @classmethod
    def around(
        cls, own_start: int, side: int, step: int, before: int, after: int
    ) -> TileSpan:
        """Create a span owning ``step`` anchors from ``own_start``, with overlap margins ``before`` and ``after``."""
        return cls(
            side,
            max(own_start - before, 0),
            min(own_start + step + after, side),
            own_start,
            min(own_start + step, side),
        )

    def part(self, own_start: int, own_stop: int, before: int, after: int) -> TileSpan:
        """Clip the owned anchors to a range, keeping the available pixels within the two margins."""
        start = max(own_start, self.own_start)
        stop = min(own_stop, self.own_stop)
        return TileSpan(
            self.side,
            max(start - before, self.start),
            min(stop + after, self.stop),
            start,
            stop,
        )

    def parts(self, step: int, before: int, after: int) -> list[TileSpan]:
        """Split the owned range into spans of up to ``step`` anchors."""
        return [
            self.part(start, start + step, before, after)
            for start in range(self.own_start, self.own_stop, step)
        ]

    def halved(self) -> tuple[TileSpan, np.ndarray]:
        """Return the span after 2x downsampling and the tile-relative indices of the pixels it samples."""
        side = self.side // 2
        targets = np.arange(self.start // 2, min(side, (self.stop + 1) // 2))
        sources = source_indices(targets, side, self.side)
        first, last = np.searchsorted(sources, (self.start, self.stop)).tolist()
        start = self.start // 2
        span = TileSpan(
            side,
            start + first,
            start + last,
            (self.own_start + 1) // 2,
            (self.own_stop + 1) // 2,
        )
        return span, sources[first:last] - self.start


class Anchors(NamedTuple):
    """Scored anchors in raster coordinates. ``layer`` is the index of each anchor's tile in the stack."""

    layer: np.ndarray
    x: np.ndarray
    y: np.ndarray
    coef: np.ndarray

    def take(self, selector: np.ndarray) -> Anchors:
        """Select anchors by index array or boolean mask."""
        return Anchors(*(values[selector] for values in self))

    def inside(self, x_min: int, x_max: int, y_min: int, y_max: int) -> np.ndarray:
        """Return a mask of the anchors inside a half-open rectangle."""
        return (
            (self.x >= x_min) & (self.x < x_max) & (self.y >= y_min) & (self.y < y_max)
        )


class AnchorMap(NamedTuple):
    """A dense grid with one value per layer and anchor, whose top-left anchor is ``(left, top)``."""

    left: int
    top: int
    values: np.ndarray

    def crop(self, x_min: int, x_max: int, y_min: int, y_max: int) -> AnchorMap:
        """Crop the map to a half-open rectangle."""
        left = max(x_min, self.left)
        top = max(y_min, self.top)
        columns = slice(left - self.left, max(x_max - self.left, 0))
        rows = slice(top - self.top, max(y_max - self.top, 0))
        return AnchorMap(left, top, self.values[:, rows, columns])

    def all(self) -> Anchors:
        """Return every anchor with its value."""
        layer, y, x = np.indices(self.values.shape, np.int32).reshape(3, -1)
        return Anchors(layer, x + self.left, y + self.top, self.values.ravel())

    def where(self, condition: np.ndarray) -> Anchors:
        """Return the anchors selected by a boolean mask with the same shape as ``values``."""
        layer, y, x = np.unravel_index(np.flatnonzero(condition), condition.shape)
        return Anchors(layer, x + self.left, y + self.top, self.values[layer, y, x])

    def at(self, layer: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Look up the values at the given anchors, returning NaN for those out of bounds."""
        _, rows, columns = self.values.shape
        row = (y - self.top).clip(0, rows - 1)
        column = (x - self.left).clip(0, columns - 1)
        return np.where(
            (row == y - self.top) & (column == x - self.left),
            self.values[layer, row, column],
            np.nan,
        )

    def matches(self, success_rate: int) -> Anchors:
        """Return the anchors that score at least ``success_rate`` percent."""
        candidates = self.where(self.values > success_rate / 100 - 1e-6)
        return candidates.take(reaches(candidates.coef, success_rate))

    def best(self) -> Anchors:
        """Return the top-scoring anchor of each layer that has a score, breaking ties by smallest x, then y."""
        max_scores = np.fmax.reduce(
            self.values, axis=(1, 2), initial=np.nan, keepdims=True
        )
        candidates = self.where(self.values > max_scores - 2e-6)
        order = np.lexsort(
            (
                candidates.y,
                candidates.x,
                -to_millionths(candidates.coef),
                candidates.layer,
            )
        )
        return candidates.take(order[np.diff(candidates.layer[order], prepend=-1) > 0])


class TileStack:
    """Tiles covering the same region of equally sized rasters, stacked as layers for batch scoring."""

    def __init__(self, grays: np.ndarray, across: TileSpan, down: TileSpan):
        self.grays = grays
        self.across = across
        self.down = down
        self._own_rectangle = (
            across.own_start,
            across.own_stop,
            down.own_start,
            down.own_stop,
        )
        self._memo: dict = {}
        self._last_shape, self._shape_memo = None, {}

    @classmethod
    def whole(cls, grays: np.ndarray) -> TileStack:
        """Create a single tile covering an entire raster or a stack of equally sized rasters."""
        layers = grays if grays.ndim == 3 else grays[None]
        down, across = (TileSpan(side, 0, side, 0, side) for side in layers.shape[1:])
        return cls(layers, across, down)

    def _part(self, across: TileSpan, down: TileSpan) -> TileStack:
        if (across, down) == (self.across, self.down):
            return self
        left, top = self.across.start, self.down.start
        grays = self.grays[
            :,
            down.start - top : down.stop - top,
            across.start - left : across.stop - left,
        ]
        return TileStack(grays, across, down)

    def tiles(
        self, step: int, overlap_x: int, overlap_y: int, margin: int
    ) -> Iterator[TileStack]:
        """Split into subtiles, each containing every window anchored within ``margin`` of its owned region."""
        for down in self.down.parts(step, margin, margin + overlap_y):
            for across in self.across.parts(step, margin, margin + overlap_x):
                yield self._part(across, down)

    def within(
        self,
        x_min: int,
        x_max: int,
        y_min: int,
        y_max: int,
        overlap_x: int,
        overlap_y: int,
    ) -> TileStack:
        """Crop to the owned anchors in an intersecting rectangle, keeping the pixels their windows cover."""
        return self._part(
            self.across.part(x_min, x_max, 0, overlap_x),
            self.down.part(y_min, y_max, 0, overlap_y),
        )

    def layers(self, indices: Sequence[int]) -> TileStack:
        """Select layers by index. ``indices`` must be in ascending order."""
        return (
            self
            if len(indices) == len(self.grays)
            else TileStack(self.grays[list(indices)], self.across, self.down)
        )

    def _once(self, key, compute):
        if key not in self._memo:
            self._memo[key] = compute()
        return self._memo[key]

    def _once_per_shape(self, pattern: TemplateRaster, key, compute):
        """Memoize a value that depends only on the window shape. Only the most recent shape is cached."""
        shape = pattern.weights.shape if pattern.mask is None else pattern
        if self._last_shape != shape:
            self._last_shape, self._shape_memo = shape, {}
        if key not in self._shape_memo:
            self._shape_memo[key] = compute()
        return self._shape_memo[key]

    def halved(self) -> TileStack:
        """Downsample the tiles by 2x to the next pyramid level."""

        def compute():
            (across, columns), (down, rows) = self.across.halved(), self.down.halved()
            return TileStack(self.grays.take(rows, 1).take(columns, 2), across, down)

        return self._once("halved", compute)

    def anchor_shape(self, pattern: TemplateRaster) -> tuple[int, int, int]:
        """Return the (layers, rows, columns) shape of the anchors whose windows fit inside the tile."""
        layers, height, width = self.grays.shape
        if 0 < pattern.height <= height and 0 < pattern.width <= width:
            return layers, height - pattern.height + 1, width - pattern.width + 1
        return layers, 0, 0

    def holds(
        self, pattern: TemplateRaster, x: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the anchors whose windows fit inside the tile."""
        _, rows, columns = self.anchor_shape(pattern)
        left, top = self.across.start, self.down.start
        return (x >= left) & (x < left + columns) & (y >= top) & (y < top + rows)

    def owns(self, anchors: Anchors) -> np.ndarray:
        """Return a mask of the anchors assigned exclusively to this tile."""
        return anchors.inside(*self._own_rectangle)

    def owned(self, values: AnchorMap) -> AnchorMap:
        """Crop an anchor map to the region this tile owns."""
        return values.crop(*self._own_rectangle)

    def touches(self, x_min: int, x_max: int, y_min: int, y_max: int) -> bool:
        """Check whether the tile's owned region intersects a half-open rectangle."""
        left, right, top, bottom = self._own_rectangle
        return max(x_min, left) < min(x_max, right) and max(y_min, top) < min(
            y_max, bottom
        )

    def placed(
        self, values: np.ndarray, pattern: TemplateRaster, include_last: bool = True
    ) -> AnchorMap:
        """Map per-anchor values to raster coordinates, optionally excluding the raster's last valid column and row."""
        anchor_map = AnchorMap(self.across.start, self.down.start, values)
        if include_last:
            return anchor_map
        return anchor_map.crop(
            0, self.across.side - pattern.width, 0, self.down.side - pattern.height
        )

    def _power(self, exponent: int) -> np.ndarray:
        return self.grays if exponent == 1 else np.square(self.grays, dtype=np.int32)

    def _window_view(self, values: np.ndarray, pattern: TemplateRaster) -> np.ndarray:
        shape = (*self.anchor_shape(pattern), pattern.height, pattern.width)
        return as_strided(
            values, shape, values.strides + values.strides[1:], writeable=False
        )

    def _weighted_sums(
        self, pattern: TemplateRaster, weights: np.ndarray, exponent: int = 1
    ) -> np.ndarray:
        layers, rows, columns = self.anchor_shape(pattern)
        if layers * rows * columns * weights.size <= MAX_DIRECT_PRODUCTS:
            windows = self._window_view(
                self._power(exponent).astype(np.float64), pattern
            )
            return (
                windows.reshape(layers, rows, columns, weights.size) @ weights.ravel()
            )
        fft_shape = [_fast_length(side) for side in self.grays.shape[1:]]
        spectrum = self._once(
            ("spectrum", exponent),
            lambda: np.fft.rfft2(self._power(exponent), fft_shape),
        )
        cross_spectrum = spectrum * _padded_spectrum(weights, *fft_shape).conj()
        if layers >= MATRIX_DFT_LAYERS and max(fft_shape) <= MATRIX_DFT_SIDE:
            idft_y, idft_x = self._once(
                "inverse", lambda: _inverse_dft_matrices(*fft_shape)
            )
            return np.rint(
                (idft_y[:rows] @ cross_spectrum).view(np.float64) @ idft_x[:, :columns]
            )
        return np.rint(
            np.fft.irfft(np.fft.ifft(cross_spectrum, axis=1)[:, :rows], fft_shape[1])[
                ..., :columns
            ]
        )

    def _plain_sums(self, pattern: TemplateRaster, exponent: int) -> np.ndarray:
        if pattern.mask is not None:
            return self._weighted_sums(pattern, pattern.mask, exponent)
        table = self._once(
            ("table", exponent),
            lambda: summed_area(self._power(exponent)).astype(np.float64),
        )
        return box_totals(table, pattern.width, pattern.height)

    def moments(
        self, pattern: TemplateRaster
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``sum(I)``, ``sum(I^2)`` and ``sum(I*T)`` for every window in the tile."""
        products = self._weighted_sums(pattern, pattern.weights)
        sums = self._once_per_shape(
            pattern, "sums", lambda: self._plain_sums(pattern, 1)
        )
        squares = self._once_per_shape(
            pattern, "squares", lambda: self._plain_sums(pattern, 2)
        )
        return sums, squares, products

    def sums_and_contrast(
        self, pattern: TemplateRaster
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ``sum(I)`` and contrast, which is NaN if the window is constant or has missing pixels.

        Both depend only on the window shape, so they are cached for consecutive templates of the same shape.
        """

        def compute():
            sums = self._once_per_shape(
                pattern, "sums", lambda: self._plain_sums(pattern, 1)
            )
            contrast = pattern.window_contrast(sums, self._plain_sums(pattern, 2))
            if self.has_holes():
                contrast[~self.complete(pattern)] = np.nan
            return sums, contrast

        return self._once_per_shape(pattern, "contrast", compute)

    def has_holes(self) -> bool:
        """Check whether the tile has any missing pixels."""
        return self._once("has holes", lambda: self.grays.min() == MASKED_PIXEL)

    def complete(self, pattern: TemplateRaster) -> np.ndarray:
        """Return a mask of the windows with no missing pixels."""
        missing_table = self._once(
            "holes", lambda: summed_area(self.grays == MASKED_PIXEL)
        )
        return box_totals(missing_table, pattern.width, pattern.height) == 0

    def scores(self, pattern: TemplateRaster, include_last: bool = True) -> AnchorMap:
        """Score every window in the tile."""
        shape = self.anchor_shape(pattern)
        if shape[1] and pattern.contrast:
            products = self._weighted_sums(pattern, pattern.weights)
            coef = pattern.coefficients(*self.sums_and_contrast(pattern), products)
        else:
            coef = np.full(shape, np.nan)
        return self.placed(coef, pattern, include_last)

    def score_terms(
        self, pattern: TemplateRaster
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's score, ``n*sum(I*T) - sum(I)*sum(T)`` and ``n*sum(I^2) - sum(I)^2``.

        The last two terms are 0 where the score is NaN.
        """
        if not pattern.contrast > 0:
            zeros = np.zeros(self.anchor_shape(pattern), np.int64)
            return np.full(zeros.shape, np.nan), zeros, zeros
        _, contrast = self.sums_and_contrast(pattern)
        sums, squares, products = self.moments(pattern)

        def to_int_or_zero(term: np.ndarray) -> np.ndarray:
            term[np.isnan(contrast)] = 0
            return term.astype(np.int64)

        scaled_variance = self._once_per_shape(
            pattern,
            "spread",
            lambda: to_int_or_zero(pattern.count * squares - sums * sums),
        )
        numerator = to_int_or_zero(pattern.count * products - sums * pattern.total)
        return (
            pattern.coefficients(sums, contrast, products),
            numerator,
            scaled_variance,
        )

    def windows(
        self,
        pattern: TemplateRaster,
        layer: np.ndarray | int,
        x: np.ndarray,
        y: np.ndarray,
    ) -> np.ndarray:
        """Gather the windows at the given anchors, flattened to one per row. Each must fit inside the tile."""
        gathered = self._window_view(self.grays, pattern)[
            layer, y - self.down.start, x - self.across.start
        ]
        return gathered.reshape(len(x), pattern.weights.size)

    def scores_at(
        self, pattern: TemplateRaster, layer: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> Anchors:
        """Score the tile's windows at the given anchors, individually unless scoring all windows is cheaper."""
        all_windows_cost = GATHERS_PER_FFT_PIXEL * self.grays.size + MAX_DIRECT_PRODUCTS
        if pattern.mask is not None or len(x) * pattern.count > all_windows_cost:
            coef = self.scores(pattern).values[
                layer, y - self.down.start, x - self.across.start
            ]
            return Anchors(layer, x, y, coef)
        coef = np.empty(len(x))
        batch_size = GATHER_PIXELS // max(pattern.weights.size, 1) + 1
        for start in range(0, len(x), batch_size):
            batch = slice(start, start + batch_size)
            coef[batch] = pattern.score(
                self.windows(pattern, layer[batch], x[batch], y[batch])
            )
        return Anchors(layer, x, y, coef)
