"""Search settings, validated before any data is read."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

RIGHT_ANGLES = (0, 90, 180, 270)

# Search defaults: pyramid depth, match threshold in percent, and scale range.
DEFAULT_LEVELS = 2
DEFAULT_SUCCESS_RATE = 70
DEFAULT_SCALE_MIN = Decimal("1.0")
DEFAULT_SCALE_MAX = Decimal("1.0")
DEFAULT_SCALE_STEP = Decimal("0.5")


def scale_range(
    minimum: float | Decimal = DEFAULT_SCALE_MIN,
    maximum: float | Decimal = DEFAULT_SCALE_MAX,
    step: float | Decimal = DEFAULT_SCALE_STEP,
) -> tuple[float, ...]:
    """Return an inclusive range of scales, using decimal arithmetic so that 0.1 to 0.3 by 0.1 yields three values."""
    low, high, stride = (Decimal(str(value)) for value in (minimum, maximum, step))
    if not (stride.is_finite() and stride > 0):
        raise ValueError(f"the scale step must be positive, got {step}")
    if not (low.is_finite() and high.is_finite() and 0 < low <= high):
        raise ValueError(
            f"scales must satisfy 0 < minimum <= maximum, got {minimum} and {maximum}"
        )
    return tuple(
        float(low + k * stride) for k in range(int((high - low) // stride) + 1)
    )


def validate_rotations(rotations: Iterable[int]) -> tuple[int, ...]:
    """Check that the rotations are right angles and return them deduplicated."""
    angles = tuple(dict.fromkeys(rotations))
    if not angles or any(angle not in RIGHT_ANGLES for angle in angles):
        raise ValueError(
            f"rotations must be one or more of {RIGHT_ANGLES}, got {angles}"
        )
    return tuple(int(angle) for angle in angles)


def validate_scales(scales: Iterable[float]) -> tuple[float, ...]:
    """Check that the scales are finite and positive and return them deduplicated."""
    factors = tuple(dict.fromkeys(float(scale) for scale in scales))
    if not factors or not all(0 < factor < math.inf for factor in factors):
        raise ValueError(f"scales must be one or more positive numbers, got {factors}")
    return factors


def validate_levels(levels: int) -> int:
    """Check that the pyramid depth is at least 1 (the full-size level) and return it."""
    if levels < 1:
        raise ValueError(f"levels must be at least 1, got {levels}")
    return levels


class Region(NamedTuple):
    """A half-open rectangle of anchors. An omitted bound leaves that side unrestricted."""

    x_min: int = 0
    x_max: int = 2**31 - 1
    y_min: int = 0
    y_max: int = 2**31 - 1


@dataclass(frozen=True)
class SearchSettings:
    """Template variants, pyramid depth and match threshold for a search.

    Each template is rotated counter-clockwise by every rotation and then resized by every scale.
    Level ``levels`` is full size and each lower level is half the size of the one above. Scoring starts
    at level 1, so ``levels=1`` searches at full size. ``success_rate`` is the match threshold in percent.
    """

    levels: int = DEFAULT_LEVELS
    rotations: tuple[int, ...] = (0,)
    scales: tuple[float, ...] = (1.0,)
    success_rate: int = DEFAULT_SUCCESS_RATE

    def __post_init__(self) -> None:
        validate_levels(self.levels)
        if not 0 <= self.success_rate <= 100:
            raise ValueError(
                f"success_rate must lie in 0..100, got {self.success_rate}"
            )
        object.__setattr__(self, "rotations", validate_rotations(self.rotations))
        object.__setattr__(self, "scales", validate_scales(self.scales))


FULL_SIZE = SearchSettings(levels=1)
HALF_SIZE = SearchSettings(levels=2)
ALL_ROTATIONS = SearchSettings(levels=1, rotations=RIGHT_ANGLES)
