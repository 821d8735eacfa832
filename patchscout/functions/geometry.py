"""Coordinate arithmetic. ``x`` is the column and ``y`` the row, zero-based from the top left.

Arguments and most return values are SQL expressions, so they can be nested inside SQL lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Coordinates of pixel (x, y) after a counter-clockwise rotation, keyed by angle.
ROTATION_EXPRS = {
    0: ("x", "y"),
    90: ("y", "width - 1 - x"),
    180: ("width - 1 - x", "height - 1 - y"),
    270: ("height - 1 - y", "x"),
}


def explode_range(start: str | int, stop: str | int) -> Column:
    """Generate one row per integer in ``[start, stop)``. An empty range produces no rows."""
    return expr(
        f"explode(CASE WHEN {start} < {stop} THEN sequence({start}, {stop} - 1) END)"
    )


def source_index(index: str, target_size: str, source_size: str) -> str:
    """Return the nearest-neighbour source index: ``index / target_size * source_size``, rounded half up.

    Multiplying a double by 2 is exact, so this matches ``round`` while avoiding its decimal arithmetic.
    """
    return f"shiftright(floor({index} / {target_size} * {source_size} * 2) + 1, 1)"


def is_sampled_by_halving(index: str, source_size: str) -> str:
    """Check whether 2x downsampling reads ``index``. Target i reads 2i or 2i + 1, so only one target needs checking."""
    target_index = f"shiftright({index}, 1)"
    target_size = f"shiftright({source_size}, 1)"
    return f"if({target_index} < {target_size}, {source_index(target_index, target_size, source_size)} = {index}, false)"


def rotate_coordinates(rotation: str | int) -> list[str]:
    """Return width, height, x and y expressions for a counter-clockwise rotation by a multiple of 90 degrees."""
    x_cases, y_cases = (
        " ".join(
            f"WHEN {angle} THEN {exprs[axis]}"
            for angle, exprs in ROTATION_EXPRS.items()
        )
        for axis in (0, 1)
    )
    return [
        f"if({rotation} IN (90, 270), height, width) AS width",
        f"if({rotation} IN (90, 270), width, height) AS height",
        f"CASE {rotation} {x_cases} END AS x",
        f"CASE {rotation} {y_cases} END AS y",
    ]
