"""Score thresholding and ranking.

Scores are returned unrounded but always compared as integer millionths, so that floating-point
error does not affect matches or ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from patchscout.settings import DEFAULT_SUCCESS_RATE


def to_millionths(score: str = "coef") -> Column:
    """Convert a score to millionths, rounding half away from zero."""
    return expr(
        f"if({score} < 0, -floor(0.5 - {score} * 1e6), floor({score} * 1e6 + 0.5))"
    )


def is_match(
    score: str = "coef", success_rate: int | Column = DEFAULT_SUCCESS_RATE
) -> Column:
    """Check whether the score is at least ``success_rate`` percent. Null if the score is null."""
    return to_millionths(score) >= success_rate * 10_000


def is_accepted(success_rate: int = DEFAULT_SUCCESS_RATE) -> Column:
    """Check that a report has positive box dimensions and a finite coefficient that meets the threshold. Never null."""
    is_valid = expr(
        "coefficient < double('inf') AND template_width > 0 AND template_height > 0"
    )
    return coalesce(is_valid & is_match("coefficient", success_rate), lit(False))


def best_score_struct(*tie_breakers: str, score: str = "coef") -> Column:
    """Aggregate to a struct of the highest score and its tie breakers, resolving ties in ascending order."""
    candidate = struct((-to_millionths(score)).alias("shortfall"), *tie_breakers, score)
    return F.min(when(col(score).isNotNull(), candidate)).dropFields("shortfall")
