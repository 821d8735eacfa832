"""Correlation filters: per-template pixel weights that separate confirmed from rejected windows.

Fits a ridge regression (penalty 1) of the labels (1 or -1) on mean-centred, unit-norm windows. The
normal equations have an entry for each pair of pixels, so they are never materialised. The conjugate
gradient method only needs matrix-vector products, which are computed per block of windows and summed
by Spark. A bounded sample of the windows serves as the preconditioner. If the sample contains all of
a template's windows, the first step gives the exact solution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, flatten

from patchscout.batches import OutputChunk, group_indices, map_batches, map_rows
from patchscout.kernels.correlation import TemplateRaster
from patchscout.operators.learning import labeled_placements
from patchscout.operators.placements import map_windows
from patchscout.sources.storage import checkpoint

BLOCK_PIXELS = 1 << 19
SAMPLE_PIXELS = 1 << 21
TOLERANCE = 1e-11

FILTER_COLUMNS = ["template_id", "width", "size", "review_count"]
STATE_SCHEMA = "weights array<double>, residual array<double>, direction array<double>, energy double, goal double"


def fit_correlation_filters(
    reviews: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Fit a filter per template, returning a ``weight`` per offset ``(dx, dy)`` plus its ``bias`` and ``review_count``."""
    blocks = checkpoint(_blocks(reviews, images, templates))
    counts = blocks.groupBy(*FILTER_COLUMNS[:-1]).agg(
        F.sum(F.size("factors")).alias("review_count")
    )
    sample_sql = f"filter(windows, (window, place) -> draws[place] * size * review_count <= {SAMPLE_PIXELS})"
    sampled = blocks.join(counts, FILTER_COLUMNS[:-1]).withColumn(
        "sample", expr(f"flatten({sample_sql})")
    )
    samples = sampled.groupBy(*FILTER_COLUMNS).agg(
        expr("flatten(collect_list(nullif(sample, array()))) AS sample")
    )

    def apply_solver_kernel(df: DataFrame, kernel, *state_cols: str) -> DataFrame:
        return map_rows(
            df,
            kernel,
            ["size", "review_count", "sample", "sums", *state_cols],
            STATE_SCHEMA,
            [*FILTER_COLUMNS, "sample"],
        )

    state = checkpoint(
        apply_solver_kernel(
            samples.join(_weighted_sums(blocks), "template_id"), _init_solver
        )
    )
    while (unconverged := state.where("energy > goal")).count():
        products = _weighted_sums(
            blocks.join(unconverged.select("template_id", "direction"), "template_id")
        )
        updated = apply_solver_kernel(
            unconverged.join(products, "template_id"), _step_solver, *state.columns[-5:]
        )
        state = checkpoint(updated.union(state.where("energy <= goal")))
    explode_weights_sql = "posexplode(slice(weights, 1, size)) AS (place, weight)"
    weights = state.selectExpr(
        *FILTER_COLUMNS, "weights[size] AS bias", explode_weights_sql
    )
    offsets = ("place % width AS dx", "int(place div width) AS dy")
    return weights.selectExpr("template_id", *offsets, "weight", "bias", "review_count")


def _blocks(reviews: DataFrame, images: DataFrame, templates: DataFrame) -> DataFrame:
    """Group each template's scored ``windows`` into bounded blocks, with labels as ``factors`` and random ``draws``."""

    def score_windows(windows: np.ndarray, template: TemplateRaster) -> OutputChunk:
        return {
            "window": windows,
            "coef": template.score(windows),
            "width": template.width,
        }

    def assign_block_ids(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        sizes = batch["size"].to_numpy()
        review_ids = batch["review_id"].to_numpy()
        for indices in map(
            np.array, group_indices(batch["template_id"].to_pylist()).values()
        ):
            block_size = BLOCK_PIXELS // sizes[indices[0]] + 1
            yield {
                "row": indices,
                "block": review_ids[
                    indices[np.arange(len(indices)) // block_size * block_size]
                ],
            }

    schema = "window array<smallint>, coef double, width int"
    windows = map_windows(
        labeled_placements(reviews), images, templates, score_windows, schema
    ).where("coef IS NOT NULL")
    examples = windows.selectExpr(
        "template_id",
        "width",
        "size(window) AS size",
        "review_id",
        "is_match",
        "window",
    )
    with_block_ids = map_batches(
        examples.sortWithinPartitions("template_id"),
        assign_block_ids,
        "block bigint",
        examples.columns,
    )
    example_sql = "struct(window, if(is_match, 1D, -1D) AS factor, xxhash64(review_id) / pow(2, 64) + 0.5 AS draw)"
    grouped = with_block_ids.groupBy(*FILTER_COLUMNS[:-1], "block").agg(
        expr(f"collect_list({example_sql}) AS examples")
    )
    array_exprs = (
        f"examples.{name} AS {name}s" for name in ("window", "factor", "draw")
    )
    return grouped.selectExpr(*FILTER_COLUMNS[:-1], *array_exprs)


def _build_design_matrix(windows: np.ndarray, size: int) -> np.ndarray:
    """Build one row per window: its mean-centred, unit-norm values followed by a 1 for the bias."""
    windows = windows.reshape(-1, size)
    centred = windows - windows.mean(axis=1, keepdims=True)
    return np.column_stack(
        [
            centred / np.linalg.norm(centred, axis=1, keepdims=True),
            np.ones(len(windows)),
        ]
    )


def _weighted_sums(blocks: DataFrame) -> DataFrame:
    """Sum each template's design matrix rows, weighted by label or, if present, by their dot product with ``direction``."""

    def kernel(
        size: int, windows: np.ndarray, labels: np.ndarray, *direction: np.ndarray
    ) -> Iterator[OutputChunk]:
        design = _build_design_matrix(windows, size)
        yield {
            "place": np.arange(size + 1),
            "part": (design @ direction[0] if direction else labels) @ design,
        }

    input_cols = ["size", "windows", "factors", *{"direction"} & {*blocks.columns}]
    flattened = blocks.withColumn("windows", flatten("windows"))
    partial_sums = map_rows(
        flattened, kernel, input_cols, "place int, part double", ["template_id"]
    )
    totals = partial_sums.groupBy("template_id", "place").agg(
        F.sum("part").alias("total")
    )
    return totals.groupBy("template_id").agg(
        expr("sort_array(collect_list(struct(place, total))).total AS sums")
    )


def _solve_sampled(
    size: int, count: int, sample: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the sample's normal equations, scaled up to all windows, in primal or dual form, whichever is smaller."""
    design = _build_design_matrix(sample, size)
    design *= np.sqrt(count / max(len(design), 1))
    if len(design) > size:
        return np.linalg.solve(design.T @ design + np.eye(size + 1), rhs)
    # Directions outside the sample's span get the mean weight of the unsampled windows.
    ridge = 1 + (count - len(design)) / size
    return (
        rhs
        - np.linalg.solve(design @ design.T + ridge * np.eye(len(design)), design @ rhs)
        @ design
    ) / ridge


def _pack_solver_state(
    weights: np.ndarray,
    residual: np.ndarray,
    direction: np.ndarray,
    residual_norm_sq: float,
    threshold: float,
) -> OutputChunk:
    vectors = {"weights": weights, "residual": residual, "direction": direction}
    return {name: vector[None] for name, vector in vectors.items()} | {
        "energy": residual_norm_sq,
        "goal": threshold,
    }


def _init_solver(
    size: int, count: int, sample: np.ndarray, targets: np.ndarray
) -> Iterator[OutputChunk]:
    preconditioned = _solve_sampled(size, count, sample, targets)
    residual_norm_sq = (
        0.0 if len(sample) == size * count else float(targets @ preconditioned)
    )
    yield _pack_solver_state(
        0 * preconditioned if residual_norm_sq else preconditioned,
        targets,
        preconditioned,
        residual_norm_sq,
        residual_norm_sq * TOLERANCE**2,
    )


def _step_solver(
    size: int, count: int, sample: np.ndarray, sums: np.ndarray, *state
) -> Iterator[OutputChunk]:
    weights, residual, direction, residual_norm_sq, threshold = state
    product = sums + direction
    step_size = residual_norm_sq / (direction @ product)
    residual = residual - step_size * product
    preconditioned = _solve_sampled(size, count, sample, residual)
    new_norm_sq = float(residual @ preconditioned)
    yield _pack_solver_state(
        weights + step_size * direction,
        residual,
        preconditioned + new_norm_sq / residual_norm_sq * direction,
        new_norm_sq,
        threshold,
    )
