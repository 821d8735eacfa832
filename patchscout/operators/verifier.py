"""Match verification using logistic regression on differences between the window and the template.

A score alone cannot distinguish a noisy or partially occluded match from a false positive. The features
capture edge detail, correlation with each half of the template, and whether the residual is noise or structure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, get, lit, pmod, xxhash64

from patchscout.batches import OutputChunk, map_batches
from patchscout.functions.color import MAX_LUM3
from patchscout.kernels import logistic
from patchscout.kernels.correlation import TemplateRaster, correlate
from patchscout.operators.placements import map_windows
from patchscout.sources.storage import read_table, write_table

FEATURES = (
    "constant",
    "score",
    "positive_score",
    "score_above_half",
    "edge_score",
    "best_half",
    "worst_half",
    "residual_smoothness",
    "relative_contrast",
    "clipped_share",
)
FOLDS = 5
PENALTY = 0.1


def _extract_features(flat_windows: np.ndarray, pattern: TemplateRaster) -> OutputChunk:
    coef = pattern.score(flat_windows)
    windows = flat_windows.reshape(-1, pattern.height, pattern.width).astype(np.float64)
    template = pattern.weights[None]
    gain = windows.std(axis=(1, 2)) / (template.std() or 1)
    residual = windows - (coef * gain)[:, None, None] * template
    smoothness = correlate(residual[:, 1:], residual[:, :-1]) + correlate(
        residual[..., 1:], residual[..., :-1]
    )
    half_scores = [
        correlate(*pair)
        for axis in (1, 2)
        for pair in zip(
            np.array_split(windows, 2, axis), np.array_split(template, 2, axis)
        )
    ]
    features = {
        "constant": np.ones(len(coef)),
        "score": coef,
        "positive_score": np.maximum(coef, 0),
        "score_above_half": np.maximum(coef - 0.5, 0),
        "edge_score": sum(
            correlate(np.diff(windows, axis=axis), np.diff(template, axis=axis))
            for axis in (1, 2)
        )
        / 2,
        "best_half": np.max(half_scores, axis=0),
        "worst_half": np.min(half_scores, axis=0),
        "residual_smoothness": smoothness,
        "relative_contrast": gain / (1 + gain),
        "clipped_share": ((windows == 0) | (windows == MAX_LUM3)).mean(axis=(1, 2)),
    }
    return {
        "coef": coef,
        "features": np.column_stack([features[name] for name in FEATURES]),
    }


def with_features(
    placements: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add ``coef`` and the ``features`` array to each placement, dropping placements with a null score."""
    features_df = map_windows(
        placements,
        images,
        templates,
        _extract_features,
        "coef double, features array<double>",
    )
    return features_df.where("coef IS NOT NULL")


@dataclass(frozen=True)
class MatchVerifier:
    """A trained logistic regression model with one weight per entry of ``FEATURES``."""

    weights: tuple[float, ...]

    def probability(self) -> Column:
        """Return the predicted probability that a reviewer confirms a row of :func:`with_features`."""
        logit = " + ".join(
            f"{weight!r}D * features[{index}]"
            for index, weight in enumerate(self.weights)
        )
        return expr(f"1 / (1 + exp(-({logit})))")

    def save(self, spark: SparkSession, output: str | None) -> None:
        """Write the weights as a single-row table with one column per feature."""
        weight_cols = (
            lit(weight).alias(name) for name, weight in zip(FEATURES, self.weights)
        )
        write_table(spark.range(1, numPartitions=1).select(*weight_cols), output)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> MatchVerifier:
        """Load the latest model saved to ``output``."""
        return cls(tuple(read_table(spark, output).select(*FEATURES).first()))


def train_verifier(examples: DataFrame) -> tuple[MatchVerifier, Column]:
    """Return a model trained on all labeled examples and a column of out-of-fold probabilities.

    ``examples`` has ``image_id``, ``is_match`` and ``features`` and is scanned once per Newton step, so
    it should be checkpointed. Folds are grouped by image, and all models are trained in the same passes.
    """
    fold = pmod(xxhash64("image_id"), lit(FOLDS))
    labeled_df = examples.where("is_match IS NOT NULL").select(
        "features", "is_match", fold.alias("fold")
    )
    initial_weights = np.zeros((FOLDS + 1, len(FEATURES)))

    def fit_batch(
        features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        weights = logistic.minimise(
            lambda w: logistic.loss_terms(w, features, labels, train_mask),
            initial_weights,
            PENALTY,
        )
        return np.column_stack([weights, np.ones(len(weights))]) * train_mask.sum(
            axis=1, keepdims=True
        )

    def compute_loss_terms(weights: np.ndarray) -> np.ndarray:
        width = 1 + len(FEATURES) + len(FEATURES) ** 2
        return _sum_over_batches(
            labeled_df, lambda *batch: logistic.loss_terms(weights, *batch), width
        )

    # Warm-start from the weighted average of the per-batch fits: it is near the optimum, which saves most passes.
    fit_sums = _sum_over_batches(labeled_df, fit_batch, len(FEATURES) + 1)
    weights = logistic.minimise(
        compute_loss_terms, fit_sums[:, :-1] / np.maximum(fit_sums[:, -1:], 1), PENALTY
    )

    # Round to remove floating-point differences caused by the order in which partial sums are merged.
    *fold_models, final_model = (
        MatchVerifier(tuple(row)) for row in weights.round(5).tolist()
    )
    return final_model, get(
        array(*(model.probability() for model in fold_models)), fold.cast("int")
    )


def _sum_over_batches(
    labeled_df: DataFrame, statistic: Callable[..., np.ndarray], width: int
) -> np.ndarray:
    """Sum ``statistic(features, labels, train_mask)`` over all batches.

    Only ``width`` values per model are collected to the driver, regardless of input size.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
        train_mask = np.arange(FOLDS + 1)[:, None] != batch["fold"].to_numpy()
        values = statistic(
            features, batch["is_match"].to_numpy(zero_copy_only=False), train_mask
        ).ravel()
        yield {"index": np.arange(len(values)), "value": values}

    sums = (
        map_batches(labeled_df, process_batch, "index int, value double")
        .groupBy("index")
        .sum("value")
    )
    total = np.zeros((FOLDS + 1, width))
    for index, value in sums.collect():
        total.flat[index] = value
    return total
