"""Per-template evaluation and model fitting from human-labeled placements.

Every job first aggregates the reviews into statistics whose size depends only on the template: a
score histogram or pixel sums. Only these aggregates are collected per template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor

from patchscout.batches import OutputChunk, map_rows
from patchscout.functions.scores import to_millionths
from patchscout.kernels import logistic
from patchscout.operators.placements import PAIR_KEYS, align_template, score_placements
from patchscout.settings import DEFAULT_SUCCESS_RATE

CALIBRATION_PENALTY = 0.05

# Scores in the same bin are fitted as their mean, which changes a probability by far less than 1e-6.
CALIBRATION_BIN_WIDTH = 1e-5


def reviewed_placements(reviews: DataFrame) -> DataFrame:
    """Select the placement and label of each review."""
    return reviews.select(*PAIR_KEYS, "x", "y", "review_id", "is_match")


def labeled_placements(reviews: DataFrame) -> DataFrame:
    """Select the placement and label of each review with a non-null label."""
    return reviewed_placements(reviews.where("is_match IS NOT NULL"))


def score_labeled_reviews(
    reviews: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Score the reviews, returning those with both a label (``is_match``) and a score (``coef``)."""
    return score_placements(labeled_placements(reviews), images, templates)


def confusion_counts(
    scored_reviews: DataFrame, success_rates: Iterable[int]
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per template and ``success_rate`` threshold."""
    histogram = scored_reviews.groupBy(
        "template_id", floor(to_millionths() / 10_000).alias("percent"), "is_match"
    ).count()
    conditions = {
        "true_positives": "percent >= success_rate AND is_match",
        "false_positives": "percent >= success_rate AND NOT is_match",
        "false_negatives": "percent < success_rate AND is_match",
        "true_negatives": "percent < success_rate AND NOT is_match",
    }
    return (
        histogram.withColumn(
            "success_rate",
            expr(f"explode(array({', '.join(map(str, success_rates))}))"),
        )
        .groupBy("template_id", "success_rate")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "precision",
            expr("try_divide(true_positives, true_positives + false_positives)"),
        )
        .withColumn(
            "recall",
            expr("try_divide(true_positives, true_positives + false_negatives)"),
        )
    )


def best_success_rates(scored_reviews: DataFrame) -> DataFrame:
    """Find each template's integer success rate with the best F1; ties go to the closest to the default, then the higher."""
    f1_scores = confusion_counts(scored_reviews, range(101)).selectExpr(
        "template_id",
        "success_rate",
        "true_positives + false_positives + false_negatives + true_negatives AS review_count",
        "coalesce(try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives), 0) AS f1",
    )
    sort_key = f"(f1, -abs(success_rate - {DEFAULT_SUCCESS_RATE}), success_rate)"
    return f1_scores.groupBy("template_id", "review_count").agg(
        expr(f"max_by(success_rate, {sort_key}) AS success_rate"),
        expr("max(f1) AS f1"),
        expr(
            f"max(f1) FILTER (WHERE success_rate = {DEFAULT_SUCCESS_RATE}) AS default_f1"
        ),
    )


def fit_calibration(scored_reviews: DataFrame) -> DataFrame:
    """Fit logistic calibration parameters ``a`` and ``b`` per template: P(confirmed) = 1 / (1 + exp(-a - b * coef))."""
    histograms = (
        scored_reviews.groupBy(
            "template_id", "is_match", floor(col("coef") / CALIBRATION_BIN_WIDTH)
        )
        .agg(avg("coef").alias("coef"), count("*").alias("count"))
        .groupBy("template_id")
        .agg(
            expr("sort_array(collect_list(struct(coef, is_match, count))) AS bins"),
            expr("sum(count) AS review_count"),
        )
    )

    def fit(histogram: np.ndarray) -> Iterator[OutputChunk]:
        features = np.column_stack([np.ones(len(histogram)), histogram["coef"]])

        def compute_loss_terms(weights: np.ndarray) -> np.ndarray:
            return logistic.loss_terms(
                weights, features, histogram["is_match"], histogram["count"][None]
            )

        ((a, b),) = logistic.minimise(
            compute_loss_terms, np.zeros((1, 2)), CALIBRATION_PENALTY
        )
        yield {"a": a, "b": b}

    return map_rows(
        histograms, fit, ["bins"], "a double, b double", ["template_id", "review_count"]
    )


def mean_templates(
    reviews: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute the lum3 sum (``total``) and ``mean_gray`` over confirmed placements, per template and offset.

    A placement is confirmed if it has more positive than negative reviews.
    """
    labels = labeled_placements(reviews).distinct()
    votes = labels.groupBy(*PAIR_KEYS, "x", "y").agg(
        expr("sum(if(is_match, 1, -1)) AS lead")
    )
    return (
        align_template(votes.where("lead > 0").drop("lead"), images, templates)
        .groupBy("template_id", "dx", "dy")
        .agg(F.sum("image_lum3").alias("total"), count("*").alias("placement_count"))
        .withColumn("mean_gray", expr("total / (3 * placement_count)"))
    )
