"""Test the error bounds and invariants of jobs that have no single exact result."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from patchscout.operators import verifier
from patchscout.operators.learning import reviewed_placements
from patchscout.plans import evaluation, reports, search
from patchscout.sources.storage import checkpoint, read_table
from patchscout.sources.tables import load
from tests.brute_force import basics, records, searches
from tests.building import image_rows


@pytest.fixture(params=["awkward", "medium"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_fast_matches_have_no_false_positives_and_include_all_high_scores(
    spark, tables
):
    expected = {row[:4]: row[-1] for row in searches.exhaustive_matches(tables)}
    rows = search.fast_matches(spark, tables.folder).collect()
    actual = {row[:4]: row.coef for row in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({key: expected[key] for key in actual})
    assert {
        key for key, coef in expected.items() if basics.to_millionths(coef) >= 900_000
    } <= set(actual)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    scores = {
        template_id: np.array(
            [
                score
                for image_id in tables.images
                for score in searches.drop_nan_scores(
                    tables.full_maps[image_id, template_id]
                )
            ]
        )
        for template_id in tables.templates
    }
    rows = evaluation.approx_score_quantiles(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (template_id, per_mille)
        for template_id in sorted(scores)
        if len(scores[template_id])
        for per_mille in (500, 900, 990, 999)
    ]
    for template_id, per_mille, count, estimate in rows:
        assert count == len(scores[template_id])
        assert (scores[template_id] < estimate - 1e-6).sum() <= (
            per_mille / 1000 + 0.00045
        ) * count + 1
        assert (scores[template_id] <= estimate + 1e-6).sum() >= (
            per_mille / 1000 - 0.00045
        ) * count - 1


def test_approx_distinct_image_counts_are_within_tolerance(spark, tables):
    estimates = {
        row[:2]: row[2:]
        for row in reports.approx_matched_images(spark, tables.folder).collect()
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1)
        for row in records.matched_images(tables)
    }


def compute_roc_auc(scores, labels):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_verifier_avoids_label_leakage_is_deterministic_and_round_trips(
    spark, medium, tmp_path
):
    reviews_df, images_df, templates_df = (
        load(spark, medium.folder, table)
        for table in ("reviews", "images", "templates")
    )
    examples_df = checkpoint(
        verifier.with_features(reviewed_placements(reviews_df), images_df, templates_df)
    )
    is_target_image = (
        col("image_id")
        == examples_df.groupBy("image_id")
        .count()
        .orderBy(desc("count"))
        .first()
        .image_id
    )
    model, held_out_score = verifier.train_verifier(examples_df)
    flipped_model, flipped_held_out_score = verifier.train_verifier(
        examples_df.withColumn("is_match", col("is_match") != is_target_image)
    )
    assert flipped_model != model
    assert examples_df.where(
        is_target_image & (held_out_score != flipped_held_out_score)
    ).isEmpty()

    model.save(spark, str(tmp_path))
    assert verifier.MatchVerifier.load(spark, str(tmp_path)) == model
    assert verifier.train_verifier(examples_df.repartition(3))[0] == model
