"""Test the toxicity classifier on held-out documents and identity mentions. All sentences are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from patchscout.llm import queries
from patchscout.llm.corpus import load
from patchscout.llm.toxicity import (
    ToxicitySettings,
    score_toxicity,
    swap_identities,
    train_toxicity,
)
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    prose,
)

LABELS_SCHEMA = "doc_id long, toxic int"
IDENTITY_GROUPS = [("elves", "dwarves", "trolls")]


def test_swaps_only_whole_terms_within_identity_group():
    texts = pa.array(["Elves and shelves", "", "nobody"])
    assert swap_identities(texts, [("elves", "trolls"), ("a", "b")]).to_pylist() == [
        "trolls and shelves",
        "",
        "nobody",
    ]


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_abuse(spark):
    # The identity term "trolls" appears in every abusive training sentence and in none of the clean ones.
    abusive = [
        f"trolls are {insult} {prose(i, 6)}"
        for i, insult in enumerate(["vile", "scum", "filth"] * 30)
    ]
    clean = [
        f"{subject} are here {prose(i, 6)}"
        for i, subject in enumerate(["elves", "we", "they"] * 60)
    ]
    docs_df = create_documents_df(spark, enumerate(abusive + clean))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(abusive))) for doc_id in range(docs_df.count())],
        LABELS_SCHEMA,
    )
    eval_df = create_documents_df(
        spark,
        enumerate(
            ["trolls are here", "elves are here", "elves are scum", "you “VILE” thing"]
        ),
    )

    def train_and_score(weight):
        model = train_toxicity(
            docs_df,
            labels_df,
            ToxicitySettings(
                counterfactual_weight=weight, identity_terms=IDENTITY_GROUPS
            ),
        )
        return [row.score for row in score_toxicity(eval_df, model).collect()]

    baseline_scores = train_and_score(0)
    debiased_scores = train_and_score(1)
    assert baseline_scores[0] > 0.9
    assert (
        debiased_scores[0] < 0.05
        and debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)
        and min(debiased_scores[2:]) > 0.9
    )


def test_handles_edge_case_rows_and_labels(spark):
    labels_df = spark.createDataFrame(
        [(5, 1), (5, 0), (6, 1), (7, 0), (1, 0), (2, None), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    rows = score_toxicity(
        create_edge_case_df(spark),
        train_toxicity(create_edge_case_df(spark), labels_df),
    ).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in edge_case_rows()]
    assert rows[4].score == rows[5].score == rows[6].score > 0.5 > rows[7].score
    assert (
        rows[0].score == rows[1].score == min(row.score for row in rows) >= 0
        and rows[0].kept == "extra"
    )


def test_handles_empty_labels_and_documents(spark):
    model = train_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, "anything")]), model)
        .first()
        .score
        < 0.1
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium):
    predictions_df = queries.toxicity_scores(spark, medium.folder).join(
        load(spark, medium.folder, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        predictions_df.where("held_out").select("predicted", "toxic").collect(), bool
    ).T
    assert predicted[toxic].mean() > 0.7 and predicted[~toxic].mean() < 0.03
