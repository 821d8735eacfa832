"""Test soft-membership domain mixing: posteriors, expected token totals and the resampled corpus."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from patchscout.llm import queries
from patchscout.llm.mixing import (
    DomainMemberships,
    fit_rates,
    predict_domains,
    resample,
    target_tokens,
    train_domain_classifier,
)
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_df,
    edge_case_texts,
    prose,
    split_words,
)

MONOLINGUAL_ROWS = [
    (i, prose(i, 20 + i % 50, lang), lang)
    for i, lang in enumerate(["aa"] * 600 + ["bb"] * 200 + ["cc"] * 100)
]
MIXED_LANGUAGE_ROWS = [
    (1000 + i, f"{prose(i, 4, 'aa')} {prose(i, 4, 'bb')}", None) for i in range(200)
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_domain_classifier(
        create_documents_df(spark, MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS).withColumn(
            "domain", col("lang")
        )
    )


@pytest.fixture(scope="module")
def memberships(spark, classifier):
    return predict_domains(
        create_documents_df(spark, MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS), classifier
    )


def expected_tokens(rows, weight_col="rate"):
    return {
        domain: sum(
            row[weight_col] * row.n_tokens * row.posteriors[domain] for row in rows
        )
        for domain in rows[0].posteriors
    }


def test_posteriors_are_confident_for_monolingual_and_uncertain_for_mixed_texts(
    memberships,
):
    posteriors = {
        row.doc_id: dict(zip(memberships.tokens, row.posteriors))
        for row in memberships.rows.collect()
    }
    assert all(
        sum(posterior.values()) == pytest.approx(1) for posterior in posteriors.values()
    )
    assert all(posteriors[doc_id][lang] > 0.95 for doc_id, _, lang in MONOLINGUAL_ROWS)
    assert all(
        0.05 < posteriors[doc_id]["aa"] < 0.95 for doc_id, *_ in MIXED_LANGUAGE_ROWS
    )


@pytest.mark.parametrize("max_rate", [1.0, 4.0])
def test_expected_token_totals_match_targets(spark, memberships, max_rate):
    targets = target_tokens(memberships.tokens, {"aa": 1, "bb": 3, "cc": 1}, max_rate)
    assert targets["bb"] == pytest.approx(3 * targets["aa"])
    rates_df = fit_rates(memberships, targets, max_rate)
    rows = rates_df.collect()
    assert all(
        0 <= row.rate <= max_rate and abs(row.copies - row.rate) < 1 for row in rows
    )
    assert expected_tokens(rows) == pytest.approx(targets, rel=0.002)
    assert expected_tokens(rows, "copies") == pytest.approx(targets, rel=0.25)
    sampled_rows = resample(
        create_documents_df(spark, MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS), rates_df
    ).collect()
    assert Counter(row.doc_id for row in sampled_rows) == +Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_infeasible_targets_converge_to_least_squares_optimum(spark):
    rows = [(1, 100, [0.8, 0.2]), (2, 100, [0.2, 0.8])]
    domain_memberships = DomainMemberships(
        spark.createDataFrame(rows, ["doc_id", "n_tokens", "posteriors"]),
        {"a": 100.0, "b": 100.0},
    )
    rates = [
        row.rate
        for row in fit_rates(domain_memberships, {"a": 100.0})
        .orderBy("doc_id")
        .collect()
    ]
    assert rates == pytest.approx([0.8 / (0.8**2 + 0.2**2), 0], abs=1e-3)


def test_handles_edge_case_rows(spark, classifier):
    labelled_df = create_edge_case_df(spark).withColumn("domain", col("lang"))
    assert train_domain_classifier(labelled_df).domains == ["aa", "bb", "cc"]
    domain_memberships = predict_domains(create_edge_case_df(spark), classifier)
    rates_df = fit_rates(domain_memberships, domain_memberships.tokens)
    token_counts = {
        doc_id: len(split_words(text)) for doc_id, text in edge_case_texts().items()
    }
    assert sorted(
        (row.doc_id, row.n_tokens, row.copies) for row in rates_df.collect()
    ) == sorted(
        (doc_id, count, int(count > 0)) for doc_id, count in token_counts.items()
    )
    sampled_rows = resample(create_edge_case_df(spark), rates_df).collect()
    assert sorted((row.doc_id, row.copies) for row in sampled_rows) == sorted(
        (doc_id, "extra") for doc_id in token_counts if token_counts[doc_id]
    )


def test_handles_empty_input(spark):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    assert (
        queries.mixing_rates(create_documents_df(spark, []), labels_df, 4.0).collect()
        == []
    )
    row = queries.mixing_rates(
        create_documents_df(spark, [(1, "a b")]), labels_df, 4.0
    ).first()
    assert (row.posteriors, row.rate, row.copies) == ({"unlabelled": 1.0}, 1.0, 1)


def test_query_upsamples_small_domains_and_downsamples_low_quality_text(spark, medium):
    rows = (
        queries.document_rates(spark, medium.folder)
        .withColumn("once", lit(1))
        .collect()
    )
    original_totals = expected_tokens(rows, "once")
    mixed_totals = expected_tokens(rows)
    weights = {
        domain: total**0.7 * (0.25 if domain == queries.LOW_QUALITY else 1)
        for domain, total in original_totals.items()
    }
    scale = sum(original_totals.values()) / sum(weights.values())
    assert mixed_totals == pytest.approx(
        {domain: scale * weight for domain, weight in weights.items()}, rel=0.01
    )
