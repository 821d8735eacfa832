"""Test the GRU against finite differences and a reference loop, and document scores against unigram counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from patchscout.llm import gru, queries
from patchscout.llm.arrays import RaggedArray
from patchscout.llm.corpus import load
from patchscout.llm.gru import Network
from patchscout.llm.language_model import ModelSettings, score_documents
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_df,
    edge_case_texts,
    split_words,
)

END_TOKEN_ID = 3


@pytest.fixture(scope="module")
def network():
    untrained = Network.untrained(
        np.array([90.0, 9, 8, 7, 6, 5, 4, 3, 2, 1]), END_TOKEN_ID, units=4, classes=3
    )
    return replace(
        untrained,
        parameters=np.random.default_rng(0).normal(0, 0.5, len(untrained.parameters)),
    )


def reference_text_score(network, token_ids):
    weights = network.views(network.parameters)
    state = np.zeros(network.units)
    log_likelihood = 0.0
    for prev_token_id, token_id in zip([END_TOKEN_ID, *token_ids], token_ids):
        input_proj = np.split(
            weights.input @ weights.embedding[prev_token_id] + weights.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(weights.recurrent @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_offsets, token_id, "right") - 1
        class_scores = np.exp(weights.classes @ state + weights.class_bias[:, 0])
        token_scores = np.exp(weights.symbols @ state + weights.symbol_bias[:, 0])
        in_class_scores = token_scores[
            network.class_offsets[class_id] : network.class_offsets[class_id + 1]
        ]
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * token_scores[token_id]
            / in_class_scores.sum()
        )
    return log_likelihood


def assert_counts(rows, texts, is_training):
    tokens = {doc_id: [*split_words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in tokens if is_training(doc_id) for token in tokens[doc_id]
    )
    total = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        assert row[1:5] == (
            not is_training(row.doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-9)
            and -math.inf < row.score < 0
        )


@pytest.mark.parametrize("window", [3, 8192])
def test_batched_log_likelihoods_match_reference(network, monkeypatch, window):
    monkeypatch.setattr(gru, "SYMBOLS_PER_WINDOW", window)
    rng = random.Random(0)
    sequences = [
        np.array([*rng.choices([0, 1, 2, 4, 5, 9], k=size), END_TOKEN_ID], np.uint16)
        for size in (0, 40, 7, 0, 25, 31, 2)
    ]
    expected = [reference_text_score(network, sequence) for sequence in sequences]
    np.testing.assert_allclose(
        network.log_likelihoods(RaggedArray.of_rows(sequences, np.uint16)), expected
    )


def test_gradient_matches_finite_differences(network):
    sequences = [
        [0, 5, END_TOKEN_ID],
        [9, 9, 1, END_TOKEN_ID],
        [2, 0, 0, 7, 4, 8, END_TOKEN_ID],
    ]
    targets = np.array([sequences[0] + sequences[1], sequences[2]], np.uint16).T.copy()
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((4, 2))
    )

    def compute_loss(delta):
        return -sum(
            reference_text_score(
                replace(network, parameters=network.parameters + delta), sequence
            )
            for sequence in sequences
        )

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-6)


def test_model_learns_word_order(spark):
    words = "the quick brown fox jumps over a lazy dog".split() * 8
    rows = [(i, " ".join(words[i % 9 :])) for i in range(600)]
    rows += [(-1, " ".join(words)), (-2, " ".join(reversed(words)))]
    scores_df = score_documents(
        create_documents_df(spark, rows, 1), col("doc_id") >= 0
    ).where("held_out")
    reversed_row, forward_row = scores_df.orderBy("doc_id").collect()
    assert reversed_row.base_score == pytest.approx(forward_row.base_score)
    assert reversed_row.score < forward_row.base_score < 4 * forward_row.score


def test_handles_edge_case_rows_with_small_broadcast_vocabulary(spark):
    scores_df = score_documents(
        create_edge_case_df(spark), col("doc_id") < 7, ModelSettings(broadcast_words=40)
    )
    rows = {row.doc_id: row for row in scores_df.collect()}
    assert_counts(rows.values(), edge_case_texts(), lambda doc_id: doc_id < 7)
    assert rows[5].score == pytest.approx(rows[6].score, rel=1e-5)


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(create_documents_df(spark, []), lit(True)).collect() == []
    untrained_scores_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(None).cast("boolean")
    )
    assert_counts(untrained_scores_df.collect(), {1: "a b"}, lambda doc_id: False)


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium):
    texts = {
        row.doc_id: row.text
        for row in load(spark, medium.folder, "documents").collect()
    }
    rows = queries.language_model_scores(spark, medium.folder).collect()
    assert_counts(rows, texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2)
    held_out = [row for row in rows if row.held_out]
    gain_per_token = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert gain_per_token > 0.15
