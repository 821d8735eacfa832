"""Test language identification against a byte-by-byte reference coder and on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from patchscout.llm import language, queries
from patchscout.llm.arrays import RaggedArray
from patchscout.llm.corpus import load
from patchscout.llm.language import identify_languages, train_language_models
from tests.llm.samples import (
    SYLLABLES,
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    prose,
)

ORDER = 3
TRAINING_ROWS = [
    (seed, prose(seed, 80, lang), lang) for seed, lang in enumerate([*SYLLABLES] * 4)
]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(create_documents_df(spark, TRAINING_ROWS), order=ORDER)


def get_context_byte_pairs(text):
    data = b"\xff" * ORDER + text.encode()
    return [(data[pos - ORDER : pos], data[pos]) for pos in range(ORDER, len(data))]


def reference_code_lengths(training_texts, text):
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for start in range(ORDER + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(ORDER + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("stretch", [5, 1 << 21])
def test_code_lengths_match_reference(models, monkeypatch, stretch):
    monkeypatch.setattr(language, "CHUNK_BYTES", stretch)
    texts = [
        "",
        "k",
        "ka",
        prose(90, 30),
        "",
        prose(91, 30, "cc"),
        "Unseen \U0001f600 bytes\x00",
        "u",
    ]
    expected = [
        [
            reference_code_lengths(
                [row[1] for row in TRAINING_ROWS if row[2] == lang], text
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    np.testing.assert_allclose(
        models.code_lengths(RaggedArray.of_bytes(pa.array(texts))), expected, rtol=1e-12
    )


@pytest.mark.parametrize("context", [b"kam", b"zka", b"zzz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(models, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert np.exp2(-models.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_rare_contexts_contribute_to_lower_order_counts(spark):
    alphabets = {"aa": "abcdefghijklm", "bb": "nopqrstuvwxyz"}

    def make_random_text(lang, seed):
        return "".join(random.Random(seed).choices(alphabets[lang], k=5000))

    pruned_models = train_language_models(
        create_documents_df(
            spark, [(0, make_random_text(lang, 0), lang) for lang in alphabets]
        ),
        max_grams=100,
    )
    rows = identify_languages(
        create_documents_df(
            spark, [(1, make_random_text(lang, 1), lang) for lang in alphabets]
        ),
        pruned_models,
    ).collect()
    assert [row.lang_pred for row in rows] == list(alphabets)
    assert [row.bits_per_byte for row in rows] == pytest.approx(
        [math.log2(13)] * 2, abs=0.05
    )


@pytest.mark.parametrize("order", [0, 7])
def test_identifies_languages_at_min_and_max_order(spark, order):
    trained_models = train_language_models(
        create_documents_df(spark, TRAINING_ROWS), order=order
    )
    held_out_df = create_documents_df(
        spark, [(0, prose(77, 60, lang), lang) for lang in SYLLABLES]
    )
    assert [
        row.lang_pred
        for row in identify_languages(held_out_df, trained_models).collect()
    ] == list(SYLLABLES)


def test_trains_and_predicts_on_edge_case_rows(spark, models):
    assert list(train_language_models(create_edge_case_df(spark)).trees) == [
        "aa",
        "bb",
        "cc",
    ]
    rows = identify_languages(create_edge_case_df(spark), models).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in edge_case_rows()]
    assert [row.lang_pred for row in rows[:11]] == ["und"] * 4 + ["aa"] * 3 + [
        "bb",
        "und",
        "cc",
        "und",
    ]
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )
    assert rows[12].lang_pred == "aa" and rows[12].kept == "extra"


def test_breaks_ties_alphabetically(spark):
    tied_models = train_language_models(
        create_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    )
    row = identify_languages(
        create_documents_df(spark, [(3, "some text")]), tied_models
    ).first()
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_handles_empty_input(spark, models):
    assert identify_languages(create_documents_df(spark, []), models).collect() == []
    empty_models = train_language_models(create_documents_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, [(1, "words")]), empty_models)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, medium):
    predictions_df = queries.predicted_languages(spark, medium.folder).join(
        load(spark, medium.folder, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.where("held_out").collect()
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.97
