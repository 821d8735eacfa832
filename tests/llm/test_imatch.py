"""Test the I-Match lexicon against reference document frequencies, and fingerprint sensitivity to text edits."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from patchscout.llm import imatch
from patchscout.llm.arrays import mix64
from patchscout.llm.imatch import (
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from patchscout.llm.words import hash_words
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    create_edge_case_df,
    edge_case_rows,
    prose,
    split_words,
)

TEXTS = {seed: prose(seed, 150) for seed in range(200)}
DOCUMENT_FREQUENCIES = Counter(
    word for text in TEXTS.values() for word in set(split_words(text))
)
LEXICON_TERMS = {
    word
    for word, count in DOCUMENT_FREQUENCIES.items()
    if count >= 2 and math.log(200 / count) >= math.log(10)
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_documents_df(spark, TEXTS.items()))


def compute_similarities(spark, lexicon, pairs):
    df = add_fingerprints(
        spark.createDataFrame(pairs, "text string, other string"), lexicon
    )
    df = add_fingerprints(df, lexicon, "other", "others")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(col("fingerprint"), col("others"))
        ).collect()
    ]


def test_lexicon_contains_only_terms_within_frequency_bounds(lexicon):
    expected = hash_words(pa.array([" ".join(LEXICON_TERMS)])).values.view("i8")
    assert 0 < len(LEXICON_TERMS) < len(DOCUMENT_FREQUENCIES)
    assert sorted(row.term for row in lexicon.collect()) == sorted(expected)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    terms = [word for word in split_words(TEXTS[0]) if word in LEXICON_TERMS]
    shuffled_text = " ".join(random.Random(0).sample(terms * 2, 2 * len(terms))).upper()
    subset_text = " ".join(word for word in terms if word != terms[0])
    common_word = DOCUMENT_FREQUENCIES.most_common(1)[0][0]
    shuffled_score, subset_score = compute_similarities(
        spark,
        lexicon,
        [(TEXTS[0], f"{common_word} unheard {shuffled_text}"), (TEXTS[0], subset_text)],
    )
    assert shuffled_score == 1 and 0.5 < subset_score < 1


def test_similarity_equals_fraction_of_matching_subsets(spark, lexicon):
    multipliers = [
        int(salt) | 1 for salt in mix64(np.arange(len(imatch.KEEP_RATES) + 1))
    ]
    term_hashes = dict(
        zip(
            LEXICON_TERMS,
            hash_words(pa.array([" ".join(LEXICON_TERMS)])).values.tolist(),
        )
    )
    subsets = [
        {
            term
            for term in LEXICON_TERMS
            if term_hashes[term] * multiplier % 2**32 <= rate * 0xFFFFFFFF
        }
        for rate, multiplier in zip((1, *imatch.KEEP_RATES), multipliers)
    ]
    assert [
        len(subset) / len(LEXICON_TERMS) for subset in subsets[1:]
    ] == pytest.approx(imatch.KEEP_RATES, abs=0.05)

    def compute_expected_similarity(left_text, right_text):
        left_terms, right_terms = (
            [sorted(subset.intersection(split_words(text))) for subset in subsets]
            for text in (left_text, right_text)
        )
        n_matching = sum(
            left == right != [] for left, right in zip(left_terms, right_terms)
        )
        return n_matching / max(sum(map(bool, left_terms)), sum(map(bool, right_terms)))

    pairs = [
        (TEXTS[seed], replace_random_words(TEXTS[seed], seed, seed))
        for seed in range(80)
    ] + [(TEXTS[0], TEXTS[1])]
    assert compute_similarities(spark, lexicon, pairs) == [
        compute_expected_similarity(*pair) for pair in pairs
    ]


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    means = []
    for n_replacements in (5, 30, 75):
        pairs = [
            (text, replace_random_words(text, seed, n_replacements))
            for seed, text in TEXTS.items()
        ]
        means.append(sum(compute_similarities(spark, lexicon, pairs)) / len(pairs))
    unrelated_mean = (
        sum(
            compute_similarities(
                spark, lexicon, [(TEXTS[seed], TEXTS[seed + 1]) for seed in range(199)]
            )
        )
        / 199
    )
    assert 1 > means[0] > means[1] > means[2] > 5 * unrelated_mean


def test_broadcast_and_join_produce_same_fingerprints_for_edge_cases(
    spark, lexicon, monkeypatch
):
    assert build_lexicon(create_edge_case_df(spark), min_idf=0).count() > 0
    broadcast_rows = add_fingerprints(create_edge_case_df(spark), lexicon).collect()
    assert [row.doc_id for row in broadcast_rows] == [
        row[0] for row in edge_case_rows()
    ]
    fingerprints = [tuple(row.fingerprint) for row in broadcast_rows]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[3]
        and len(fingerprints[3]) == 1
    )
    assert fingerprints[4] == fingerprints[5] == fingerprints[6] != fingerprints[7]
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    joined_rows = add_fingerprints(
        create_edge_case_df(spark).withColumn("digest", lit(1)), lexicon
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.fingerprint)) for row in joined_rows
    ) == Counter(zip((row.doc_id for row in broadcast_rows), fingerprints))


def test_add_fingerprints_handles_empty_input_and_empty_lexicon(spark):
    empty_df = create_documents_df(spark, [])
    assert add_fingerprints(empty_df, build_lexicon(empty_df)).collect() == []
    assert (
        len(
            add_fingerprints(
                create_documents_df(spark, [(1, "a b")]), build_lexicon(empty_df)
            )
            .first()
            .fingerprint
        )
        == 1
    )
