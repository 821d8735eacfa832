"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from patchscout.llm import queries
from patchscout.llm.arrays import RaggedArray, mix64
from patchscout.llm.corpus import load
from patchscout.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_signatures,
)
from patchscout.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.samples import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    create_edge_case_df,
    edge_case_texts,
    prose,
    split_words,
)


def brute_force_duplicate_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingles.items(), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    ]
    component_ids = find_connected_components(texts, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    )


@pytest.fixture(scope="module")
def tangled():
    """Return near-duplicates above and below the threshold, a chain of edits, shared boilerplate and short texts."""
    base = prose(0, 200)
    boilerplate = prose(1, 70)
    chain = [prose(2, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = (
        [replace_random_words(base, seed, seed % 9) for seed in range(90)]
        + chain
        + [base.upper(), base.replace(" ", "\n ")]
    )
    texts += [
        replace_random_words(texts[seed], 1000 + seed, 2) for seed in range(5, 90, 3)
    ]
    texts += [f"{boilerplate} {prose(100 + seed, seed)}" for seed in range(40)]
    texts += [
        "one two",
        "One  two",
        "two one",
        "one two three",
        "a a a a a a",
        "a a a a a a a",
        None,
        "",
        " ",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    hashes = mix64(np.arange(400 * 3 * size)).reshape(400, 3 * size)
    left, right = (
        RaggedArray.of_rows(list(subset), np.uint64).sorted_sets()
        for subset in (hashes[:, size:], hashes[:, :-size])
    )
    agreement = compute_signatures(left, 252) == compute_signatures(right, 252)
    assert agreement.mean() == pytest.approx(1 / 3, abs=0.015)
    assert all(
        np.isin(signature, row).all()
        for signature, row in zip(compute_signatures(left, 252), left)
    )


@pytest.mark.parametrize("block_documents", [256, 4])
def test_groups_match_brute_force(spark, tangled, block_documents):
    groups_df = near_duplicate_groups(
        create_documents_df(spark, tangled.items()),
        MinHashSettings(block_documents=block_documents),
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        tangled, 5
    )


def test_finds_pairs_linked_by_one_shared_edit_across_blocks(spark):
    rng = random.Random(1)
    base_words = [f"w{i}" for i in range(120)]
    texts = {}
    for doc_id in range(300):
        edit_positions = rng.sample(range(6, 114, 6), rng.choice([1, 3, 3, 4]))
        texts[doc_id] = " ".join(
            f"x{rng.randrange(3)}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts.items()), MinHashSettings(block_documents=4)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts, 5
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e", 2: "a b c d", 3: "f g h i j k l m n", 4: "f g h i j k l"}
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts.items()), MinHashSettings(shingle_words=1)
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_handles_edge_case_rows(spark):
    expected = brute_force_duplicate_groups(edge_case_texts(), 5)
    assert (
        sorted(map(tuple, near_duplicate_groups(create_edge_case_df(spark)).collect()))
        == expected
    )
    deduplicated = drop_near_duplicates(create_edge_case_df(spark)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        row[0] for row in expected if row[3]
    ]
    assert all(
        row.kept == "extra" and (row.text or "") == edge_case_texts()[row.doc_id]
        for row in deduplicated[:3]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small):
    texts = {
        row.doc_id: row.text for row in load(spark, small.folder, "documents").collect()
    }
    actual = queries.near_duplicate_documents(spark, small.folder).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(texts, 4)


def test_query_matches_reference_sql(spark, medium):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{medium.folder}/documents.parquet'")
    expected = connection.sql(NEAR_DUPLICATE_GROUPS).fetchall()
    assert sorted(
        map(tuple, queries.near_duplicate_documents(spark, medium.folder).collect())
    ) == sorted(expected)
