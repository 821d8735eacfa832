"""Test suffix sorting against Python's sort, and substring deduplication against a brute-force sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patchscout.llm import queries
from patchscout.llm.corpus import load
from patchscout.llm.repeats import remove_repeats
from patchscout.llm.suffix_sort import sort_suffixes
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    create_edge_case_df,
    edge_case_texts,
    prose,
)


def brute_force_remove_repeats(texts, window):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            window_hash = hash(data[start : start + window])
            if window_hash in seen:
                removal_mask[start : start + window] = b"\x01" * window
            seen.add(window_hash)
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return rows


def collect_sorted_rows(df):
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\xff", b"\x01", b"ab" * 20, b"a" * 70]),
        max_size=12,
    ).map(b"".join),
    st.sampled_from([8, 16, 48]),
)
def test_suffix_arrays_match_builtin_sort(text, shallow_bytes):
    starts = np.arange(len(text))
    bucket_bounds = np.unique([0, len(text) // 3, len(text)])
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        bucket_bounds,
        shallow_bytes,
    )
    for bucket_start, bucket_end in pairwise(bucket_bounds):
        expected = sorted(
            range(bucket_start, bucket_end), key=lambda start: text[start:]
        )
        assert suffix_array[bucket_start:bucket_end].tolist() == expected
        expected_lcp = [
            len(commonprefix([text[left:], text[right:]]))
            for left, right in pairwise(expected)
        ]
        assert lcp[bucket_start:bucket_end].tolist() == [-1, *expected_lcp]


@pytest.mark.parametrize(
    ("window", "max_bucket"), [(100, 200_000), (100, 3), (20, 200_000), (4, 50)]
)
def test_removed_bytes_match_brute_force(spark, window, max_bucket):
    rng = random.Random(0)
    base = prose(0, 300, "cc")
    passage = prose(1, 200)
    texts = [replace_random_words(base, seed, seed % 12) for seed in range(30)]
    texts += [
        f"{prose(50 + size, 30)}<{passage[:size]}>{prose(300 + size, 30)}"
        for size in range(60, 130)
    ]
    texts += ["a" * size for size in (99, 100, 101, 500)] + [
        "abc" * 90,
        "\x00" * 150,
        "\x00" * 120 + "b",
        passage[:99],
    ]
    texts += [
        "".join(rng.choices(["0" * 30, "1" * 30, "01"], k=40)) for _ in range(20)
    ] + [passage[-60:], passage[-120:-60]]
    rng.shuffle(texts)
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = remove_repeats(
        create_documents_df(spark, texts.items()), window, max_bucket
    )
    assert collect_sorted_rows(result_df) == brute_force_remove_repeats(texts, window)


def test_removes_frequent_passage_across_arrow_batches(spark):
    texts = {
        doc_id: f"{prose(doc_id, 30)} {prose(-1, 25) * (doc_id % 3 == 0)}"
        for doc_id in range(2, 200)
    }
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert collect_sorted_rows(
            remove_repeats(create_documents_df(spark, texts.items()), max_bucket=5)
        ) == brute_force_remove_repeats(texts, 100)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_handles_edge_case_rows(spark):
    assert collect_sorted_rows(
        remove_repeats(create_edge_case_df(spark))
    ) == brute_force_remove_repeats(edge_case_texts(), 100)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium):
    texts = {
        row.doc_id: row.text
        for row in load(spark, medium.folder, "documents").collect()
    }
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            texts, 100
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, medium.folder).collect()))
        == expected
    )
