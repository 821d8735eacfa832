"""Test the pipeline stages in isolation and end to end. The credential used here is fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from patchscout.llm.corpus import DOCUMENT_COLUMNS, load
from tests.llm.samples import (
    SYLLABLES,
    create_documents_df,
    replace_random_words,
    create_edge_case_df,
    prose,
)

# IDs of the edge-case rows that each stage retains. The mixing stage samples a subset of its listed IDs.
RETAINED_EDGE_CASE_IDS = {
    "language_id": [5, 5, 6, 7, None, -(2**62), 2**62, 8],
    "near_dedup": [1, 2, 3, 4, 5, 7, -(2**62), 2**62, 8],
    "secret_scan": [1, 2, 3, 4, 5, 5, 6, 7, 7, None, None, -(2**62), 2**62, 8],
    "mixing": [4, 5, 6, 7, -(2**62), 2**62, 8],
    "packing": [1, 2, 3, 4, 5, 5, 6, 7, 7, None, None, -(2**62), 2**62, 8],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small, name, stage):
    result_df = stage(spark, create_edge_case_df(spark), small.folder)
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    retained_ids = [
        row.doc_id
        for row in (
            result_df.where("start = 0") if name == "packing" else result_df
        ).collect()
    ]
    if name == "mixing":
        assert len(retained_ids) == len(set(retained_ids)) and set(retained_ids) <= set(
            RETAINED_EDGE_CASE_IDS[name]
        )
    else:
        assert sorted(retained_ids, key=str) == sorted(
            RETAINED_EDGE_CASE_IDS[name], key=str
        )
    empty_result_df = stage(spark, create_documents_df(spark, []), small.folder)
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


def test_filters_drop_or_redact_bad_documents_and_keep_clean_ones(spark, small):
    clean_rows = [
        (i, prose(i, 150, lang), lang) for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    text_with_secret = f"{prose(99, 50)} password=9f86d081884c7d659a {prose(98, 50)}"
    duplicate_rows = [
        (101, clean_rows[0][1], "aa"),
        (102, replace_random_words(clean_rows[1][1], 0, 1), "bb"),
    ]
    bad_rows = [
        (100, "1 2 3", "aa"),
        *duplicate_rows,
        (103, text_with_secret, None),
        (104, "λόγος άγνωστος " * 9, None),
    ]
    docs_df = create_documents_df(spark, clean_rows + bad_rows)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs_df = spark.createDataFrame(stage(spark, docs_df, small.folder).toArrow())
    redacted = text_with_secret.replace("9f86d081884c7d659a", "[SECRET]")
    assert sorted(docs_df.collect()) == sorted(
        create_documents_df(spark, [*clean_rows, (103, redacted, "aa")]).collect()
    )


def test_full_pipeline_packs_each_retained_document_once(spark, small):
    segments_df = corpus_pipeline.run(spark, small.folder)
    packed_df = (
        segments_df.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .join(load(spark, small.folder, "documents"), "doc_id")
    )
    rows = packed_df.collect()
    assert all(row.doc_tokens == row["sum(length)"] for row in rows)
    assert 60 < len(rows) == len({row.text for row in rows}) < 200
