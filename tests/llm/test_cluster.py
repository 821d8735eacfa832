"""Tests for intermediate table cleanup, sampling, broadcast thresholds and data skew."""

from __future__ import annotations

from itertools import chain

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import xxhash64

from patchscout.llm import cluster, queries
from patchscout.llm.arrays import RaggedArray
from patchscout.llm.cluster import (
    hash_sample,
    intermediate_tables,
    materialize,
    broadcast_if_small,
    prepare_for_skew_join,
)
from patchscout.llm.corpus import deduplicate_by_id
from patchscout.llm.packing import pack
from patchscout.llm.tasks import map_groups
from patchscout.llm.tokenization import tokenizer_file
from patchscout.sources.storage import get_shared_folder
from tests.building import local_path
from tests.llm.samples import create_documents_df, prose

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def low_skew_limits(spark):
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in SKEW_SETTINGS:
        spark.conf.unset(key)


def list_tables_with_prefix(spark, prefix):
    return sorted(
        path.name.split("-")[0]
        for path in local_path(get_shared_folder(spark)).glob(f"{prefix}*")
    )


def test_intermediate_tables_keeps_only_result_and_preexisting_tables(spark):
    existing_df = materialize(spark.range(3), "nested_earlier")
    with intermediate_tables(spark):
        with intermediate_tables(spark):
            inner_df = materialize(
                materialize(existing_df, "nested_draft"), "nested_inner"
            )
        result_df = materialize(inner_df, "nested_result")
    assert (
        list_tables_with_prefix(spark, "nested") == ["nested_earlier", "nested_result"]
        and result_df.count() == 3
    )


def test_intermediate_tables_cleans_up_on_failure(spark):
    with pytest.raises(OSError), intermediate_tables(spark):
        materialize(spark.range(3), "failed")
        raise OSError("made up for the test")
    assert list_tables_with_prefix(spark, "failed") == []


def test_hash_sample_is_independent_of_partitioning(spark):
    expected = spark.range(5000).orderBy(xxhash64("id")).limit(40).collect()
    assert hash_sample(spark.range(5000).repartition(7), 40, "id").collect() == expected


def test_join_with_aggregate_splits_skewed_partition(spark, low_skew_limits, capsys):
    skewed_df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = skewed_df.join(
        prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    assert joined_df.toArrow().num_rows == 200_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("max_rows", [0, 100])
def test_deduplicates_by_id_with_and_without_broadcast(spark, monkeypatch, max_rows):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_ROWS", max_rows)
    ids_df = spark.range(3)
    assert (broadcast_if_small(ids_df) is ids_df) == (max_rows == 0)
    docs_df = create_documents_df(
        spark,
        [(1, "b"), (1, "a", "zz"), (1, "a", "yy"), (1, None), (2, None), (None, "c")],
    )
    assert sorted(row[:3] for row in deduplicate_by_id(docs_df).collect()) == [
        (1, "a", "yy"),
        (2, None, "aa"),
    ]


def test_map_groups_splits_only_oversized_groups(spark):
    def collect_group_ids(batch, group_offsets):
        ids = RaggedArray(batch["id"].to_numpy(), group_offsets)
        yield {"key": batch["key"].take(group_offsets[:-1]), "ids": ids.to_lists()}

    df = (
        spark.range(3000)
        .selectExpr("if(id % 3 = 1, 50, id % 100) AS key", "id")
        .repartition(2, "key")
    )
    chunks = map_groups(
        df,
        "key",
        collect_group_ids,
        "key long, ids array<long>",
        ["id"],
        limit=2000,
        max_rows=100,
    ).collect()
    hot_chunks, other_chunks = (
        [chunk.ids for chunk in chunks if (chunk.key == 50) == is_hot]
        for is_hot in (True, False)
    )
    assert (
        len(other_chunks) == 99
        and len(hot_chunks) > 5
        and all(ids[0] == 1 and len(ids) < 120 for ids in hot_chunks)
    )
    assert sorted(
        [1, *chain(*other_chunks), *chain(*(ids[1:] for ids in hot_chunks))]
    ) == list(range(3000))


def test_packing_is_deterministic_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("made up for the test")

    docs_df = create_documents_df(
        spark, [(doc_id, prose(doc_id, 100)) for doc_id in range(60)]
    )
    baseline_rows, retried_rows = (
        pack(
            df, tokenizer_file(queries.VOCABULARY_FILE), end_id=2, capacity=512
        ).collect()
        for df in (docs_df, docs_df.mapInArrow(fail_first_attempt, docs_df.schema))
    )
    assert retried_rows == baseline_rows
