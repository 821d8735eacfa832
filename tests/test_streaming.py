"""Tests for streaming jobs with out-of-order micro-batches, a failure, restarts and compaction between runs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from patchscout import cli, streaming
from patchscout.batches import SHUFFLE_PARTITIONS
from patchscout.sources.tables import load, load_stream
from tests.awkward import write_rows
from tests.brute_force import records, searches
from tests.comparing import assert_rows

NUM_BATCHES = 3


def create_input_stream(spark, tables, input_dir, sink, *source_names):
    def run_query():
        sink.start(
            *(load_stream(spark, str(input_dir / name), name) for name in source_names)
        ).awaitTermination()

    def write_input_batch(batch_index):
        for name in source_names:
            (input_dir / name).mkdir(exist_ok=True)
            write_rows(
                input_dir / name / f"{batch_index}.parquet",
                name,
                tables.rows(name)[batch_index::NUM_BATCHES],
            )

    def commit_and_crash(batch, batch_id):
        type(sink).apply(sink, batch, batch_id)
        raise OSError("made up for the test")

    write_input_batch(0)
    run_query()
    write_input_batch(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(sink, "apply", commit_and_crash)
        run_query()
    sink.compact()
    write_input_batch(2)
    run_query()
    return sink.read()


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (streaming.HourlyMatches, records.stream_hourly_matches),
        (streaming.CurrentMatches, records.stream_current_matches),
        (streaming.Sightings, records.stream_sightings),
    ],
)
def test_report_streams(spark, awkward, tmp_path, kind, expected):
    assert_rows(
        create_input_stream(
            spark, awkward, tmp_path, kind(spark, tmp_path / "out"), "match_reports"
        ),
        expected(awkward),
    )


def test_cli_uses_default_parallelism_when_shuffle_partitions_is_unset(
    spark, awkward, tmp_path
):
    (tmp_path / "in").mkdir()
    write_rows(
        tmp_path / "in" / "all.parquet", "match_reports", awkward.rows("match_reports")
    )
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.unset(SHUFFLE_PARTITIONS)
    try:
        cli.main(["stream", "hourly", str(tmp_path / "in"), str(tmp_path / "out")])
        assert spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
    assert (
        len(list((tmp_path / "out/progress/state/0").glob("[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert_rows(
        streaming.HourlyMatches(spark, tmp_path / "out").read(),
        records.stream_hourly_matches(awkward),
    )


def test_start_fails_when_existing_table_has_no_checkpoint(spark, awkward, tmp_path):
    table = streaming.AssembledScans(spark, tmp_path / "out")
    table.apply(load(spark, awkward.folder, "scan_lines"), 0)
    with pytest.raises(FileNotFoundError, match="progress"):
        table.start(load_stream(spark, str(tmp_path), "scan_lines"))


def test_requests_stay_pending_until_images_arrive(spark, awkward, tmp_path):
    table = streaming.RequestAnswers(
        spark, tmp_path / "out", load(spark, awkward.folder, "templates")
    )
    assert_rows(
        create_input_stream(
            spark, awkward, tmp_path, table, "search_requests", "images"
        ),
        searches.stream_request_answers(awkward),
    )
    table.compact()
    pending_requests = table.arrivals.rows().where("request_id IS NOT NULL").collect()
    assert pending_requests and not {row.image_id for row in pending_requests} & set(
        awkward.images
    )


def test_scans_are_assembled_and_corrected(spark, awkward, tmp_path):
    scans = create_input_stream(
        spark,
        awkward,
        tmp_path,
        streaming.AssembledScans(spark, tmp_path / "out"),
        "scan_lines",
    )
    summaries = scans.selectExpr(
        "scan_id",
        "line_count",
        "is_complete",
        "image.width",
        "sha2(image.data, 256) AS digest",
    )
    assert_rows(summaries, records.stream_assemble_scans(awkward))
