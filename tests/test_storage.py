"""Tests for output storage, including reruns and write failures."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from patchscout.operators.scoring import explode_anchors, match_templates, with_coef
from patchscout.plans import exports, images, search
from patchscout.plans.inputs import load_bank
from patchscout.plans.match_table import MatchTable
from patchscout.settings import FULL_SIZE, HALF_SIZE
from patchscout.sources import storage
from patchscout.sources.storage import (
    VersionedOutput,
    make_file_writer,
    read_table,
    get_shared_folder,
    write_table,
)
from patchscout.sources.tables import load, load_images
from tests.awkward import image_struct
from tests.brute_force import basics, searches
from tests.building import image_rows, local_path, create_tables
from tests.comparing import assert_rows


def test_write_table_replaces_existing_data_only_on_success(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        write_table(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('on purpose')) AS id"
            ),
            str(tmp_path),
        )
    assert read_table(spark, str(tmp_path)).count() == 3
    write_table(spark.range(5), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 5


def test_export_with_unrelated_files_requires_overwrite_and_preserves_them(
    spark, awkward, small, tmp_path
):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        exports.export_rasters_as_png(spark, small.folder, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]

    for tables in (small, awkward):
        exports.export_rasters_as_png(
            spark, tables.folder, str(tmp_path), overwrite=True
        )
        png_dir = local_path(VersionedOutput(tmp_path).current()) / "png"
        assert {path.name for path in png_dir.iterdir()} == {
            f"{raster[0]}.png" for raster in tables.rasters
        }
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_interrupted_write_leaves_no_partial_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        make_file_writer(str(tmp_path), "png")("a.png", yield_chunk_then_fail())
    assert not list((tmp_path / "png").iterdir())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_paths_without_scheme_resolve_to_default_filesystem(spark, monkeypatch):
    assert storage.qualify_location("/data/out/") == "file:/data/out"
    monkeypatch.setattr(
        storage, "_hadoop_working_directory", lambda: "hdfs://names:8020/user/someone"
    )
    locations = [
        storage.qualify_location(path)
        for path in ("/data/out/", "out", "file:/mounted")
    ]
    assert locations == [
        "hdfs://names:8020/data/out",
        "hdfs://names:8020/user/someone/out",
        "file:/mounted",
    ]


@pytest.mark.parametrize(
    "job",
    [exports.export_match_crops, exports.draw_match_boxes, exports.export_score_pngs],
)
def test_rerun_keeps_previous_files_in_superseded_commit(
    spark, small, awkward, tmp_path, job
):
    job(spark, awkward.folder, str(tmp_path))
    previous_files = set(tmp_path.rglob("*.png"))
    count = job(spark, small.folder, str(tmp_path)).count()
    (superseded,) = VersionedOutput(tmp_path).superseded()
    assert set(local_path(superseded).rglob("*.png")) == previous_files
    assert len(set(tmp_path.rglob("*.png")) - previous_files) == count > 0


def test_pyramid_level_can_be_read_as_a_partition(spark, awkward, tmp_path):
    images.image_pyramid(spark, awkward.folder, str(tmp_path))
    expected = sum(basics.halve(image).size for image in awkward.images.values())
    assert read_table(spark, str(tmp_path), "level=2").count() == expected


def test_stored_score_maps_contain_all_scores(spark, awkward, tmp_path):
    search.coarse_variant_scores(spark, awkward.folder, str(tmp_path), FULL_SIZE)
    assert_rows(
        explode_anchors(read_table(spark, str(tmp_path))).select(
            "image_id", "template_id", "x", "y", "coef"
        ),
        searches.score_maps(awkward),
    )


def test_score_map_encoding_is_lossless_and_smaller_than_doubles(spark, tmp_path):
    rng = np.random.default_rng(7)
    rasters = rng.integers(100, 140, (3, 200, 240))
    rasters[:, :40, :40] = 9
    templates = [rasters[0, 50:62, 50:62], rasters[1, 60:68, 80:92], np.full((6, 6), 5)]
    tables = create_tables(
        tmp_path / "tables",
        images=[
            {"image_id": index, "image": image_struct(raster)}
            for index, raster in enumerate(rasters)
        ],
        templates=[
            {"template_id": index, "image": image_struct(raster)}
            for index, raster in enumerate(templates)
        ],
    )
    compact_dir = tmp_path / "compact"
    doubles_dir = tmp_path / "plain"
    search.coarse_variant_scores(spark, tables.folder, str(compact_dir))
    bank = load_bank(spark, tables.folder, search.COARSE_VARIANTS)
    doubles_df = write_table(
        match_templates(load_images(spark, tables.folder), bank), str(doubles_dir)
    )
    sizes = [
        sum(file.stat().st_size for file in folder.rglob("*.parquet"))
        for folder in (compact_dir, doubles_dir)
    ]
    assert sizes[0] < 0.6 * sizes[1]
    decoded_df = with_coef(read_table(spark, str(compact_dir))).select(
        *doubles_df.columns
    )
    sort_cols = ("image_id", "template_id", "rotation", "scale")
    assert (
        decoded_df.orderBy(*sort_cols)
        .toArrow()
        .equals(doubles_df.orderBy(*sort_cols).toArrow())
    )


def test_score_terms_are_stored_as_repeated_primitives_readable_by_pyarrow(
    spark, awkward, tmp_path
):
    search.coarse_variant_scores(spark, awkward.folder, str(tmp_path))
    path = max(tmp_path.rglob("*.parquet"), key=lambda file: file.stat().st_size)
    parquet_file = pq.ParquetFile(path)
    array_indices = [
        index
        for index, column in enumerate(parquet_file.schema)
        if column.max_repetition_level
    ]
    assert [
        parquet_file.schema.column(index).max_definition_level
        for index in array_indices
    ] == [1, 1]
    row_group = parquet_file.metadata.row_group(0)
    assert [
        index
        for index in range(row_group.num_columns)
        if not row_group.column(index).is_stats_set
    ] == array_indices
    assert (
        parquet_file.read().to_pylist()
        == spark.read.parquet(str(path)).toArrow().to_pylist()
    )


def test_two_level_lists_restores_config_on_error(spark):
    with pytest.raises(OSError), storage.two_level_lists(spark):
        assert spark.conf.get(storage.TWO_LEVEL_LISTS_SETTING) == "true"
        raise OSError("made up for the test")
    assert spark.conf.get(storage.TWO_LEVEL_LISTS_SETTING) == "false"


@pytest.mark.parametrize("ids", [[], [None, 1, 1, None, 2]])
def test_score_map_storage_handles_duplicate_ids_null_ids_and_invalid_images(
    spark, tmp_path, ids
):
    image = np.random.default_rng(8).integers(0, 256, (20, 24))
    rows = [
        {"image_id": image_id, "image": image_struct(image)} for image_id in ids
    ] + [{"image_id": 3, "image": None}]
    template = {"template_id": None, "image": image_struct(image[4:12, 6:14])}
    tables = create_tables(tmp_path / "tables", images=rows, templates=[template])
    output = str(tmp_path / "scores")
    summaries = search.coarse_variant_scores(spark, tables.folder, output, HALF_SIZE)
    assert_rows(
        summaries.select("image_id", "template_id", "anchor_count"),
        [(image_id, None, 48) for image_id in set(ids)],
    )
    best_matches = explode_anchors(read_table(spark, output)).where("coef > 0.999")
    assert_rows(
        best_matches.select("image_id", "x", "y"),
        [(image_id, 3, 2) for image_id in set(ids)],
    )


def test_match_table_upsert_is_idempotent_and_independent_of_batching_and_order(
    spark, awkward, tmp_path
):
    table = MatchTable(spark, str(tmp_path), load_bank(spark, awkward.folder))
    batches = [
        load(spark, awkward.folder, "images").where(f"image_id % 3 = {bucket}")
        for bucket in (2, 0, 1)
    ]
    table.upsert(batches[0])
    table.upsert(batches[1])
    table.compact()
    table.upsert(batches[2])
    commits = table.log.output.commits()
    table.upsert(batches[0])
    assert table.log.output.commits() == commits
    assert_rows(
        table.read().select("origin", "image_id", "template_id", "x", "y", "coef"),
        searches.upsert_match_table(awkward),
    )
