"""Test jobs on real directories containing hidden, escaped and very long file names."""

from __future__ import annotations

import numpy as np
import pytest
from pyarrow import fs

from patchscout import SearchSettings, cli, scale_range
from patchscout.settings import RIGHT_ANGLES
from patchscout.sources.storage import VersionedOutput, read_table
from tests.brute_force import files
from tests.building import write_files_to_folder, local_path
from tests.comparing import assert_rows

STATISTICS_COLUMNS = ("pixel_count", "mean_gray", "centered_norm")


@pytest.fixture(scope="module")
def both(awkward, tmp_path_factory):
    return [
        write_files_to_folder(
            awkward.rows(f"{role}_files"), tmp_path_factory.mktemp(role)
        )
        for role in ("image", "template")
    ]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "the output")


def list_output_pngs(output_path):
    return sorted(
        (local_path(VersionedOutput(output_path).current()) / "png").iterdir()
    )


def test_cli_validates_arguments_and_writes_output(
    spark, awkward, both, output, capsys
):
    for invalid_args in (["--rotations", "45"], ["--scale-step", "0"]):
        with pytest.raises(SystemExit):
            cli.main(["scores", *both, output, *invalid_args])
    assert not local_path(output).exists()

    cli.main(["scores", *both, output])
    assert "centered_norm" in capsys.readouterr().out
    index_df = read_table(spark, output, "index").select(
        "role", "file_name", *STATISTICS_COLUMNS
    )
    assert_rows(
        index_df, [(*row[:2], *row[4:7]) for row in files.dump_coarse_rasters(awkward)]
    )

    cli.main(["table", "image_headers", awkward.folder, output])
    assert read_table(spark, output).count() == len(awkward.image_rows)
