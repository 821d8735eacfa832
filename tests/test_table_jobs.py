"""Tests that compare each table job with its brute-force reference implementation."""

from __future__ import annotations

import pytest

from patchscout.cli import TABLE_JOBS
from tests.brute_force import rasters, records, searches
from tests.building import create_tables
from tests.comparing import assert_rows

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (rasters, records, searches)
    for name in TABLE_JOBS
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_equals_brute_force_on_edge_cases(spark, awkward, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](awkward))
    assert expected
    assert_rows(TABLE_JOBS[name](spark, awkward.folder), expected)


@pytest.mark.parametrize("absent", ["images", "templates"])
@pytest.mark.parametrize(
    "name",
    [
        "search_coverage",
        "coarse_search_recall",
        "images_without_match",
        "export_score_pngs",
        "track_templates",
    ],
)
def test_job_handles_empty_table(spark, awkward, tmp_path, name, absent):
    tables = create_tables(
        tmp_path,
        **{table: awkward.rows(table) for table in {"images", "templates"} - {absent}},
    )
    assert_rows(
        TABLE_JOBS[name](spark, tables.folder), REFERENCE_IMPLEMENTATIONS[name](tables)
    )
