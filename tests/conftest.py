"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import EdgeCaseTables
from tests.brute_force.basics import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Tables(EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward")))


def load_sample_tables(name: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small():
    return load_sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return load_sample_tables("sf0.01")
