"""Shared test fixtures: a local SparkSession and test data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(work_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(work_dir / "warehouse"))
        # Use a half-hour UTC offset to catch code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_tables():
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    """A small data directory with hot keys, ties, duplicates, nulls and boundary values."""
    return made_up.write_data_dir(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})
