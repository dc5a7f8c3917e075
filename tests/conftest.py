"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from clickweir.session import session_builder
from tests.awkward_tables import edge_case_rows, skewed_events, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with a half-hour offset and DST to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def stored_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return stored_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return stored_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return stored_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Edge-case tables, split across enough files that a replay takes multiple micro-batches."""
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_rows(), files=11)


@pytest.fixture(scope="session")
def skewed_tables(tmp_path_factory) -> str:
    """Skewed tables in which one session, three files and one duplicated row each reach the hot-key threshold."""
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        edge_case_rows() | {"web_events": skewed_events()},
        files=4,
    )


@pytest.fixture
def folders(tmp_path) -> tuple[str, str, str]:
    """An empty source directory, plus output and checkpoint paths for a job."""
    (tmp_path / "source").mkdir()
    return (
        str(tmp_path / "source"),
        str(tmp_path / "output"),
        str(tmp_path / "checkpoint"),
    )
