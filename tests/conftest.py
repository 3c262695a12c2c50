"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_study
from wavetally.operators import joins
from wavetally.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "wavetally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with 1,000 respondents and the full set of columns in each wave."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Dataset with 10,000 respondents, enough to evaluate a model on held-out rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Edge-case dataset with a reduced set of columns."""
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def deserted_dir(tmp_path_factory):
    """Edge-case dataset with no respondents."""
    return write_edge_case_study(tmp_path_factory.mktemp("deserted"), sizes=(0, 0, 0))


@pytest.fixture(scope="session")
def scarce_dir(tmp_path_factory):
    """Edge-case dataset with five respondents, none of them in the first wave."""
    return write_edge_case_study(tmp_path_factory.mktemp("scarce"), sizes=(0, 4, 1))


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every step that checks table size to use its non-broadcast code path."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
