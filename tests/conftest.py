"""Fixtures for a local Spark session and the sample datasets, which are read from ``TEST_DATA_DIR``."""

import os

import pytest

from hearthlens.session import build_session
from tests.awkward import write_edge_case_survey


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset with about 600 training households."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset with about 6,000 training households, enough for meaningful holdout accuracy."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Path to a copy of the small dataset with many more missing values, duplicates and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_survey(small_dir, output_dir)
    return str(output_dir)
