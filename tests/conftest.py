from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfpulse.runtime.session import build_session
from tests.builders import write_edge_case_dataset


def generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "shelfpulse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to a generated dataset with 1,000 catalogue records and 10,000 reviews."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a generated dataset one tenth the size of ``data_dir``."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset of edge-case rows."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def shop_dir(request: pytest.FixtureRequest) -> str:
    """Dataset path, parametrized over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)
