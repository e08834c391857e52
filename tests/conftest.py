import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.builders import append_events, append_messages
from tonearm.lake import Lake
from tonearm.schemas import EVENT_KINDS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A Spark session with a time zone far from UTC, to expose time-zone-dependent logic."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Data directories by name: three scale factors, an edge-case dataset, and empty tables."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for kind in EVENT_KINDS:
        append_events(empty_dir, kind, [])
        append_messages(empty_dir, kind, [])
    sf_dirs = {
        "small": data_root / "sf0.001",
        "medium": data_root / "sf0.01",
        "large": data_root / "sf0.1",
    }
    return {
        name: str(path)
        for name, path in {
            **sf_dirs,
            "awkward": edge_case_dir,
            "empty": empty_dir,
        }.items()
    }


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.at(str(tmp_path / "lake"))


@pytest.fixture
def inbox(tmp_path) -> str:
    """An empty input directory for a test to write events and messages to."""
    return str(tmp_path / "inbox")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values until the test ends."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
