"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tests.support.awkward_rows import write_tables
from tests.support.scale import force_large_data_paths
from textkin.session import build_session

JVM_OPTIONS = [
    # Tests are too short-lived to benefit from the JVM's optimising JIT compiler.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    # Reuse memory: first-touch page faults can be very slow on a virtual machine.
    "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m",
]


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a daylight-saving time zone to expose UTC assumptions."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.buffer.pageSize": "2m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir, tmp_path_factory):
    """Return a directory of the smallest sample tables, with edge-case rows added to each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables(data_dir / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    """Run a test twice: on the code paths for small input and on those for large, skewed input."""
    if request.param == "large":
        force_large_data_paths(monkeypatch)
