from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import write_archive
from welltally.session import build_session
from welltally.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of jobs that are too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Without native libraries, Hadoop spawns a process for each checksum file and rename.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC session time zone to verify that days and months are computed in UTC.
            "spark.sql.session.timeZone": "America/Mexico_City",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_archive(awkward_rows, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Set Spark config options for one test; use only for keys the session leaves unset."""
    changed_keys = []

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
