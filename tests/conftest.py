from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import force_skew_handling
from twinsite.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "twinsite tests",
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of small, similar jobs: cache generated code and skip the optimizing JIT.
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory, small_tables: str) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), small_tables, seed=1
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory, small_tables: str) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), small_tables)


@pytest.fixture
def everything_is_large(monkeypatch: pytest.MonkeyPatch) -> None:
    force_skew_handling(monkeypatch)
