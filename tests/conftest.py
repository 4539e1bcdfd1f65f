"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from locuslake.operators import joins
from locuslake.runtime.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample landing tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory of small landing tables with edge-case rows and skewed keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module", params=["sample", "odd"])
def any_folder(request: pytest.FixtureRequest, data_root: Path, odd_folder: str) -> str:
    """Parametrize a test over the largest sample tables and the edge-case tables."""
    return odd_folder if request.param == "odd" else str(data_root / "sf0.1")


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_ansi_mode(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture
def nothing_fits_in_memory(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> Iterator[None]:
    """Disable broadcasting and tune skew detection so joins use their large-table code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
