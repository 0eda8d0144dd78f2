"""Shared fixtures: one local SparkSession for the test suite and isolated storage per test."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from reelhouse.queries import QUERIES
from reelhouse.session import build_session
from reelhouse.settings import Limit
from reelhouse.sources.lake import Lake
from reelhouse.sources.warehouse import Warehouse
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("reelhouse tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def result(spark: SparkSession) -> Callable[[str, str], pa.Table]:
    """Return a function that runs a named query on a data directory, cached across tests."""
    return cache(lambda name, data_dir: QUERIES[name](spark, data_dir).toArrow())


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """Return a lake with a date in its root path, to catch overly loose snapshot date parsing."""
    return Lake(spark, str(tmp_path / "lake_19990101.json"))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Return a warehouse whose namespace does not exist yet."""
    return Warehouse(spark, f"test_{uuid4().hex}")


@pytest.fixture
def set_limits(spark: SparkSession) -> Iterator[Callable[[dict[Limit, int]], None]]:
    """Let a test lower size limits so that small inputs exercise the large-input code paths."""
    overridden_keys = []

    def override_limits(limits: dict[Limit, int]) -> None:
        for limit, value in limits.items():
            overridden_keys.append(limit.key)
            spark.conf.set(limit.key, value)

    yield override_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def shuffled(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the size in bytes of every shuffle in the plans of a test's Parquet writes."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_sizes(plan) -> None:
        if plan.nodeName() == "AdaptiveSparkPlan":
            record_shuffle_sizes(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            record_shuffle_sizes(plan.plan())
        elif plan.nodeName() == "Exchange":
            shuffle_sizes.append(plan.metrics().apply("dataSize").value())
        for i in range(plan.children().size()):
            record_shuffle_sizes(plan.children().apply(i))

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.collect()
        record_shuffle_sizes(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_sizes
