"""Shared pytest fixtures, including the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from quotemill.operators.ordering import BLOCK_ROWS_SETTING
from quotemill.operators.partitioning import BROADCAST_ROWS_SETTING
from quotemill.session import session_builder
from quotemill.sources.warehouse import WAREHOUSE_CONFIG_KEY, Warehouse
from tests.helpers import get_physical_plan
from tests.rough_data import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with task retries and a time zone far from UTC to expose time zone bugs."""
    session = (
        session_builder()
        .master("local[4,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn512m")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path of the medium sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create small input tables full of ties, nulls, duplicates and malformed documents."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lasting_warehouse(spark: SparkSession, warehouse: Warehouse) -> Iterator[Warehouse]:
    """Make each query run reopen the same warehouse, simulating a job restart."""
    spark.conf.set(WAREHOUSE_CONFIG_KEY, warehouse.root)
    yield warehouse
    spark.conf.unset(WAREHOUSE_CONFIG_KEY)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each DataFrame written as Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths for skewed keys and large dimension tables."""
    settings = {BLOCK_ROWS_SETTING: "2", BROADCAST_ROWS_SETTING: "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def broadcast_limit(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    """Set the broadcast row limit to the test's parameter."""
    spark.conf.set(BROADCAST_ROWS_SETTING, str(request.param))
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)
