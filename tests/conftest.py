import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.bounded import MAX_ROWS_SETTING
from tallyweave.operators.joins import HOT_ROWS_SETTING
from tallyweave.session import build_session
from tallyweave.sources.inputs import SCHEMAS
from tests.dirty import generate_dirty_tables
from tests.tables import create_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    java_options = (
        f"-XX:+UseParallelGC -Dderby.system.home={tmp_path_factory.mktemp('derby')}"
    )
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session that forces the large-data code paths: no small-table optimizations, all keys skewed.

    It also overrides settings that must not affect results.
    """
    session = spark.newSession()
    session.conf.set(MAX_ROWS_SETTING, "0")
    session.conf.set(HOT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: Path) -> str:
    """The sample dataset with injected nulls and duplicates, falling back to the smallest dataset."""
    return str(data_root / ("odd" if (data_root / "odd").exists() else "sf0.001"))


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1), files=2
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """A factory that creates a DataFrame with the schema of the named input table."""
    return lambda name, rows: create_df(spark, SCHEMAS[name], rows)
