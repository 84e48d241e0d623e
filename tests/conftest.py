import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.hospital import write_hospital_tables
from wardset.sources.tables import create_literal_df

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST to expose expressions that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        # The remaining settings trade peak throughput, unused on tiny tables, for fast job startup.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "3g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def hospital(tmp_path_factory) -> str:
    """Return a directory of small synthetic raw tables with many edge cases."""
    data_dir = tmp_path_factory.mktemp("hospital")
    write_hospital_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""

    def create_df(schema: str, *rows: tuple) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return create_literal_df(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def spark_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def large_scale(spark_settings):
    """Simulate large tables: no auto-broadcast, no partition coalescing, low skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with spark_settings(settings):
        yield
