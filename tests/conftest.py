"""Shared fixtures: the SparkSession and the test datasets."""

import os

import pytest

from carbontally.plans.loads.warehouse import build_warehouse
from carbontally.session import build_session
from carbontally.sources.raw_tables import RawTables
from carbontally.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables

_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Spark evicts skipped stages from the status store first, and work_done looks up every stage of a job.
    "spark.ui.retainedStages": "100000",
    # No office uses this time zone, which exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.driver.extraJavaOptions": "-Xms3g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Checksum files would double the cost of the many tiny writes.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Lets the sessions of concurrent tests share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession that retries a failed task, as a cluster would."""
    session = build_session("local[*,2]", _TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    """Disable broadcast joins so that every operator uses its large-table code path."""
    monkeypatch.setattr("carbontally.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample raw tables, which hold tens of thousands of realistic records."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_dir, tmp_path_factory):
    """Return a warehouse loaded with the sample data. Tests must not modify it."""
    return build_warehouse(
        spark, sample_dir, str(tmp_path_factory.mktemp("sample_warehouse"))
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def lookups(spark, tmp_path_factory):
    """Return the small lookup tables defined in :mod:`tests.builders`."""
    return RawTables(spark, write_tables(tmp_path_factory.mktemp("lookups"))).lookups


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse")
