"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from funnelworks.session import build_session
from tests.messy_data import write_messy_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("funnelworks-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source():
    """Return the path to the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory):
    """Write small source tables with many ties, duplicates, nulls and malformed values."""
    return write_messy_source(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def write_plans(monkeypatch, capsys):
    """Capture the path and physical plan of every Parquet write in the test, in order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        writer._df.explain()
        plans.append((path, capsys.readouterr().out))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans
