"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricewatch.schemas import INPUT_TABLES
from pricewatch.session import build_session
from tests.brute_force.crawl import CrawlReference
from tests.samples import EDGE_CASE_ROWS
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.buffer.pageSize": "1m",
        # Tests run thousands of tiny query plans, so full JIT optimization costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "3g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so tests use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("pricewatch tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.001.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> InputTables:
    """Combine the smallest sample tables with the handwritten edge case rows from ``samples.py``."""
    samples = InputTables(data_root / "sf0.001")
    combined = InputTables(tmp_path_factory.mktemp("tables"))
    for name in INPUT_TABLES:
        combined.add(name, samples[name])
        combined.add(name, EDGE_CASE_ROWS[name])
    return combined


@pytest.fixture(scope="session")
def crawl(tables) -> CrawlReference:
    return CrawlReference(tables)


@pytest.fixture
def inbox(tmp_path) -> InputTables:
    """Provide an empty directory for a single test's input tables."""
    return InputTables(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
