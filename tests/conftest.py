from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_market
from tests.support import create_input_tables, sample_dir
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session with a time zone far from UTC, to expose time zone dependencies."""
    os.environ.setdefault(
        "_JAVA_OPTIONS", "-Xmx6g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that small shuffles span all partitions, as large ones would."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Provide a function that creates the test's input directory from rows keyed by table name."""
    return lambda **rows_by_table: create_input_tables(
        tmp_path / "input", **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the input directory of the edge-case market dataset."""
    return create_input_tables(
        tmp_path_factory.mktemp("odd"), **odd_market.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return an input directory in which every table is empty."""
    return create_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Return the directory of the sample market dataset (about 30 tickers)."""
    return sample_dir("sf0.01")
