"""Shared fixtures for the Spark session and test feeds."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardgauge import Config, Run, build_session
from cardgauge.plans.trial import RUN_DAY, SAMPLE_SETTINGS
from tests.building import write_feeds
from tests.odd_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:-UseG1GC -XX:+UseParallelGC "
            f"-Dderby.system.home={spark_dir}"
        ),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample feeds for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample feeds plus edge-case rows."""
    feed_dir = tmp_path_factory.mktemp("odd_feeds")
    write_edge_case_feeds(feed_dir, beside=samples / "sf0.001")
    return str(feed_dir)


@pytest.fixture
def make_run(spark: SparkSession, tmp_path: Path) -> Callable[..., Run]:
    """Return a factory that builds a run from rows per feed. Runs within a test share their feeds and warehouse."""

    def create_run(
        rows: dict[str, list[dict]] | None = None, **settings: object
    ) -> Run:
        write_feeds(tmp_path / "feeds", rows or {})
        paths = {
            "warehouse": str(tmp_path / "warehouse"),
            "feed_folder": str(tmp_path / "feeds"),
        }
        return Run(spark, Config(**SAMPLE_SETTINGS | paths | settings), RUN_DAY)

    return create_run


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
