"""Ad hoc trial runs over a single directory of Parquet feeds.

Each package's ``queries`` module uses these to produce a result in a single call. Intermediate tables
are written to scratch space, and no state is shared between calls.
"""

from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from cardgauge.config import Config, JdbcConfig, require
from cardgauge.plans.run import Run
from cardgauge.sources.scratch import scratch_folder

RUN_DAY = date(2024, 7, 16)

# Defaults for the sample feeds. The secret is public and provides no security; regular jobs have no default for it.
SAMPLE_SETTINGS = {
    "history_start": date(2024, 3, 1),
    "watched_merchant": "hanthera plus",
    "secret": "for trial runs only",
}


def create_trial_run(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY, **overrides: Any
) -> Run:
    """Create a run that reads ``<data_dir>/<feed>.parquet`` and has a new, empty warehouse."""
    config = Config(
        warehouse=scratch_folder(spark),
        feed_folder=str(data_dir),
        **SAMPLE_SETTINGS | overrides,
    )
    return Run(spark, config, run_day)


def unique_database_name() -> str:
    """Generate a database name that no other run uses."""
    return f"trial_{uuid4().hex}"


def embedded_database(spark: SparkSession) -> JdbcConfig:
    """Configure a new in-memory Derby database. It is visible only to the driver JVM, so local mode is required."""
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    require(
        is_local_mode,
        "executors cannot reach an embedded database; configure one that they can",
    )
    return JdbcConfig(f"jdbc:derby:memory:{unique_database_name()};create=true")
