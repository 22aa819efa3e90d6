"""Queries that publish a feed directory and read back the serving tables.

If no ``database`` is given, an embedded one is used, which only works in local mode. Publishing
card numbers to any other database requires a caller-supplied ``secret`` to encrypt them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cardgauge.cards.jobs import load_cross_reference
from cardgauge.config import JdbcConfig, require
from cardgauge.plans.run import Run, on_previous_run_day, in_parallel
from cardgauge.plans.trial import RUN_DAY, embedded_database, create_trial_run


def _create_serving_run(
    spark: SparkSession, data_dir: str, run_day: date, database: JdbcConfig | None
) -> Run:
    databases = dict.fromkeys(
        ("tokenized", "encrypted"), database or embedded_database(spark)
    )
    return create_trial_run(spark, data_dir, run_day, databases=databases)


def _create_encryption_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date,
    database: JdbcConfig | None,
    secret: str | None,
) -> Run:
    require(
        secret or not database,
        "publishing encrypted card numbers to a database needs a secret",
    )
    run = _create_serving_run(spark, data_dir, run_day, database)
    return run.with_settings(secret=secret) if secret else run
