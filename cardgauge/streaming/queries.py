"""Run streaming jobs over all available data in a feed directory and return the resulting tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardgauge.cards.jobs import load_cross_reference
from cardgauge.plans.run import on_previous_run_day, in_parallel
from cardgauge.plans.trial import RUN_DAY, create_trial_run
from cardgauge.streaming import jobs


def decision_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and ingest all decision messages, partitioned by arrival date, and return the landed rows."""
    run = create_trial_run(spark, data_dir)
    jobs.ingest_decisions(run)
    return jobs.read_decisions(run)


def decision_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest decision for each transaction."""
    return jobs.track_latest_decisions(create_trial_run(spark, data_dir)).read()


def decision_stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and transaction counts by event hour, response and decline reason."""
    return jobs.track_hourly_decisions(create_trial_run(spark, data_dir)).read()


def auth_stream_merchant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authorisation and decline totals per merchant and day."""
    return jobs.track_merchant_totals(create_trial_run(spark, data_dir)).read()


def auth_stream_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active account's lifetime totals and last authorisation timestamp."""
    return (
        jobs.track_lifetime_totals(create_trial_run(spark, data_dir))
        .read()
        .drop("moments")
    )
