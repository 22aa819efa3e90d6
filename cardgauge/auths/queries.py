"""Authorisation feed queries that run end to end from a directory of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cardgauge.auths.audit import audit_feed
from cardgauge.auths.feed import AuthFeed
from cardgauge.auths.ledger import AuthLedger
from cardgauge.functions.expressions import to_named_columns
from cardgauge.functions.money import cents, from_cents
from cardgauge.plans.trial import RUN_DAY, unique_database_name, create_trial_run
from cardgauge.run_days import previous_run_day
from cardgauge.sources.scratch import stage


def auth_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated authorisations, cleaned, dated, classified and assigned to their first load day."""
    return AuthFeed.of(create_trial_run(spark, data_dir)).authorisations()


def auth_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resent, undated, late and early authorisations per load day."""
    return audit_feed(AuthFeed.of(create_trial_run(spark, data_dir)))
