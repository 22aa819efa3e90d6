"""Model scores and evaluation metrics, each computed in one call from a directory of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardgauge import tables
from cardgauge.claims.queries import store_cases, store_cases_and_charges
from cardgauge.models import jobs
from cardgauge.models.auth_fraud import review_curve
from cardgauge.models.propensity import backtest
from cardgauge.plans.trial import RUN_DAY, create_trial_run


def claim_propensity_model(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each active account's probability of a fraud claim within 30 days."""
    run = create_trial_run(spark, data_dir, run_day)
    store_cases(run)
    return jobs.build_claim_propensity(run)


def auth_fraud_classifier(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each approval's fraud probability, dispute label and data split (``period``)."""
    run = create_trial_run(spark, data_dir, run_day)
    store_cases_and_charges(run)
    return jobs.build_auth_fraud_scores(run)


def auth_fraud_review_curve(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the fraud classifier's review volume, precision and recall on the holdout set per probability threshold."""
    return review_curve(auth_fraud_classifier(spark, data_dir, run_day))
