"""Claim table and investigation queries that run end to end from a directory of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardgauge import tables
from cardgauge.auths.feed import AuthFeed
from cardgauge.cards.jobs import (
    build_cross_reference,
    load_cross_reference,
    read_cross_reference,
)
from cardgauge.claims import totals
from cardgauge.claims.jobs import (
    build_claim_cases,
    load_claim_cases,
    load_claim_charges,
)
from cardgauge.claims.rings import find_linked_account_groups
from cardgauge.plans.run import Run, in_sequence
from cardgauge.plans.trial import RUN_DAY, create_trial_run

store_cases = in_sequence(load_cross_reference, load_claim_cases)
store_cases_and_charges = in_sequence(store_cases, load_claim_charges)


def build_cases_from_feeds(run: Run) -> DataFrame:
    """Build the claim cases without writing any tables, for query plans that read them only once."""
    return build_claim_cases(run, build_cross_reference(run))


def claim_case_load(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Load and return the fraud claim cases."""
    run = create_trial_run(spark, data_dir, run_day)
    store_cases(run)
    return run.stored(tables.CLAIM_CASES)


def claim_transaction_load(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Load and return the fraudulent charges, each with its case, card, account and customer."""
    run = create_trial_run(spark, data_dir, run_day)
    store_cases_and_charges(run)
    return run.stored(tables.CLAIM_CHARGES, dated=True)


def account_claim_totals(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each account's claim counts by loss type, with gross and net amounts."""
    run = create_trial_run(spark, data_dir, run_day)
    return totals.compute_claim_totals(
        totals.filter_by_reported_date(build_cases_from_feeds(run), run.day)
    )


def bin6_claim_windows(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return windowed totals of true-name and other fraud claims per six-digit card prefix."""
    run = create_trial_run(spark, data_dir, run_day)
    return totals.compute_prefix_claim_windows(
        build_cases_from_feeds(run), run.feed("card_tokens"), run.day
    )


def customer_same_day_claims(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the customers who reported fraud on multiple accounts on the same day."""
    run = create_trial_run(spark, data_dir, run_day)
    store_cases(run)
    return totals.find_same_day_claims(run.stored(tables.CLAIM_CASES), run.day)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared cardholders and return each account with its group's ID and losses."""
    run = create_trial_run(spark, data_dir)
    load_cross_reference(run)
    xref = read_cross_reference(run)
    return find_linked_account_groups(xref, build_claim_cases(run, xref))
