"""Card table queries that run end to end from a directory of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardgauge import tables
from cardgauge.cards import jobs
from cardgauge.cards.crossref import CARD, TOKEN
from cardgauge.cards.vault import build_card_to_token_lookup
from cardgauge.operators.joins import join_one_to_one
from cardgauge.plans.trial import RUN_DAY, create_trial_run


def account_xref_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the cross-reference of cards, accounts, tokens and high-confidence customer matches."""
    run = create_trial_run(spark, data_dir)
    jobs.load_cross_reference(run)
    return jobs.read_cross_reference(run)


def latest_statement_load(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Load and return each card's latest statement, with its account."""
    run = create_trial_run(spark, data_dir, run_day)
    jobs.load_statements(run)
    return run.warehouse.snapshot(tables.STATEMENTS).read()


def latest_application_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the latest approved version of each credit application."""
    run = create_trial_run(spark, data_dir)
    jobs.load_applications(run)
    return run.warehouse.snapshot(tables.APPLICATIONS).read()


def dealer_reference_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the dealer reference data for each sales hierarchy."""
    run = create_trial_run(spark, data_dir)
    jobs.load_dealer_reference(run)
    return run.warehouse.snapshot(tables.DEALERS).read()


def card_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card status and limit history from earlier months, merge in the latest month and return the result."""
    run = create_trial_run(spark, data_dir)
    statements = run.feed("card_statements")
    file_month = F.trim("file_month")
    latest_month = statements.agg(F.max(file_month)).first()[0] or ""
    jobs.initialize_status_history(
        run, statements.where(~file_month.eqNullSafe(latest_month))
    )
    jobs.merge_statement_months(run, [latest_month])
    return jobs.read_status_history(run)


def token_vault_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vault and return each card number with its token and a flag for newly issued tokens."""
    run = create_trial_run(spark, data_dir)
    jobs.upsert_token_vault(run)
    existing_tokens = build_card_to_token_lookup(
        run.feed("card_tokens")
    ).withColumnRenamed(TOKEN, "existing_token")
    current_tokens = build_card_to_token_lookup(
        run.warehouse.snapshot(tables.TOKEN_VAULT).read()
    )
    return join_one_to_one(current_tokens, [existing_tokens], CARD).selectExpr(
        CARD, "existing_token", TOKEN, "existing_token IS NULL AS is_new"
    )
