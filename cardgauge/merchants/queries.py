"""Standalone queries that compute merchant scores and baselines from a directory of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardgauge.auths.feed import AuthFeed
from cardgauge.claims.queries import store_cases_and_charges
from cardgauge.merchants import baselines, gibberish, jobs
from cardgauge.plans.run import in_parallel
from cardgauge.plans.trial import RUN_DAY, create_trial_run


def gibberish_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the English character bigram model used to score merchant names."""
    return gibberish.train_model(create_trial_run(spark, data_dir).feed("documents"))


def merchant_gibberish_load(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Write and return the gibberish score for each (card, merchant name) pair from the last 90 days."""
    run = create_trial_run(spark, data_dir, run_day)
    jobs.load_gibberish_scores(run)
    return jobs.read_gibberish_scores(run)


def gibberish_threshold_sweep(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the flagged name count per gibberish threshold, with precision and recall against disputed names."""
    run = create_trial_run(spark, data_dir, run_day)
    in_parallel(jobs.load_gibberish_scores, store_cases_and_charges)(run)
    return jobs.build_threshold_sweep(run)


def merchant_distinct_cards_approx(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return approximate distinct card counts per merchant and window from the stored daily sketches."""
    run = create_trial_run(spark, data_dir, run_day)
    jobs.load_card_sketches(run)
    return jobs.build_distinct_cards(run)


def mcc_amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of approved amounts per merchant category."""
    return baselines.amount_percentiles(AuthFeed.of(create_trial_run(spark, data_dir)))
