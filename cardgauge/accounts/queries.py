"""Standalone queries that each compute one account attribute family or table from a directory of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardgauge import tables
from cardgauge.accounts import activity
from cardgauge.accounts.auths import (
    join_to_accounts,
    join_wide_auths_to_accounts,
    flag_gibberish_merchants,
    flag_watched_merchant,
    select_recent_auths,
)
from cardgauge.accounts.family import Family, compute_families
from cardgauge.auths.feed import AuthFeed
from cardgauge.cards.crossref import (
    ACCOUNT,
    TOKEN,
    get_all_accounts,
    get_active_accounts,
    get_active_tokens_from_feeds,
)
from cardgauge.cards.jobs import (
    build_applications,
    build_cross_reference,
    build_statements,
    load_applications,
    load_cross_reference,
    load_statements,
    read_cross_reference,
)
from cardgauge.claims.queries import store_cases
from cardgauge.claims.totals import compute_claim_totals, filter_by_reported_date
from cardgauge.functions.expressions import to_select_exprs
from cardgauge.merchants.jobs import (
    get_or_train_gibberish_model,
    load_gibberish_scores,
    read_gibberish_scores,
)
from cardgauge.operators.cleaning import clean_strings
from cardgauge.operators.joins import join_one_to_one, lookup, union_all
from cardgauge.plans.run import Run, in_sequence, on_previous_run_day, in_parallel
from cardgauge.plans.trial import RUN_DAY, unique_database_name, create_trial_run
from cardgauge.run_days import previous_run_day, run_days_between

# The wide tables have hundreds of columns, so their queries return only these few from each family.
_WINDOW_OVERVIEW_COLUMNS = """sale_per_day_7d sale_amt_per_day_30d declined_cnt_30d inquiry_cnt_90d cvv2_fail_cnt_30d
    avs_fail_amt_90d high_risk_cnt_7d secure_attempt_amt_1d watched_amt_90d gibberish_cnt_90d world_cnt_share_90d
    online_cnt_share_30d cross_border_amt_share_60d ticket_mean_30d ticket_std_30d entry_modes_30d mccs_90d
    top_mcc_90d top_mcc_amt_per_day_90d top_entry_30d entry_shift_30d top_country_1d sale_amt_per_day_std_30d
    new_merchant_amt_1d ticket_change_7d ticket_acceleration_30d""".split()
_LIFETIME_OVERVIEW_COLUMNS = """sales_cnt sales_amt sales_amt_std declined_cnt total_payment last_amt_1 last_amt_10 last_ts_1
    last_ts_10 last_vaa_1 last_r3_1 last_ems_1""".split()
_CONTEXT_OVERVIEW_COLUMNS = """passive_fail_30d phone_pass_7d link_pass_30d photo_fail_30d chg_address_30d chg_rush_card_7d
    chg_total_90d bin6_tnf_claims_30d bin6_non_tnf_claims_90d bin6_non_tnf_gross_amt_90d bin6_auth_1d
    bin6_auth_amt_30d""".split()
_ACCOUNT_OVERVIEW_COLUMNS = """customer_ids tokens card_network open_date balance utilization original_credit_limit sales_cnt
    sales_amt sales_amt_std non_tnf_claims last_amt_1 last_ts_10 sale_per_day_7d declined_cnt_30d inquiry_cnt_60d
    inquiry_cnt_90d cvv2_fail_cnt_30d high_risk_cnt_7d watched_amt_90d gibberish_cnt_90d world_cnt_share_90d
    online_cnt_share_30d ticket_std_30d mccs_90d top_mcc_amt_per_day_90d top_entry_30d top_country_1d
    sale_amt_per_day_std_30d new_merchant_amt_1d ticket_change_7d passive_fail_30d chg_total_90d
    bin6_non_tnf_claims_90d bin6_auth_amt_30d cust_total_loss_amt cust_same_day_flag sale_per_day_life
    sale_amt_per_day_life rule_score""".split()


def account_auths(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return all authorisations loaded before the run day, joined to active accounts by token."""
    run = create_trial_run(spark, data_dir, run_day)
    return join_wide_auths_to_accounts(
        AuthFeed.of(run).authorisations(loaded_before=run.day),
        _read_active_tokens(run),
        run.day,
    )


def account_auth_velocity(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute purchase, decline and inquiry velocity per account."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.VELOCITY
    )


def account_verification_failures(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Aggregate failed security-code (CVV2) and address (AVS) checks per account."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.VERIFICATION_FAILURES
    )


def account_high_risk_activity(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Aggregate recent crypto and other high-risk purchases and authenticated online attempts per account."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.HIGH_RISK_ACTIVITY
    )


def account_watched_merchant(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Aggregate each account's authorisations at the watched subscription merchant."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.WATCHED_MERCHANT
    )


def account_gibberish_activity(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Aggregate each account's authorisations at merchants whose names look like random letters."""
    run = create_trial_run(spark, data_dir, run_day)
    load_gibberish_scores(run)
    return compute_window_attributes(run, activity.GIBBERISH_ACTIVITY)


def account_share_ratios(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute the world-tier, online and cross-border shares of each account's authorisations."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.SHARE_RATIOS
    )


def account_ticket_stats(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute the mean and standard deviation of each account's approved amounts."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.TICKET_STATS
    )


def account_daily_volatility(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute the standard deviation of each account's daily purchase count and spend, including inactive days."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.DAILY_VOLATILITY
    )


def account_spend_trends(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compare each account's recent mean purchase amount with its 90-day mean and with the preceding period."""
    return compute_window_attributes(
        create_trial_run(spark, data_dir, run_day), activity.SPEND_TRENDS
    )


def compute_window_attributes(run: Run, *families: Family) -> DataFrame:
    """Compute the attributes of ``families`` for every active account that has ever had an authorisation."""
    auths = select_recent_auths(AuthFeed.of(run), run.day, families)
    if activity.WATCHED_MERCHANT in families:
        auths = flag_watched_merchant(auths, run.config.needed("watched_merchant"))
    if activity.GIBBERISH_ACTIVITY in families:
        auths = flag_gibberish_merchants(auths, read_gibberish_scores(run))
    return compute_families(
        join_to_accounts(auths, _read_active_tokens(run), run.day), families
    )


def _read_active_tokens(run: Run) -> DataFrame:
    return get_active_tokens_from_feeds(
        run.feed("card_accounts"), run.feed("card_tokens")
    )


def _read_overview(run: Run, table: str, columns: list[str]) -> DataFrame:
    return run.stored(table, dated=True).selectExpr(ACCOUNT, *columns, "as_of_date")
