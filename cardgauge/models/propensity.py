"""Model of each account's propensity to report fraud within 30 days, and a backtest of the rule score."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from cardgauge.accounts import activity
from cardgauge.accounts.auths import join_to_accounts, select_recent_auths
from cardgauge.accounts.family import compute_families
from cardgauge.accounts.score import SCORES
from cardgauge.auths.feed import AuthSource
from cardgauge.cards.crossref import ACCOUNT
from cardgauge.claims.totals import (
    compute_claim_totals,
    deduplicate_cases,
    filter_by_reported_date,
)
from cardgauge.functions.expressions import to_select_exprs, to_named_columns
from cardgauge.functions.money import from_cents, safe_divide
from cardgauge.models.logistic import fit_logistic_regression
from cardgauge.operators.joins import join_one_to_one
from cardgauge.run_days import days_before, previous_run_day
from cardgauge.sources.scratch import stage

OUTCOME_DAYS = 30

FEATURES = (
    "declined_cnt_30d",
    "inquiry_cnt_30d",
    "sale_per_day_30d",
    "cvv2_fail_cnt_30d",
    "non_tnf_claims",
)

L2_PENALTY = 0.005


def claim_propensity(
    feed: AuthSource, live_tokens: DataFrame, cases: DataFrame, run_day: date
) -> DataFrame:
    """Predict each active account's ``claim_probability``, training on the latest run day with a full outcome window."""
    training_day = previous_run_day(days_before(run_day, OUTCOME_DAYS))
    examples = join_one_to_one(
        _build_features(feed, live_tokens, cases, training_day),
        [get_claim_outcomes(cases, training_day)],
        ACCOUNT,
    ).selectExpr("*", "later_cases IS NOT NULL AS claimed")
    # The features are low-cardinality counts, so most accounts collapse into a few weighted rows.
    weighted_df = stage(examples.groupBy(*FEATURES, "claimed").count())
    probability = fit_logistic_regression(
        weighted_df, FEATURES, "claimed", L2_PENALTY, count="count"
    )
    return _build_features(feed, live_tokens, cases, run_day).select(
        ACCOUNT, probability.alias("claim_probability")
    )


def get_claim_outcomes(cases: DataFrame, start_day: date) -> DataFrame:
    """Return the case count and net cents per account for fraud reported in the 30 days from ``start_day``."""
    outcome_cases = filter_by_reported_date(
        cases, start_day + timedelta(days=OUTCOME_DAYS), since=start_day
    )
    agg_exprs = {"later_cases": "count(*)", "net_cents": "sum(net_cents)"}
    return (
        deduplicate_cases(outcome_cases, [ACCOUNT])
        .groupBy(ACCOUNT)
        .agg(*to_named_columns(agg_exprs))
    )


def backtest(scores: DataFrame, cases: DataFrame, scoring_day: date) -> DataFrame:
    """Compute account count, claimant count, net amount, claim rate and lift for every possible rule score."""
    score_structs = ", ".join(
        f"""struct({score} AS rule_score,
            count_if(rule_score = {score}) AS account_cnt,
            count(later_cases) FILTER (WHERE rule_score = {score}) AS claimed_cnt,
            {from_cents(f"sum(net_cents) FILTER (WHERE rule_score = {score})")} AS net_amt)"""
        for score in SCORES
    )
    claim_rate = safe_divide("claimed_cnt", "account_cnt")
    rate_exprs = {
        "claim_rate": claim_rate,
        "lift": safe_divide(claim_rate, "overall_rate"),
    }
    return (
        join_one_to_one(scores, [get_claim_outcomes(cases, scoring_day)], ACCOUNT)
        .agg(
            *to_named_columns(
                {
                    "scores": f"array({score_structs})",
                    "overall_rate": safe_divide("count(later_cases)", "count(*)"),
                }
            )
        )
        .selectExpr("inline(scores)", "overall_rate")
        .selectExpr("* EXCEPT (overall_rate)", *to_select_exprs(rate_exprs))
    )


def _build_features(
    feed: AuthSource, live_tokens: DataFrame, cases: DataFrame, run_day: date
) -> DataFrame:
    families = (activity.VELOCITY, activity.VERIFICATION_FAILURES)
    attributes = compute_families(
        join_to_accounts(
            select_recent_auths(feed, run_day, families), live_tokens, run_day
        ),
        families,
    )
    with_claims = join_one_to_one(
        attributes,
        [compute_claim_totals(filter_by_reported_date(cases, run_day))],
        ACCOUNT,
    )
    return with_claims.selectExpr(
        ACCOUNT,
        *to_select_exprs(
            {feature: f"log1p(coalesce({feature}, 0))" for feature in FEATURES}
        ),
    )
