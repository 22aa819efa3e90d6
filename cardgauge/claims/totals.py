"""Claim counts and amounts per account, card prefix and customer.

The case table repeats a case for each card, cardholder and queue, so every aggregation first
deduplicates it to one row per key and case.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardgauge.cards.crossref import ACCOUNT, CUSTOMER, IS_REAL_ACCOUNT
from cardgauge.cards.vault import with_card_prefix
from cardgauge.claims.cases import CASE
from cardgauge.functions import windows
from cardgauge.functions.codes import LOSS_TYPES
from cardgauge.functions.expressions import (
    age_in_days,
    day_literal,
    to_named_columns,
    is_in,
)
from cardgauge.functions.money import cents, from_cents

CLAIM_TYPES = {name: is_in("loss_type_cd", codes) for name, codes in LOSS_TYPES.items()}
CLAIM_TYPES["non_tnf"] = f"NOT {CLAIM_TYPES['tnf']}"

_TYPES_WITH_AMOUNTS = ("tnf", "non_tnf")

# Case amounts are stored as doubles, so the largest 18-digit value rounds up to 19 digits.
_AMOUNT_PRECISION = 19

CLAIM_COUNTS = {
    f"{name}_claims": f"count_if({condition})"
    for name, condition in CLAIM_TYPES.items()
}
CLAIM_AMOUNTS = {
    f"{name}_{amount}_amt": from_cents(
        f"sum({amount}_cents) FILTER (WHERE {CLAIM_TYPES[name]})"
    )
    for name in _TYPES_WITH_AMOUNTS
    for amount in ("gross", "net")
}


def filter_by_reported_date(
    cases: DataFrame, before: date, since: date | None = None
) -> DataFrame:
    """Filter to cases reported earlier than ``before`` and, if given, on or after ``since``."""
    reported_cases = cases.where(f"reported_date < {day_literal(before)}")
    return (
        reported_cases
        if since is None
        else reported_cases.where(f"reported_date >= {day_literal(since)}")
    )


def deduplicate_cases(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``keys`` value and case, with its loss type, reported date and amounts in cents."""
    return cases.selectExpr(
        *keys,
        CASE,
        "loss_type_cd",
        "reported_date",
        f"{cents('gross_fraud_amt', _AMOUNT_PRECISION)} AS gross_cents",
        f"{cents('net_fraud_amt', _AMOUNT_PRECISION)} AS net_cents",
    ).distinct()


def compute_claim_totals(cases: DataFrame) -> DataFrame:
    """Compute per-account case counts by loss type, and gross and net amounts for true-name and other fraud."""
    unique_cases = deduplicate_cases(cases.dropna(subset=ACCOUNT), [ACCOUNT])
    return unique_cases.groupBy(ACCOUNT).agg(
        *to_named_columns(CLAIM_COUNTS | CLAIM_AMOUNTS)
    )


def compute_prefix_claim_windows(
    cases: DataFrame, tokens: DataFrame, run_day: date
) -> DataFrame:
    """Compute true-name and other fraud case counts and gross amounts per six-digit card prefix and time window."""
    unique_cases = deduplicate_cases(
        with_card_prefix(filter_by_reported_date(cases, run_day), tokens, 6), ["bin6"]
    )
    count_aggs, amount_aggs = {}, {}
    for name in _TYPES_WITH_AMOUNTS:
        count_aggs |= windows.counts(f"bin6_{name}_claims", f"int({CLAIM_TYPES[name]})")
        amount_aggs |= windows.amounts(
            f"bin6_{name}_gross_amt", f"if({CLAIM_TYPES[name]}, gross_cents, NULL)"
        )
    cases_with_age = unique_cases.selectExpr(
        "*", f"{age_in_days(run_day, 'reported_date')} AS age"
    )
    return cases_with_age.groupBy("bin6").agg(
        *to_named_columns(count_aggs | amount_aggs)
    )


def find_same_day_claims(cases: DataFrame, run_day: date) -> DataFrame:
    """Find the days on which a customer reported fraud on two or more accounts, an indicator of identity theft."""
    reported_cases = filter_by_reported_date(cases, run_day).where(
        f"{CUSTOMER} IS NOT NULL AND {IS_REAL_ACCOUNT}"
    )
    group_keys = [CUSTOMER, "reported_date"]
    account_counts = (
        reported_cases.select(*group_keys, ACCOUNT)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            *to_named_columns(
                {
                    "account_cnt": "count(*)",
                    "accounts": f"sort_array(collect_list({ACCOUNT}))",
                }
            )
        )
        .where("account_cnt >= 2")
    )
    case_totals = (
        deduplicate_cases(reported_cases, [CUSTOMER])
        .groupBy(*group_keys)
        .agg(
            *to_named_columns(
                {"case_cnt": "count(*)", "gross_amt": from_cents("sum(gross_cents)")}
            )
        )
    )
    return account_counts.join(case_totals, group_keys).select(
        *group_keys, "account_cnt", "case_cnt", "accounts", "gross_amt"
    )
