"""Transaction-level fraud scoring of approved authorisations, with disputed charges as labels.

Features come from the approval's own fields and from account and merchant history known before
its transaction date. Data loaded or reported later never leaks into a feature, so holdout accuracy
reflects how the model would have performed in production.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardgauge.auths.feed import (
    IS_APPROVED,
    IS_DECLINED,
    AuthSource,
    is_verification_failure,
)
from cardgauge.cards.crossref import ACCOUNT, IS_REAL_ACCOUNT, TOKEN
from cardgauge.claims.cases import CASE
from cardgauge.claims.investigations import MATCH_REACH
from cardgauge.claims.totals import deduplicate_cases, filter_by_reported_date
from cardgauge.functions.codes import HOME_COUNTRY, ONLINE_ENTRY_MODE
from cardgauge.functions.expressions import (
    age_in_days,
    to_select_exprs,
    to_named_columns,
    sum_columns,
)
from cardgauge.functions.money import cents, from_cents, mean_amount, safe_divide
from cardgauge.models.logistic import fit_logistic_regression
from cardgauge.operators.joins import lookup, union_all
from cardgauge.operators.sieve import split_candidate_matches
from cardgauge.sources.scratch import stage

LOOKBACK_DAYS = 30
L2_PENALTY = 0.00005

# Most fraud is reported within two weeks, so more recent approvals have no reliable label yet.
# The preceding 30 days are the holdout set, and everything older is the training set.
LABEL_MATURITY_DAYS = 14
HOLDOUT_DAYS = 30

REVIEW_THRESHOLDS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)

_UPSTREAM_SCORES = ("vaa_score", "r3_score", "ems_score")
_CODE_COLUMNS = (
    "entry_mode",
    "country_cd",
    "special_cond",
    "cvv2_outcome",
    "avs_outcome",
)
_INPUT_COLUMNS = (
    TOKEN,
    "tran_date",
    "tran_ts",
    "outcome",
    "tran_amount",
    "merchant_id",
    *_CODE_COLUMNS,
    *_UPSTREAM_SCORES,
)
_LOOKBACK_METRICS = ("sales", "declines", "spend", "claims")

# These flags replace the raw code columns before the first join.
_CODE_FLAGS = {
    "is_online": f"entry_mode = '{ONLINE_ENTRY_MODE}'",
    "is_abroad": f"country_cd != '{HOME_COUNTRY}'",
    "is_high_risk": "special_cond IS NOT NULL",
    "cvv2_failed": is_verification_failure("cvv2_outcome"),
    "avs_failed": is_verification_failure("avs_outcome"),
}

FEATURES = {
    "log_amount": "log1p(abs(double(tran_amount)))",
    "is_refund": "tran_amount < 0",
    **{name: name for name in _CODE_FLAGS},
    **{f"{score}_value": score for score in _UPSTREAM_SCORES},
    **{f"{score}_missing": f"{score} IS NULL" for score in _UPSTREAM_SCORES},
    **{
        f"{side}_{name}": expression.format(side=side)
        for side in ("account", "merchant")
        for name, expression in {
            "activity": "log1p({side}_sales)",
            "decline_rate": "{side}_declines / ({side}_sales + {side}_declines + 1)",
            "claim_rate": "{side}_claims / ({side}_sales + {side}_claims + 10)",
            "amount_excess": f"log1p(abs(double(tran_amount))) - log1p({mean_amount('{side}_sales', '{side}_spend')})",
        }.items()
    },
}


def score_approvals(
    feed: AuthSource,
    xref: DataFrame,
    cases: DataFrame,
    charges: DataFrame,
    run_day: date,
) -> DataFrame:
    """Return every approval loaded before the run day with its ``fraud_probability``, label and ``period``."""
    examples = build_labelled_examples(feed, xref, cases, charges, run_day)
    training_df = examples.where("period = 'training'")
    probability = fit_logistic_regression(
        training_df, list(FEATURES), "is_disputed", L2_PENALTY, standardize=True
    )
    output_columns = (
        TOKEN,
        ACCOUNT,
        "merchant_id",
        "tran_date",
        "tran_ts",
        "tran_amount",
        "period",
        "is_disputed",
    )
    return examples.select(*output_columns, probability.alias("fraud_probability"))


def build_labelled_examples(
    feed: AuthSource,
    xref: DataFrame,
    cases: DataFrame,
    charges: DataFrame,
    run_day: date,
) -> DataFrame:
    """Build one labelled row per approval with all ``FEATURES``; features that cannot be computed default to 0.

    The result is cheap to reuse because the underlying counts, which are smaller than the features, are staged.
    """
    token_accounts = (
        xref.where(IS_REAL_ACCOUNT).groupBy(TOKEN).agg(F.min(ACCOUNT).alias(ACCOUNT))
    )
    flag_exprs = {
        name: f"coalesce({condition}, false)" for name, condition in _CODE_FLAGS.items()
    }
    flagged_df = (
        feed.authorisations(_INPUT_COLUMNS, loaded_before=run_day)
        .selectExpr("*", *to_select_exprs(flag_exprs))
        .drop(*_CODE_COLUMNS)
    )
    auths = stage(lookup(flagged_df, token_accounts, TOKEN, "left"))
    known_cases = filter_by_reported_date(cases, run_day)
    known_charges = lookup(
        charges, deduplicate_cases(known_cases, []).select(CASE, "reported_date"), CASE
    )

    charge_keys = [TOKEN, "merchant_id", "tran_amount"]
    join_keys = [*charge_keys, "tran_date"]
    disputed_df = _explode_candidate_auth_dates(known_charges, join_keys)
    candidates_df, undisputed_df = split_candidate_matches(
        auths.where(IS_APPROVED), disputed_df, charge_keys
    )
    approvals = union_all(
        [lookup(candidates_df, disputed_df, join_keys, "left"), undisputed_df]
    )
    for side, key, claims in (
        ("account", ACCOUNT, known_cases),
        ("merchant", "merchant_id", known_charges),
    ):
        # Force a sort-merge join: Spark's size estimate assumes that a map holds a single entry.
        with_lookback = lookup(
            approvals,
            _build_lookback_totals(auths, claims, key, side).hint("merge"),
            key,
            "left",
        )
        with_totals = with_lookback.selectExpr(
            "*", "try_element_at(by_day, tran_date) AS totals"
        )
        approvals = with_totals.select(*approvals.columns, "totals.*")
    age_days = age_in_days(run_day, "tran_date")
    label_exprs = {
        "is_disputed": "disputed IS NOT NULL",
        "period": f"""CASE WHEN {age_days} > {LABEL_MATURITY_DAYS + HOLDOUT_DAYS} THEN 'training'
            WHEN {age_days} > {LABEL_MATURITY_DAYS} THEN 'held_out' ELSE 'unsettled' END""",
    }
    feature_exprs = {
        name: f"coalesce(double({expression}), 0)"
        for name, expression in FEATURES.items()
    }
    staged_df = stage(approvals.drop("outcome", "as_of_date"))
    return staged_df.selectExpr(
        *join_keys, ACCOUNT, "tran_ts", *to_select_exprs(label_exprs | feature_exprs)
    )


def review_curve(scored_df: DataFrame) -> DataFrame:
    """Compute review volume, fraud caught, precision and recall on the holdout set per probability threshold."""
    disputed_cents = f"if(is_disputed, {cents('tran_amount')}, NULL)"
    threshold_structs = ", ".join(
        f"""struct({threshold}D AS threshold,
            count_if(fraud_probability >= {threshold}) AS reviewed_cnt,
            count_if(fraud_probability >= {threshold} AND is_disputed) AS caught_cnt,
            {from_cents(f"sum({disputed_cents}) FILTER (WHERE fraud_probability >= {threshold})")} AS caught_amt)"""
        for threshold in REVIEW_THRESHOLDS
    )
    agg_exprs = {
        "thresholds": f"array({threshold_structs})",
        "approvals": "count(*)",
        "frauds": "count_if(is_disputed)",
    }
    return (
        scored_df.where("period = 'held_out'")
        .agg(*to_named_columns(agg_exprs))
        .selectExpr("inline(thresholds)", "approvals", "frauds")
        .selectExpr(
            "* EXCEPT (approvals, frauds)",
            f"{safe_divide('reviewed_cnt', 'approvals')} AS review_rate",
            f"{safe_divide('caught_cnt', 'reviewed_cnt')} AS review_precision",
            f"{safe_divide('caught_cnt', 'frauds')} AS review_recall",
        )
    )


def _build_lookback_totals(
    auths: DataFrame, claims: DataFrame, key: str, side: str
) -> DataFrame:
    """Build a ``by_day`` map per key, from each approval date to the totals that became known in the prior 30 days.

    The window runs over daily aggregates, so even a hot key has only one window row and one map entry per date.
    """
    spend = f"if({IS_APPROVED}, abs({cents('tran_amount')}), NULL)"
    metrics_row = f"greatest(tran_date, as_of_date), int({IS_APPROVED}), int({IS_DECLINED}), {spend}, 0"
    approval_date_row = f"if({IS_APPROVED}, tran_date, NULL), 0, 0, NULL, 1"
    # Both rows usually share a day and come from one scan, so partial aggregation combines them before the shuffle.
    activity = auths.selectExpr(
        key,
        f"stack(2, {metrics_row}, {approval_date_row}) AS (day, sales, declines, spend, wanted)",
    )
    claim_reports = (
        claims.selectExpr(key, "reported_date AS day", CASE)
        .distinct()
        .selectExpr(key, "day", "1 AS claims")
    )
    daily_groups = (
        union_all([activity, claim_reports])
        .dropna(subset=[key, "day"])
        .groupBy(key, "day")
    )
    lookback_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-LOOKBACK_DAYS, -1)
    )
    rolling_sums = [
        F.coalesce(F.sum(name).over(lookback_window), F.lit(0)).alias(f"{side}_{name}")
        for name in _LOOKBACK_METRICS
    ]
    return (
        daily_groups.agg(*sum_columns([*_LOOKBACK_METRICS, "wanted"]))
        .select(key, "day", "wanted", F.struct(*rolling_sums).alias("totals"))
        .where("wanted > 0")
        .groupBy(key)
        .agg(F.expr("map_from_entries(collect_list(struct(day, totals))) AS by_day"))
    )


def _explode_candidate_auth_dates(
    charges: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Explode each charge to one row per possible approval date, so that matching can use an equi-join."""
    charge_date = "date(transaction_dt)"
    candidates_df = charges.selectExpr(
        TOKEN,
        "merchant_id",
        "try_cast(transaction_amt AS DECIMAL(18, 2)) AS tran_amount",
        f"explode(sequence({charge_date} - {MATCH_REACH.days}, {charge_date} + {MATCH_REACH.days})) AS tran_date",
    )
    return candidates_df.selectExpr(*join_keys, "true AS disputed").distinct()
