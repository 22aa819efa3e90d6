"""Distinct card counts per merchant and amount percentiles per category, computed from mergeable sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.auths.feed import IS_APPROVED, IS_DECIDED, AuthSource
from cardgauge.cards.crossref import TOKEN
from cardgauge.functions.expressions import age_in_days, to_named_columns
from cardgauge.functions.windows import LOOK_BACK_DAYS, per_window
from cardgauge.run_days import days_before

# 2^14 registers give a standard error of 0.8%; small merchants use sparse sketches, which are nearly exact.
SKETCH_PRECISION = 14

# Limits the rank error of a percentile to 1/10,000 of the row count.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)


def build_card_sketches(raw_auths: DataFrame, run_day: date) -> DataFrame:
    """Build an HLL sketch of cards per merchant and date, for the dates needed by windows from ``run_day`` onwards.

    Adding a card to a sketch is idempotent, so resent rows do not need to be deduplicated first.
    """
    return (
        raw_auths.where(
            f"{IS_DECIDED} AND {age_in_days(run_day, 'tran_date')} <= {LOOK_BACK_DAYS}"
        )
        .dropna(subset=["merchant_id", TOKEN])
        .groupBy("merchant_id", "tran_date")
        .agg(F.hll_sketch_agg(TOKEN, SKETCH_PRECISION).alias("cards"))
    )


def estimate_distinct_cards(sketches: DataFrame, run_day: date) -> DataFrame:
    """Return each merchant's approximate distinct card count per window and exact number of active days."""
    estimates = per_window(
        "cards",
        lambda days: f"coalesce(hll_sketch_estimate(hll_union_agg(cards) FILTER (WHERE age <= {days})), 0)",
    )
    return (
        sketches.where(
            F.col("tran_date").between(
                days_before(run_day, LOOK_BACK_DAYS), days_before(run_day, 1)
            )
        )
        .selectExpr(
            "merchant_id", "cards", f"{age_in_days(run_day, 'tran_date')} AS age"
        )
        .groupBy("merchant_id")
        .agg(
            *to_named_columns(
                estimates | {"active_days": "bigint(size(collect_set(age)))"}
            )
        )
    )


def amount_percentiles(feed: AuthSource) -> DataFrame:
    """Return the count and approximate percentiles of approved amounts per merchant category."""
    approved = feed.authorisations(
        ["mcc", "tran_amount"], where=f"{IS_APPROVED} AND tran_amount IS NOT NULL"
    )
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(
        F.col("tran_amount").cast("double"), fractions, PERCENTILE_ACCURACY
    )
    return (
        approved.groupBy("mcc")
        .agg(F.expr("count(*) AS auth_cnt"), estimates.alias("amounts"))
        .selectExpr(
            "mcc",
            "auth_cnt",
            *(f"amounts[{i}] AS amt_p{pct}" for i, pct in enumerate(PERCENTILES)),
        )
    )
