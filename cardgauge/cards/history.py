"""SCD Type 2 history of card status and credit limit, derived from monthly statements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardgauge.cards.crossref import CARD, IS_OPEN, IS_WRITTEN_OFF
from cardgauge.functions.text import parse_as
from cardgauge.operators.cleaning import clean_strings


def extract_statement_cycles(statements: DataFrame) -> DataFrame:
    """Extract distinct status and limit records by card, ``cycle`` and ``file_month``, dropping undated statements."""
    return (
        clean_strings(statements)
        .selectExpr(
            CARD,
            f"{parse_as('billing_cycle_date', 'date')} AS cycle",
            "file_month",
            f"{parse_as('credit_limit_amt', 'double')} AS credit_limit",
            f"CASE WHEN {IS_OPEN} THEN 'open' WHEN {IS_WRITTEN_OFF} THEN 'written_off' ELSE 'closed' END AS status",
        )
        .dropna(subset=[CARD, "cycle"])
        .distinct()
    )


def build_validity_periods(cycles: DataFrame) -> DataFrame:
    """Collapse each card's consecutive cycles with the same status and limit into one validity period.

    ``valid_to`` is exclusive, and null for the current period. Multiple versions of a cycle are resolved
    by latest file month, then highest limit, then last status in alphabetical order.
    """
    latest_cycles = cycles.groupBy(CARD, "cycle").agg(
        F.max(F.struct("file_month", "credit_limit", "status")).alias("best")
    )
    attributes = F.struct("best.status", "best.credit_limit")
    card_window = Window.partitionBy(CARD).orderBy("cycle")
    period_starts = latest_cycles.withColumn(
        "continues", attributes.eqNullSafe(F.lag(attributes).over(card_window))
    ).where("NOT continues")
    valid_from = F.col("cycle").alias("valid_from")
    valid_to = F.lead("cycle").over(card_window).alias("valid_to")
    return period_starts.select(
        CARD, valid_from, valid_to, "best.status", "best.credit_limit"
    )


def filter_valid_on(history: DataFrame, as_of: date) -> DataFrame:
    """Return each card's period in effect on ``as_of``. Cards whose first cycle is later are excluded."""
    return history.where(
        (F.col("valid_from") <= as_of)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )
