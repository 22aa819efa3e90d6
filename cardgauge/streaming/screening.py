"""Score each customer's incoming authorisations against their 30-day spending profile."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.cards.crossref import CUSTOMER, TOKEN
from cardgauge.functions.codes import PROFILE_TRANCODES
from cardgauge.functions.expressions import (
    to_select_exprs,
    day_literal,
    to_named_columns,
    is_in,
)
from cardgauge.functions.money import safe_divide
from cardgauge.operators.joins import lookup
from cardgauge.streaming.auths import new_auths

KEY = (CUSTOMER, "tran_date")

_PROFILE_STRUCT_SQL = "struct(as_of_date AS day, amt_mean_30d, amt_std_30d, daily_cnt_mean_30d, daily_cnt_std_30d) AS profile"
_MERGE_AGGREGATES = {
    "tran_cnt": "sum(tran_cnt)",
    "max_amt": "max(max_amt)",
    "profile": "max(profile)",
}
_SCORE_EXPRESSIONS = {
    "amt_score": safe_divide("max_amt - profile.amt_mean_30d", "profile.amt_std_30d"),
    "cnt_score": safe_divide(
        "tran_cnt - profile.daily_cnt_mean_30d", "profile.daily_cnt_std_30d"
    ),
}


def select_auths_to_screen(raw_auths: DataFrame) -> DataFrame:
    """Return deduplicated authorisations with a profiled transaction code and a non-null token, date and amount."""
    columns = [TOKEN, "tran_date", "tran_amount"]
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return new_auths(
        raw_auths,
        columns,
        where=f"{is_in('trancode', PROFILE_TRANCODES)} AND {not_null_filter}",
    )


def get_effective_profile_days(
    auths: DataFrame, stored_days: Sequence[date]
) -> Sequence[date]:
    """Return the profile dates effective for any of ``auths``, falling back to the earliest stored date.

    ``stored_days`` must be sorted. Two-digit years limit the dates collected to the driver to 36,525.
    """
    insertion_points = {
        bisect_right(stored_days, day)
        for day in auths.agg(F.collect_set("tran_date")).first()[0]
    }
    return [
        stored_days[index - 1] for index in sorted(insertion_points) if index
    ] or stored_days[:1]


def compute_customer_increments(
    auths: DataFrame, profiles: DataFrame, profile_days: Sequence[date]
) -> DataFrame:
    """Compute a batch's daily customer increments, using the latest of ``profile_days`` as of each transaction date.

    Each date has one row per card and cardholder. Aggregating before the join limits hot-card skew.
    """
    when_clauses = " ".join(
        f"WHEN tran_date >= {day} THEN {day}"
        for day in map(day_literal, sorted(profile_days)[::-1])
    )
    daily_card_stats = auths.groupBy(TOKEN, "tran_date").agg(
        *to_named_columns({"tran_cnt": "count(*)", "max_amt": "max(tran_amount)"})
    )
    with_profile_date = daily_card_stats.selectExpr(
        "*", f"CASE {when_clauses} END AS as_of_date"
    )
    joined = lookup(
        with_profile_date,
        profiles.selectExpr("as_of_date", TOKEN, CUSTOMER, _PROFILE_STRUCT_SQL),
        ["as_of_date", TOKEN],
    )
    return joined.distinct().select(*KEY, *_MERGE_AGGREGATES)


def updated_scores(current: DataFrame, additions: DataFrame) -> DataFrame:
    """Return updated aggregates and scores for the (customer, date) keys in ``additions``."""
    affected_rows = lookup(current, additions.select(*KEY).distinct(), KEY, "semi")
    return with_scores(
        affected_rows.select(additions.columns)
        .union(additions)
        .groupBy(*KEY)
        .agg(*to_named_columns(_MERGE_AGGREGATES))
    )


def with_scores(daily_stats: DataFrame) -> DataFrame:
    """Add z-scores for the maximum amount and the transaction count, relative to the profile."""
    return daily_stats.selectExpr(
        *KEY,
        "profile.day AS profile_day",
        "tran_cnt",
        "max_amt",
        *to_select_exprs(_SCORE_EXPRESSIONS),
        "profile",
    )
