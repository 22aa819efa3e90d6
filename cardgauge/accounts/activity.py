"""Attributes derived from sums over time windows: counts, amounts, shares, means and standard deviations."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cardgauge.accounts.family import Family, merge_mappings
from cardgauge.auths.feed import (
    IS_APPROVED,
    IS_DECIDED,
    IS_DECLINED,
    is_verification_failure,
)
from cardgauge.cards.crossref import ACCOUNT
from cardgauge.functions.codes import (
    CRYPTO_CONDITION,
    HOME_COUNTRY,
    ONLINE_ENTRY_MODE,
    WORLD_TIER,
)
from cardgauge.functions.expressions import (
    to_select_exprs,
    to_named_columns,
    sum_columns,
)
from cardgauge.functions.money import (
    amount_stddev,
    count_stddev,
    mean_amount,
    safe_divide,
    square_parts,
    squared_count,
)
from cardgauge.functions.windows import (
    LOOK_BACK_DAYS,
    WINDOWS,
    amounts,
    counts,
    per_window,
    total,
)

VELOCITY_WINDOWS = (1, 2, 7, 30, 60, 90)
VOLATILITY_WINDOWS = (30, 60, 90)

# Every window and comparison period ends at one of these ages.
_AGE_BUCKET_BOUNDS = (1, 2, 7, 14, 30, 60, 90)

# Spark's whole-stage codegen is limited to 100 columns, and an attribute may need two.
_ATTRIBUTES_PER_LOOP = 50

_SPEND_SQUARES = square_parts("spend_squares", "sale_cents")
_DAILY_SQUARES = _SPEND_SQUARES | {"tickets_squared": squared_count("tickets")}


def sum_measures(auths: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Compute the attributes of ``families`` by summing their measures over time windows.

    When there are many attributes, the few measures are pre-aggregated by age bucket, so the
    wide aggregation processes at most eight rows per account.
    """
    measures = merge_mappings(family.measures for family in families)
    attributes = merge_mappings(family.attributes for family in families)
    if len(attributes) > _ATTRIBUTES_PER_LOOP:
        when_clauses = " ".join(
            f"WHEN age <= {bound} THEN {bound}" for bound in _AGE_BUCKET_BOUNDS
        )
        measures_df = _aggregate_by_age(auths, f"CASE {when_clauses} END", measures)
    else:
        measures_df = auths.selectExpr(ACCOUNT, "age", *to_select_exprs(measures))
    return measures_df.groupBy(ACCOUNT).agg(*to_named_columns(attributes))


def sum_days(auths: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Compute the attributes of ``families`` from daily measure totals and their ``_DAILY_SQUARES``."""
    measures = merge_mappings(family.measures for family in families)
    daily_totals = _aggregate_by_age(
        auths, f"if(age BETWEEN 1 AND {LOOK_BACK_DAYS}, age, NULL)", measures
    )
    with_squares = daily_totals.selectExpr("*", *to_select_exprs(_DAILY_SQUARES))
    return with_squares.groupBy(ACCOUNT).agg(
        *to_named_columns(merge_mappings(family.attributes for family in families))
    )


def _aggregate_by_age(
    auths: DataFrame, age_expr: str, measures: Mapping[str, str]
) -> DataFrame:
    """Sum ``measures`` by account and ``age_expr``, whose low cardinality makes it safe to repartition by account."""
    measures_df = auths.selectExpr(
        ACCOUNT, f"{age_expr} AS age", *to_select_exprs(measures)
    )
    return (
        measures_df.groupBy(ACCOUNT, "age")
        .agg(*sum_columns(measures))
        .repartition(ACCOUNT)
    )


def _count_and_amount_measures(name: str, condition: str) -> dict[str, str]:
    """Return the count and amount (in cents) measures for authorisations matching ``condition``."""
    return {
        name: f"if({condition}, 1, 0)",
        f"{name}_cents": f"if({condition}, cents, NULL)",
    }


def _count_attributes(name: str, windows: Sequence[int]) -> dict[str, str]:
    return counts(f"{name}_cnt", name, windows)


def _amount_attributes(name: str, windows: Sequence[int]) -> dict[str, str]:
    return amounts(f"{name}_amt", f"{name}_cents", windows)


# A ticket is an approved authorisation with a non-null amount.
_SALES_MEASURES = _count_and_amount_measures("sale", IS_APPROVED) | {
    "tickets": f"if({IS_APPROVED} AND cents IS NOT NULL, 1, 0)"
}

VELOCITY = Family(
    sum_measures,
    reads=("outcome",),
    measures=_SALES_MEASURES
    | _count_and_amount_measures("declined", IS_DECLINED)
    | _count_and_amount_measures("inquiry", "outcome = 'inquiry'"),
    attributes=per_window(
        "sale_per_day", lambda days: f"{total('sale', days)} / {days}"
    )
    | per_window(
        "sale_amt_per_day",
        lambda days: mean_amount(str(days), total("sale_cents", days)),
    )
    | _count_attributes("declined", VELOCITY_WINDOWS)
    | _count_attributes("inquiry", VELOCITY_WINDOWS),
)

VERIFICATION_FAILURES = Family(
    sum_measures,
    reads=("cvv2_outcome", "avs_outcome"),
    marks={
        "cvv2_failed": is_verification_failure("cvv2_outcome"),
        "avs_failed": is_verification_failure("avs_outcome"),
    },
    measures=_count_and_amount_measures("cvv2_fail", "cvv2_failed")
    | _count_and_amount_measures("avs_fail", "avs_failed"),
    attributes=merge_mappings(
        builder(kind, VELOCITY_WINDOWS)
        for builder in (_count_attributes, _amount_attributes)
        for kind in ("cvv2_fail", "avs_fail")
    ),
)

# Online authentication codes: _SECURE_ATTEMPT matches attempted checks, _SECURE completed or attempted ones.
_SECURE_ATTEMPT = "aav_ctrl RLIKE '(?i)^(H|KC|KE)' OR ecom_ind = '06'"
_SECURE = "ucaf_cd IN ('211', '212') OR ecom_ind IN ('05', '06')"

HIGH_RISK_ACTIVITY = Family(
    sum_measures,
    reads=("special_cond", "aav_ctrl", "ecom_ind", "ucaf_cd", "country_cd"),
    marks={
        "is_crypto": f"special_cond = '{CRYPTO_CONDITION}'",
        "is_high_risk": "special_cond IS NOT NULL",
        "is_secure_attempt": _SECURE_ATTEMPT,
        "is_secure_home": f"country_cd = '{HOME_COUNTRY}' AND ({_SECURE})",
    },
    measures=merge_mappings(
        _count_and_amount_measures(kind, f"is_{kind}")
        for kind in ("crypto", "high_risk", "secure_attempt", "secure_home")
    ),
    attributes=_count_attributes("crypto", (1, 7))
    | _count_attributes("high_risk", (1, 7))
    | _amount_attributes("crypto", (1, 7))
    | merge_mappings(
        builder(kind, (1,))
        for builder in (_count_attributes, _amount_attributes)
        for kind in ("secure_attempt", "secure_home")
    ),
    horizon=7,
)

# Requires the is_watched column added by accounts.auths.flag_watched_merchant.
WATCHED_MERCHANT = Family(
    sum_measures,
    reads=("outcome", "merchant_name"),
    measures=_count_and_amount_measures("watched", f"is_watched AND {IS_DECIDED}"),
    attributes=_count_attributes("watched", WINDOWS)
    | _amount_attributes("watched", WINDOWS),
)

# Requires the is_gibberish column added by accounts.auths.flag_gibberish_merchants.
GIBBERISH_ACTIVITY = Family(
    sum_measures,
    reads=("merchant_name",),
    measures=_count_and_amount_measures("gibberish", "is_gibberish"),
    attributes=_count_attributes("gibberish", VELOCITY_WINDOWS)
    | _amount_attributes("gibberish", VELOCITY_WINDOWS),
)

_SHARE_CONDITIONS = {
    "world": "is_world",
    "online": f"entry_mode = '{ONLINE_ENTRY_MODE}'",
    "cross_border": f"country_cd != '{HOME_COUNTRY}'",
}


def _share(part: str, whole: str, days: int) -> str:
    return safe_divide(total(part, days), total(whole, days))


SHARE_RATIOS = Family(
    sum_measures,
    reads=("outcome", "card_tier", "entry_mode", "country_cd"),
    marks={"is_world": f"card_tier = '{WORLD_TIER}'"},
    measures=_count_and_amount_measures("decided", IS_DECIDED)
    | merge_mappings(
        _count_and_amount_measures(kind, f"{IS_DECIDED} AND {condition}")
        for kind, condition in _SHARE_CONDITIONS.items()
    ),
    attributes=merge_mappings(
        per_window(f"{kind}_cnt_share", partial(_share, kind, "decided"))
        | per_window(
            f"{kind}_amt_share", partial(_share, f"{kind}_cents", "decided_cents")
        )
        for kind in _SHARE_CONDITIONS
    ),
)


def _ticket_mean(days: int, youngest: int | None = None) -> str:
    return mean_amount(
        total("tickets", days, youngest), total("sale_cents", days, youngest)
    )


_TICKET_SQUARES = square_parts("ticket_squares", _SALES_MEASURES["sale_cents"])


def _ticket_stddev(days: int) -> str:
    return amount_stddev(
        *(
            total(measure, days)
            for measure in ("tickets", "sale_cents", *_TICKET_SQUARES)
        )
    )


TICKET_STATS = Family(
    sum_measures,
    reads=("outcome",),
    measures=_SALES_MEASURES | _TICKET_SQUARES,
    attributes=per_window("ticket_mean", _ticket_mean)
    | per_window("ticket_std", _ticket_stddev),
)


def _ticket_change(days: int) -> str:
    """Return SQL for the ratio of the recent mean to the baseline mean, or 0 if the account stopped buying."""
    recent = _ticket_mean(days)
    baseline = _ticket_mean(LOOK_BACK_DAYS)
    return (
        f"if({recent} IS NULL AND {baseline} > 0, 0D, {safe_divide(recent, baseline)})"
    )


def _ticket_acceleration(days: int) -> str:
    """Return SQL for the window's mean minus the previous equal-length window's, or whichever is non-null."""
    recent = _ticket_mean(days)
    previous = _ticket_mean(2 * days, youngest=days + 1)
    return f"coalesce({recent} - {previous}, {recent}, {previous})"


SPEND_TRENDS = Family(
    sum_measures,
    reads=("outcome",),
    measures=_SALES_MEASURES,
    attributes=per_window("ticket_change", _ticket_change, (1, 7, 30))
    | per_window("ticket_acceleration", _ticket_acceleration, (7, 30)),
)


def _daily_count_stddev(days: int) -> str:
    """Return SQL for the stddev of daily counts over all ``days``. Inactive days add zero, so they need no rows."""
    stddev = count_stddev(
        str(days), total("tickets", days), total("tickets_squared", days)
    )
    return f"if({total('tickets', days)} > 0, {stddev}, NULL)"


def _daily_spend_stddev(days: int) -> str:
    stddev = amount_stddev(
        str(days),
        *(total(measure, days) for measure in ("sale_cents", *_SPEND_SQUARES)),
    )
    return f"if({total('tickets', days)} > 0, {stddev}, NULL)"


DAILY_VOLATILITY = Family(
    sum_days,
    reads=("outcome",),
    measures={name: _SALES_MEASURES[name] for name in ("tickets", "sale_cents")},
    attributes=per_window("sale_per_day_std", _daily_count_stddev, VOLATILITY_WINDOWS)
    | per_window("sale_amt_per_day_std", _daily_spend_stddev, VOLATILITY_WINDOWS),
)
