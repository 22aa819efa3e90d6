"""Streaming aggregations over the authorisation feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardgauge.accounts import lifetime
from cardgauge.auths.feed import IS_DECIDED, IS_DECLINED, clean_auths
from cardgauge.cards.crossref import ACCOUNT, TOKEN
from cardgauge.functions.expressions import (
    to_select_exprs,
    to_named_columns,
    sum_columns,
)
from cardgauge.functions.money import cents, from_cents
from cardgauge.operators.joins import lookup
from cardgauge.operators.repeats import deduplicate_by_key

LAST_AUTH = "last_auth_ts"


def new_auths(raw_auths: DataFrame, columns: Sequence[str], where: str) -> DataFrame:
    """Filter authorisations by ``where``, deduplicate them by auth_id and return ``columns``.

    Duplicates can arrive arbitrarily late, so the state store retains every 16-byte auth_id and nothing else.
    """
    return deduplicate_by_key(
        clean_auths(raw_auths).where(where).select("auth_id", *columns), ["auth_id"]
    ).drop("auth_id")


def merchant_daily_totals(raw_auths: DataFrame) -> DataFrame:
    """Aggregate authorisation and decline counts and amounts by merchant and transaction date."""
    auths = new_auths(
        raw_auths,
        ["merchant_id", "tran_date", "outcome", "tran_amount"],
        where=f"{IS_DECIDED} AND merchant_id IS NOT NULL AND tran_date IS NOT NULL",
    )
    agg_exprs = {
        "auth_cnt": "count(*)",
        "declined_cnt": f"count_if({IS_DECLINED})",
        "auth_amt": from_cents(f"sum({cents('tran_amount')})"),
        "declined_amt": from_cents(
            f"sum(if({IS_DECLINED}, {cents('tran_amount')}, NULL))"
        ),
    }
    return auths.groupBy("merchant_id", "tran_date").agg(*to_named_columns(agg_exprs))


def card_auths(raw_auths: DataFrame) -> DataFrame:
    """Select the columns ``account_additions`` needs from deduplicated authorisations with a non-null token."""
    return new_auths(
        raw_auths,
        [TOKEN, "tran_ts", *lifetime.TOTALS_READ],
        where=f"{TOKEN} IS NOT NULL",
    )


def account_additions(auths: DataFrame, live_tokens: DataFrame) -> DataFrame:
    """Compute a batch's account increments, one row per card. Aggregating before the join limits hot-card skew."""
    agg_exprs = lifetime.MOMENTS | {
        LAST_AUTH: f"max(tran_ts) FILTER (WHERE {IS_DECIDED})"
    }
    return lookup(
        auths.groupBy(TOKEN).agg(*to_named_columns(agg_exprs)), live_tokens, TOKEN
    ).select(ACCOUNT, *agg_exprs)


def updated_accounts(current: DataFrame, additions: DataFrame) -> DataFrame:
    """Return updated totals and their underlying moments for the accounts in ``additions``."""
    affected_accounts = lookup(
        current, additions.select(ACCOUNT).distinct(), ACCOUNT, "semi"
    )
    return aggregate_account_totals(
        affected_accounts.selectExpr(ACCOUNT, "moments.*", LAST_AUTH).unionByName(
            additions
        )
    )


def aggregate_account_totals(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per account, in the stored table's schema."""
    moments = partial_aggs.groupBy(ACCOUNT).agg(
        *sum_columns(lifetime.MOMENTS),
        *to_named_columns({LAST_AUTH: f"max({LAST_AUTH})"}),
    )
    state_exprs = {
        LAST_AUTH: LAST_AUTH,
        "moments": f"struct({', '.join(lifetime.MOMENTS)})",
    }
    return moments.selectExpr(ACCOUNT, *to_select_exprs(lifetime.TOTALS | state_exprs))
