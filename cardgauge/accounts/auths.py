"""Join authorisations to accounts to build the input for every attribute family."""

import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.accounts.family import Family
from cardgauge.auths.feed import AuthSource
from cardgauge.cards.crossref import ACCOUNT, TOKEN
from cardgauge.functions.expressions import age_in_days, day_literal
from cardgauge.functions.money import cents
from cardgauge.functions.text import pack_key, unpack_key
from cardgauge.merchants.gibberish import flagged_names
from cardgauge.operators.joins import lookup, union_all
from cardgauge.operators.sieve import split_candidate_matches
from cardgauge.run_days import days_before
from cardgauge.sources.scratch import stage

_CODE_COLUMNS = """outcome trancode country_cd entry_mode special_cond ecom_ind ucaf_cd card_tier cvv2_outcome
    avs_outcome aav_ctrl strategy mcc merchant_id""".split()


def join_to_accounts(
    auths: DataFrame, live_tokens: DataFrame, run_day: date
) -> DataFrame:
    """Join each authorisation to every active account with its token, and add its age as of ``run_day``."""
    joined = lookup(auths, live_tokens, TOKEN)
    return joined.selectExpr(
        ACCOUNT, f"{age_in_days(run_day, 'tran_date')} AS age", *auths.columns
    )


def join_wide_auths_to_accounts(
    auths: DataFrame, live_tokens: DataFrame, run_day: date
) -> DataFrame:
    """Apply ``join_to_accounts`` to full-width cleaned authorisations, which are expensive to shuffle.

    Rows that cannot match an active account are filtered out before the shuffle. The code columns are packed
    into one string for the join, since a two-byte code takes sixteen bytes as a separate column.
    """
    staged_tokens = stage(live_tokens)
    candidates, _ = split_candidate_matches(auths, staged_tokens, [TOKEN])
    packed = candidates.withColumn("_codes", F.expr(pack_key(_CODE_COLUMNS))).drop(
        *_CODE_COLUMNS
    )
    unpacked_codes = {
        name: F.expr(unpack_key("_codes", position))
        for position, name in enumerate(_CODE_COLUMNS, 1)
    }
    return (
        join_to_accounts(packed, staged_tokens, run_day)
        .withColumns(unpacked_codes)
        .select(ACCOUNT, "age", *auths.columns)
    )


def with_cents(auths: DataFrame) -> DataFrame:
    return auths.selectExpr("*", f"{cents('tran_amount')} AS cents")


def get_required_columns(families: Sequence[Family]) -> list[str]:
    return [
        TOKEN,
        "tran_date",
        "tran_amount",
        *(column for family in families for column in family.reads),
    ]


def select_recent_auths(
    source: AuthSource, run_day: date, families: Sequence[Family]
) -> DataFrame:
    """Select the rows and columns that ``families`` need, with amounts in cents.

    Older and undated authorisations only ensure that their account appears in the output, so they are
    never shuffled. They are replaced by one placeholder row per token, which falls outside every window.
    """
    start_date = days_before(run_day, max(family.horizon for family in families))
    recent = source.authorisations(
        get_required_columns(families),
        where=f"tran_date >= {day_literal(start_date)}",
        loaded_before=run_day,
    )
    return with_cents(union_all([recent, source.used_tokens(run_day)])).drop(
        "tran_amount"
    )


def flag_watched_merchant(auths: DataFrame, merchant_name: str) -> DataFrame:
    """Add ``is_watched``: whether the full merchant name equals ``merchant_name``, ignoring ASCII case."""
    name = F.col("merchant_name")
    watched_name = F.trim(F.lit(merchant_name))
    same_length = F.octet_length(name) == F.octet_length(watched_name)
    return auths.withColumn(
        "is_watched", same_length & (_ascii_lower(name) == _ascii_lower(watched_name))
    )


def flag_gibberish_merchants(auths: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``is_gibberish``: whether the merchant name was flagged on any card. Most rows skip the join."""
    flagged = flagged_names(scores).selectExpr("*", "true AS is_gibberish")
    candidates, unmatched = split_candidate_matches(auths, flagged, ["merchant_name"])
    return union_all([lookup(candidates, flagged, "merchant_name", "left"), unmatched])


def _ascii_lower(column: Column) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
