"""Cross-reference that maps activity feed tokens to cards, accounts and cardholders."""

from pyspark.sql import DataFrame

from cardgauge.functions.codes import (
    OPEN_STATUS,
    PLACEHOLDER_ACCOUNT,
    WRITTEN_OFF_STATUS,
)
from cardgauge.functions.text import parse_as, zero_pad
from cardgauge.operators.cleaning import clean_strings
from cardgauge.operators.joins import lookup, null_safe_join, union_all, unmatched_keys

ACCOUNT = "orig_account_nbr"
CARD = "current_account_nbr"
TOKEN = "card_token"
CUSTOMER = "customer_id"

IS_OPEN = f"coalesce(external_status, '{OPEN_STATUS}') = '{OPEN_STATUS}'"
IS_WRITTEN_OFF = f"external_status = '{WRITTEN_OFF_STATUS}'"
IS_REAL_ACCOUNT = f"{ACCOUNT} != '{PLACEHOLDER_ACCOUNT}'"

CONFIDENT_MATCH_SCORE = 80


def build_xref(
    accounts: DataFrame, tokens: DataFrame, identities: DataFrame
) -> DataFrame:
    """Join each card to its tokens and high-confidence customer matches.

    All cards are retained, including closed cards, placeholders and cards with a null number; unmatched
    tokens and customers are null. Customers are joined through the vault, so a card missing from it has none.
    Each input is deduplicated first to prevent join fan-out.
    """
    cards = clean_strings(accounts).selectExpr(
        CARD,
        ACCOUNT,
        "bin",
        f"{parse_as('open_date', 'date')} AS open_date",
        f"{parse_as('last_plastic_date', 'date')} AS last_plastic_date",
        f"{parse_as('nbr_of_cards_current', 'int')} AS nbr_of_cards_current",
        f"{zero_pad('sys', 4)} AS sys",
        "external_status",
        "external_status_reason_code",
        "card_activation_flag",
        "logical_application_key",
    )
    vault = clean_strings(tokens).where(f"{CARD} IS NOT NULL")
    cardholders = (
        clean_strings(identities)
        .where(f"match_score >= {CONFIDENT_MATCH_SCORE}")
        .select(CARD, CUSTOMER)
    )
    # Two left joins following the attach_all pattern, with unmatched keys computed directly from the feeds.
    vault_customers = lookup(
        vault.distinct(),
        union_all([cardholders.distinct(), unmatched_keys(vault, cardholders, CARD)]),
        CARD,
    )
    joined = null_safe_join(
        cards.distinct(),
        union_all([vault_customers, unmatched_keys(cards, vault, CARD)]),
        CARD,
    )
    detail_columns = [
        column for column in cards.columns if column not in (CARD, ACCOUNT)
    ]
    return joined.selectExpr(CUSTOMER, CARD, ACCOUNT, TOKEN, *detail_columns)


def get_account_tokens(xref: DataFrame) -> DataFrame:
    """Return the distinct (account, token) pairs for all accounts."""
    return xref.select(ACCOUNT, TOKEN).dropna().distinct()


def get_all_accounts(xref: DataFrame) -> DataFrame:
    """Return the distinct account numbers, including closed and placeholder accounts."""
    return xref.select(ACCOUNT).dropna().distinct()


def filter_open_cards(cards: DataFrame) -> DataFrame:
    """Filter to open cards on non-placeholder accounts."""
    return cards.where(f"{IS_OPEN} AND {IS_REAL_ACCOUNT}")


def get_active_accounts(cards: DataFrame) -> DataFrame:
    """Return the accounts with at least one open card."""
    return filter_open_cards(cards).select(ACCOUNT).distinct()


def get_active_tokens(xref: DataFrame) -> DataFrame:
    """Return the distinct (account, token) pairs for active accounts.

    Closed cards are included because their activity is part of the account's history.
    """
    return get_account_tokens(lookup(xref, get_active_accounts(xref), ACCOUNT, "semi"))


def get_active_tokens_from_feeds(accounts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute ``get_active_tokens`` directly from the feeds, for callers that do not need customers."""
    cards = clean_strings(accounts)
    active_account_cards = (
        lookup(cards, get_active_accounts(cards), ACCOUNT, "semi")
        .select(ACCOUNT, CARD)
        .distinct()
    )
    return get_account_tokens(
        lookup(active_account_cards, clean_strings(tokens).distinct(), CARD)
    )
