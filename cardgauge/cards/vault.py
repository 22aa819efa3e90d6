"""Token vault: lookups between card numbers and tokens, and token generation for cards without one."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.cards.crossref import CARD, TOKEN
from cardgauge.functions.protection import new_token
from cardgauge.functions.text import cleaned
from cardgauge.operators.cleaning import clean_strings
from cardgauge.operators.joins import lookup, union_all
from cardgauge.sources.scratch import stage_and_count


def get_vault_pairs(tokens: DataFrame) -> DataFrame:
    """Return the cleaned, non-null (card number, token) pairs from the raw vault, including duplicates."""
    return clean_strings(tokens.select(CARD, TOKEN)).dropna()


def build_card_to_token_lookup(tokens: DataFrame) -> DataFrame:
    """Map each card number to one token, taking the minimum if there are several."""
    return get_vault_pairs(tokens).groupBy(CARD).agg(F.min(TOKEN).alias(TOKEN))


def build_token_to_card_lookup(tokens: DataFrame) -> DataFrame:
    """Map each token to one card number, taking the minimum if there are several."""
    return get_vault_pairs(tokens).groupBy(TOKEN).agg(F.min(CARD).alias(CARD))


def tokenize(df: DataFrame, card_column: str, tokens: DataFrame) -> DataFrame:
    """Replace the plaintext ``card_column`` with card_token, which is null for unknown card numbers."""
    normalized = df.withColumnRenamed(card_column, "_number").withColumn(
        "_number", F.expr(cleaned("string(_number)"))
    )
    tokenized = lookup(
        normalized,
        build_card_to_token_lookup(tokens).withColumnRenamed(CARD, "_number"),
        "_number",
        "left",
    )
    return tokenized.select(
        *(TOKEN if name == card_column else name for name in df.columns)
    )


def with_card_prefix(df: DataFrame, tokens: DataFrame, digits: int) -> DataFrame:
    """Add the card number prefix of length ``digits`` as ``bin<digits>``, dropping rows with unknown tokens."""
    return lookup(
        df,
        build_token_to_card_lookup(tokens).selectExpr(
            TOKEN, f"left({CARD}, {digits}) AS bin{digits}"
        ),
        TOKEN,
    )


def issue_tokens(
    card_numbers: DataFrame, existing_pairs: DataFrame, secret: str
) -> DataFrame:
    """Generate a token for each card in ``card_numbers`` that has none in ``existing_pairs``.

    Tokens are deterministic for a given secret. If a token collides with an existing one, only the
    affected card number is retried.
    """
    existing_tokens = existing_pairs.selectExpr(TOKEN, "true AS taken").distinct()
    pending_cards = lookup(
        card_numbers.select(CARD).dropna().distinct(),
        existing_pairs.select(CARD).distinct(),
        CARD,
        "anti",
    )
    issued_batches = []
    for attempt in count():
        candidates = pending_cards.select(
            CARD, new_token(F.col(CARD), secret, attempt).alias(TOKEN)
        )
        checked_candidates, collision_count = stage_and_count(
            lookup(candidates, existing_tokens, TOKEN, "left"), "taken"
        )
        issued_batches.append(
            checked_candidates.where("taken IS NULL").select(CARD, TOKEN)
        )
        if not collision_count:
            return union_all(issued_batches)
        pending_cards = checked_candidates.where("taken")
