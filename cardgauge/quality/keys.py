"""Referential integrity checks that count the rows a join on a card key would silently drop."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.cards.crossref import CARD, TOKEN
from cardgauge.functions.expressions import to_named_columns
from cardgauge.operators.joins import union_all

# Maps each key to the parent feed that defines its valid values and the child feeds that reference it.
FOREIGN_KEYS = {
    TOKEN: ("card_tokens", ("card_auths", "claim_accounts", "maintenance_events")),
    CARD: ("card_accounts", ("card_tokens", "card_identities", "card_statements")),
}

_ROW_COUNT_CONDITIONS = {
    "total_rows": "true",
    "null_rows": "key IS NULL",
    "blank_rows": "key = ''",
    "matched_rows": "key != '' AND known",
    "orphan_rows": "key != '' AND known IS NULL",
}


def check_key_integrity(read_feed: Callable[[str], DataFrame]) -> DataFrame:
    """Count each child feed's rows with a null, blank, matched or orphan key, and its distinct orphan keys."""
    result_dfs = []
    for key, (parent_feed, child_feeds) in FOREIGN_KEYS.items():
        parent_keys = (
            read_feed(parent_feed)
            .selectExpr(f"trim({key}) AS key", "true AS known")
            .distinct()
        )
        child_keys = union_all(
            read_feed(name).selectExpr(f"'{name}' AS table_name", f"trim({key}) AS key")
            for name in child_feeds
        )
        result_dfs.append(
            child_keys.groupBy("table_name", "key")
            .count()
            .join(parent_keys, "key", "left")
        )
        # Add a placeholder row per feed so that empty feeds still appear in the result.
        result_dfs.append(
            parent_keys.sparkSession.tvf.explode(F.lit(list(child_feeds))).toDF(
                "table_name"
            )
        )
    agg_exprs = {
        name: f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
        for name, condition in _ROW_COUNT_CONDITIONS.items()
    }
    agg_exprs["orphan_keys"] = f"count_if({_ROW_COUNT_CONDITIONS['orphan_rows']})"
    return union_all(result_dfs).groupBy("table_name").agg(*to_named_columns(agg_exprs))
