"""Data quality metrics for each daily load of authorisations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.auths.feed import AuthFeed
from cardgauge.functions.expressions import to_named_columns
from cardgauge.functions.money import cents, from_cents
from cardgauge.operators.joins import union_all


def audit_feed(feed: AuthFeed) -> DataFrame:
    """Count loaded, duplicate and new rows per load date, and the new rows that are undated, late or future-dated."""
    load_counts = feed.raw.groupBy("as_of_date").agg(F.expr("count(*) AS loaded"))
    new_auths = feed.authorisations(["tran_date", "tran_amount"]).selectExpr(
        "as_of_date",
        "true AS is_new",
        "datediff(as_of_date, tran_date) AS lag",
        f"{cents('tran_amount')} AS cents",
    )
    metrics = {
        "loaded_rows": "sum(loaded)",
        "new_auths": "count(is_new)",
        "repeated_rows": "sum(loaded) - count(is_new)",
        "undated_auths": "count(is_new) - count(lag)",
        "late_auths": "count_if(lag > 0)",
        "early_auths": "count_if(lag < 0)",
        "late_amt": from_cents("sum(cents) FILTER (WHERE lag > 0)"),
        "max_lag_days": "max(lag)",
    }
    return (
        union_all([load_counts, new_auths])
        .groupBy("as_of_date")
        .agg(*to_named_columns(metrics))
    )
