"""Selection of the latest or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardgauge.operators.joins import null_safe_join


def latest_versions(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """Return the distinct rows with the maximum ``order_column`` for each key.

    Ties are kept, a null ``order_column`` is selected only if the key has no other value, and null keys form a group.
    Uses two aggregations and a join instead of a ranking window, so no task has to sort all rows of a key.
    """
    max_order = F.max(order_column).alias(order_column)
    versions = df.groupBy(
        *(column for column in df.columns if column != order_column)
    ).agg(max_order)
    return null_safe_join(
        versions, df.groupBy(*keys).agg(max_order), [*keys, order_column], "semi"
    )


def top_n_per_key(
    df: DataFrame, key: str, order_columns: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, sorted by ``order_columns`` descending with nulls last.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(key).orderBy(
        *(F.desc_nulls_last(column) for column in order_columns)
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .where(f"_place <= {n}")
        .drop("_place")
    )
