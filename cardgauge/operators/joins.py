"""Joins that stay eligible for Spark's skew join optimisation.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a
shuffle and no downstream step relies on the join's partitioning. A plain equi-join silently loses this
optimisation when an adjacent step groups by the same key. Spark partitions a null-safe
comparison by a different expression, so these joins always get their own shuffles and can
always be split. Whether to broadcast a side is left to Spark's size threshold.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.functions.expressions import quoted

Keys = str | Sequence[str]


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in _as_key_list(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def lookup(
    df: DataFrame, dimension: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates key skew in ``df``. Null keys never match.

    Only an inner join also handles skew in ``dimension``; see ``attach_all``.
    """
    if how in ("inner", "semi"):
        df = df.where(_has_key(on))
    return null_safe_join(df, dimension.where(_has_key(on)), on, how)


def attach_all(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Left join on keys that may have any number of matches in ``right``.

    Spark cannot split skewed partitions on the right side of a left join. Padding ``right`` with a null-filled
    row for each unmatched key turns it into an inner join, where both sides can be split.
    """
    padded_right = union_all(
        [right.where(_has_key(on)), unmatched_keys(left, right, on)]
    )
    return null_safe_join(left, padded_right, on)


def unmatched_keys(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the distinct keys of ``left`` with no match in ``right``, including null keys."""
    quoted_keys = [quoted(key) for key in _as_key_list(on)]
    left_keys = left.selectExpr(*quoted_keys, "false AS _found")
    right_keys = right.where(_has_key(on)).selectExpr(*quoted_keys, "true AS _found")
    match_flags = (
        left_keys.union(right_keys)
        .groupBy(*quoted_keys)
        .agg(F.expr("any(_found) AS _found"))
    )
    return match_flags.where("NOT _found").drop("_found")


def join_one_to_one(
    base_df: DataFrame, other_dfs: Iterable[DataFrame], on: Keys
) -> DataFrame:
    """Left join ``base_df`` to DataFrames with at most one row per key, reusing any partitioning by that key."""
    return reduce(
        lambda acc, df: acc.join(df, _as_key_list(on), "left"), other_dfs, base_df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _has_key(keys: Keys) -> str:
    return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in _as_key_list(keys))


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
