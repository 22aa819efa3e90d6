"""Detection of duplicate keys and the conflicting values among their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.functions.expressions import quoted
from cardgauge.operators.joins import null_safe_join, union_all


def find_duplicate_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``dup_count`` and one row per ``value`` of each conflicting column.

    A column conflicts if it has at least two distinct non-null values. A key with no conflicts gets one row
    with null column_name and value. Values are not collected into an array, so a key may have any number of them.
    """
    quoted_keys = [quoted(column) for column in keys]
    duplicate_keys = (
        df.groupBy(*quoted_keys)
        .agg(F.expr("count(*) AS dup_count"))
        .where("dup_count > 1")
    )
    value_columns = [column for column in df.columns if column not in keys]
    string_values = F.expr(
        f"array({', '.join(f'string({quoted(column)})' for column in value_columns)})"
    )
    name_value_pairs = F.arrays_zip(
        F.lit(value_columns).cast("array<string>"), string_values.cast("array<string>")
    )
    distinct_values = (
        null_safe_join(df, duplicate_keys, keys, "semi")
        .select(*quoted_keys, F.inline(name_value_pairs).alias("column_name", "value"))
        .dropna(subset="value")
        .distinct()
    )
    conflicts = (
        distinct_values.groupBy(*quoted_keys, "column_name")
        .count()
        .where("count > 1")
        .drop("count")
    )
    conflicting_values = null_safe_join(
        distinct_values,
        null_safe_join(conflicts, duplicate_keys, keys),
        [*keys, "column_name"],
    )
    consistent_keys = null_safe_join(duplicate_keys, conflicts, keys, "anti")
    return union_all([conflicting_values, consistent_keys]).select(
        *quoted_keys, "column_name", "dup_count", "value"
    )


def summarize_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``find_duplicate_values`` to one row per key and conflicting column, with a sorted array of values."""
    sorted_values = F.expr(
        "if(column_name IS NULL, NULL, sort_array(collect_list(value))) AS distinct_values"
    )
    return (
        find_duplicate_values(df, keys)
        .groupBy(*map(quoted, keys), "column_name", "dup_count")
        .agg(sorted_values)
    )
