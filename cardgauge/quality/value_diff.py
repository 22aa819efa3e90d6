"""Row-level comparison of two versions of a table. Values are compared as stored, using null-safe equality."""

from collections.abc import Sequence
from itertools import pairwise, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.functions.expressions import to_select_exprs, to_named_columns, quoted
from cardgauge.operators.joins import lookup, null_safe_join, union_all
from cardgauge.sources.scratch import stage

# Each side of a skewed key is salted into blocks of about this many rows to spread its join across tasks.
ROWS_PER_BLOCK = 1000

_SIDES = ("qa", "dev")


class TableComparison:
    """Compare two tables by their distinct rows over ``key`` and ``columns``, tracking row counts per side.

    The compared columns are packed into one struct to keep the query plan small, even with hundreds of columns.
    """

    def __init__(
        self, qa: DataFrame, dev: DataFrame, key: Sequence[str], columns: Sequence[str]
    ):
        self.key, self.columns = list(key), list(columns)
        self._key = [quoted(column) for column in key]
        self._has_key = " AND ".join(f"{column} IS NOT NULL" for column in self._key)
        self._is_matched = f"{self._has_key} AND _qa_versions > 0 AND _dev_versions > 0"
        # The constant field avoids an empty struct, which cannot be written, when only keys are compared.
        row_expr = (
            f"struct({', '.join(['true AS _present', *map(quoted, columns)])}) AS _row"
        )
        combined_df = union_all(
            _align_column_types(df, other_df, [*key, *columns]).selectExpr(
                *self._key, row_expr, f"'{side}' AS _side"
            )
            for side, df, other_df in (("qa", qa, dev), ("dev", dev, qa))
        )
        self._versions = combined_df.groupBy(*self._key, "_row").agg(
            *to_named_columns(
                {f"_{side}_rows": f"count_if(_side = '{side}')" for side in _SIDES}
            )
        )

    def statistics(self) -> DataFrame:
        """Return one summary row with the counts of rows per side, duplicate dev keys and differences.

        The difference count is derived from per-key counts, without materializing any row pairs.
        """
        diff_count_expr = f"if({self._is_matched}, _qa_versions * _dev_versions - _shared, _qa_versions + _dev_versions)"
        agg_exprs = {
            "qa_count": "coalesce(sum(_qa_total), 0)",
            "dev_count": "coalesce(sum(_dev_total), 0)",
            "duplicate_count": "count_if(_dev_total > 1)",
            "disc_count": f"coalesce(sum({diff_count_expr}), 0)",
        }
        return self._per_key().agg(*to_named_columns(agg_exprs))

    def differing_rows(self) -> DataFrame:
        """Return the distinct rows of every differing key, labelled with ``diff_side``: qa, dev or both.

        The result is never larger than the inputs. ``differences`` can be derived from it: for each non-null
        key on both sides, pair the qa rows with the dev rows and exclude identical pairs.
        """
        side_expr = "CASE WHEN _dev_rows = 0 THEN 'qa' WHEN _qa_rows = 0 THEN 'dev' ELSE 'both' END AS diff_side"
        output_exprs = {column: f"_row.{quoted(column)}" for column in self.columns}
        return self._of_differing_keys().selectExpr(
            *self._key, side_expr, *to_select_exprs(output_exprs)
        )

    def differences(self) -> DataFrame:
        """Return each pair of differing rows with the same key as ``changed``, plus all unmatched rows.

        Unmatched rows are labelled ``only_qa`` or ``only_dev``; null keys never match. For a key with
        several rows on both sides, the output grows with their Cartesian product.
        """
        unpivot_expr = "stack(2, 'qa', _qa_rows, 'dev', _dev_rows) AS (_side, _rows)"
        unpivoted_df = (
            self._of_differing_keys().selectExpr("*", unpivot_expr).where("_rows > 0")
        )
        versions_df = stage(unpivoted_df.drop("_qa_rows", "_dev_rows", "_rows"))
        unmatched_df = versions_df.where("NOT _paired").selectExpr(
            *self._key,
            "concat('only_', _side) AS diff_type",
            *(f"if(_side = '{side}', _row, NULL) AS _{side}" for side in _SIDES),
        )
        output_exprs = {
            f"{side}_{column}": f"_{side}.{quoted(column)}"
            for column in self.columns
            for side in _SIDES
        }
        return (
            self._changed(versions_df)
            .unionByName(unmatched_df)
            .selectExpr(*self._key, "diff_type", *to_select_exprs(output_exprs))
        )

    def _of_differing_keys(self) -> DataFrame:
        """Return distinct rows with a match flag, excluding non-null keys whose only row is on both sides."""
        differing_keys_df = (
            self._per_key()
            .where(
                f"NOT ({self._has_key} AND _shared = 1 AND _qa_versions = 1 AND _dev_versions = 1)"
            )
            .selectExpr(
                *self._key,
                f"{self._is_matched} AS _paired",
                *(
                    f"_{side}_versions DIV {ROWS_PER_BLOCK} + 1 AS _{side}_blocks"
                    for side in _SIDES
                ),
            )
        )
        return null_safe_join(self._versions, differing_keys_df, self.key)

    def _changed(self, versions_df: DataFrame) -> DataFrame:
        qa_df, dev_df = (
            versions_df.where(f"_paired AND _side = '{side}'").selectExpr(
                *self._key,
                f"_row AS _{side}",
                f"pmod(xxhash64(_row), _{side}_blocks) AS _{side}_block",
                f"explode(sequence(0, _{other}_blocks - 1)) AS _{other}_block",
            )
            for side, other in permutations(_SIDES)
        )
        # Set the partition count explicitly, or Spark would coalesce the blocks based on their small input size.
        num_partitions = int(
            versions_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        block_columns = ["_qa_block", "_dev_block"]
        pairs_df = qa_df.repartition(num_partitions, *self._key, *block_columns).join(
            dev_df, [*self.key, *block_columns]
        )
        return pairs_df.where("_qa != _dev").selectExpr(
            *self._key, "'changed' AS diff_type", "_qa", "_dev"
        )

    def _per_key(self) -> DataFrame:
        agg_exprs = {
            "_qa_total": "sum(_qa_rows)",
            "_dev_total": "sum(_dev_rows)",
            "_qa_versions": "count_if(_qa_rows > 0)",
            "_dev_versions": "count_if(_dev_rows > 0)",
            "_shared": "count_if(_qa_rows > 0 AND _dev_rows > 0)",
        }
        return self._versions.groupBy(*self._key).agg(*to_named_columns(agg_exprs))


def count_column_changes(
    table: DataFrame,
    version_column: str,
    versions: Sequence[str],
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Count the keys that changed in each column between consecutive ``versions``, in a single pass.

    Only keys with exactly one distinct row in both versions are compared.
    """
    spark = table.sparkSession
    key_columns = [quoted(column) for column in key]
    version_pairs_df = spark.createDataFrame(
        list(pairwise(versions)), "qa_version string, dev_version string"
    )
    unambiguous_df = (
        table.dropna(subset=key_columns)
        .selectExpr(
            *key_columns,
            f"{quoted(version_column)} AS _version",
            f"struct({', '.join(map(quoted, columns))}) AS _row",
        )
        .groupBy(*key_columns, "_version")
        .agg(
            *to_named_columns(
                {"_row": "min(_row)", "_agreed": "min(_row) <=> max(_row)"}
            )
        )
        .where("_agreed")
    )
    qa_df = lookup(
        unambiguous_df.selectExpr(*key_columns, "_version AS qa_version", "_row AS qa"),
        version_pairs_df,
        "qa_version",
    )
    joined_df = qa_df.join(
        unambiguous_df.selectExpr(
            *key_columns, "_version AS dev_version", "_row AS dev"
        ),
        [*key, "dev_version"],
    )
    # Union in the version pairs with null values so that pairs with no comparable keys still appear in the output.
    return (
        union_all([joined_df, version_pairs_df])
        .groupBy("qa_version", "dev_version")
        .agg(F.array(*map(_change_counts, columns)).alias("changes"))
        .selectExpr("qa_version", "dev_version", "inline(changes)")
    )


def _change_counts(column: str) -> Column:
    old = f"qa.{quoted(column)}"
    new = f"dev.{quoted(column)}"
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("qa").alias("compared_keys"),
        F.expr(f"count_if(NOT {old} <=> {new})").alias("changed_keys"),
        F.expr(f"count_if({old} IS NOT NULL AND {new} IS NULL)").alias("became_null"),
        F.expr(f"count_if({old} IS NULL AND {new} IS NOT NULL)").alias("was_null"),
    )


def _align_column_types(
    side: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from ``side``, casting to string those whose type differs in ``other``."""
    mismatched_columns = {name for name, _ in set(side.dtypes) - set(other.dtypes)}
    column_exprs = {
        name: f"string({quoted(name)})" if name in mismatched_columns else quoted(name)
        for name in columns
    }
    return side.selectExpr(*to_select_exprs(column_exprs))
