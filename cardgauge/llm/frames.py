"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardgauge.functions.expressions import quoted
from cardgauge.sources.scratch import stage

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def apply_text_udf(
    func: Callable[[bytes], object], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF. Nulls are passed as empty bytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or b"") for value in texts], arrow_type)

    return apply_to_batch(
        (F.col(text) if isinstance(text, str) else text).cast("binary")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing existing columns of the same name.

    The fields are expanded by a generator, so a downstream filter on one does not re-evaluate ``struct_col``.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: dict[str, Column], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``.

    ``join_keys`` maps lookup columns to expressions over ``df``. The join is null-safe, allows skewed keys
    to be split, and works with any column names in ``df``.
    """
    aliases = {name: unique_column_name(df, name) for name in lookup_df.columns}
    conditions = [
        key_expr.eqNullSafe(F.col(aliases[name]))
        for name, key_expr in join_keys.items()
    ]
    joined = df.join(lookup_df.toDF(*aliases.values()), conditions, how)
    return joined.withColumns(
        {name: F.col(aliases[name]) for name in aliases if name not in join_keys}
    ).drop(*aliases.values())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}").lower() in existing_names:
        continue
    return name


def with_row_index(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Stage ``df`` and return it with a zero-based ``index`` in the given order, along with its row count.

    The sort is distributed; only the partition sizes are collected to the driver.
    """
    sorted_df = stage(
        df.orderBy(*order_by).withColumn("index", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("index", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.array(
        [
            0,
            *accumulate(
                sizes.get(partition, 0)
                for partition in range(max(sizes, default=0) + 1)
            ),
        ]
    )
    return sorted_df.withColumn(
        "index", F.lit(offsets)[partition_id] + F.col("index") % (1 << _ROW_BITS)
    ), int(offsets[-1])


def document_key() -> Column:
    """Return a struct key (``id``, ``digest``) that identifies a document and sorts by id (nulls last), then text hash."""
    max_id = F.lit(np.iinfo(np.int64).max)
    return F.struct(
        F.coalesce(F.col("doc_id"), max_id).alias("id"),
        F.xxhash64("text").alias("digest"),
    )


def unit_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage in this context: write Parquet with zstd and delete shuffle files once each write completes."""
    overrides = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
