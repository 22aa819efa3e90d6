"""Readers for feeds stored in a catalog table, a single folder, or one folder per portfolio."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardgauge.config import SourceConfig, require
from cardgauge.errors import MissingInputError
from cardgauge.functions.expressions import quoted
from cardgauge.operators.joins import union_all
from cardgauge.sources.delimited import read_delimited
from cardgauge.sources.files import Location
from cardgauge.sources.schemas import Schema, as_ddl, schema_from_names

log = logging.getLogger(__name__)

_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]*"


def read_feed(
    spark: SparkSession,
    source: SourceConfig,
    schema: Schema,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Read a feed with exactly the columns and types in ``schema``, optionally filtered to ``months``."""
    df = (
        read_table(spark, source)
        if source.table
        else read_folders(spark, source, schema, months)
    )
    missing_columns = [name for name in schema if name not in df.columns]
    require(
        not missing_columns, f"{source} lacks the columns {', '.join(missing_columns)}"
    )
    if df.dtypes != list(schema.items()):
        df = df.selectExpr(
            *(
                f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
                for name, data_type in schema.items()
            )
        )
    return df if months is None or source.monthly else _filter_months(df, months)


def read_table(spark: SparkSession, source: SourceConfig) -> DataFrame:
    """Read a table using its own schema instead of a declared one. Delimited files are read as strings."""
    if source.table:
        if not spark.catalog.tableExists(source.table):
            raise MissingInputError(f"the catalog has no table {source.table}")
        return spark.table(source.table)
    if source.format == "csv":
        schema = schema_from_names(
            [*(source.columns or ()), *_folder_columns(source)], {}
        )
        return read_feed(spark, source, schema)
    require(
        source.path and not source.monthly,
        "a table without a declared schema must lie in one folder",
    )
    _require_files(Location(spark, source.path))
    return spark.read.format(source.format).load(source.path)


def read_folders(
    spark: SparkSession,
    source: SourceConfig,
    schema: Schema,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Read and union the folders of ``source``, deriving portfolio and file_month from each file's location.

    Rows from delimited files also include the ``is_malformed`` flag.
    """
    file_columns = source.columns or [
        name for name in schema if name not in _folder_columns(source)
    ]
    file_schema = schema_from_names(file_columns, schema)
    dfs = []
    for portfolio, path in (source.portfolios or {None: source.path}).items():
        for month, paths in _paths_by_month(
            Location(spark, path), source.monthly, months
        ).items():
            if source.format == "csv":
                df = read_delimited(spark, paths, file_schema, source)
            else:
                df = (
                    spark.read.format(source.format)
                    .schema(as_ddl(file_schema))
                    .load(paths)
                )
            partition_values = {"portfolio": portfolio, "file_month": month}
            for column in _folder_columns(source):
                df = df.withColumn(column, F.lit(partition_values[column]))
            dfs.append(df)
    return union_all(dfs) if dfs else spark.createDataFrame([], as_ddl(schema))


def input_files_fingerprint(df: DataFrame) -> Column:
    """Return an aggregate fingerprint that changes when input files of ``df`` are added, removed or rewritten.

    It reads only file metadata, and is null if ``df`` is not read directly from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.max(F.lit(None).cast("string"))
    return aggregate_checksum(
        F.xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
    )


def aggregate_checksum(hashes: Column) -> Column:
    """Aggregate 64-bit ``hashes`` into an order-independent checksum string, overflow-safe up to 2^41 rows."""
    chunk_sums = (
        F.sum(F.shiftrightunsigned(hashes, bit_offset).bitwiseAND((1 << 22) - 1))
        for bit_offset in (0, 22, 44)
    )
    return F.concat_ws("-", F.count("*"), *chunk_sums)


def _folder_columns(source: SourceConfig) -> list[str]:
    return [
        column
        for column, enabled in (
            ("portfolio", source.portfolios),
            ("file_month", source.monthly),
        )
        if enabled
    ]


def _paths_by_month(
    folder: Location, monthly: bool, months: Sequence[str] | None
) -> dict[str | None, list[str]]:
    _require_files(folder)
    if not monthly:
        return {None: [folder.uri]}
    month_paths: dict[str | None, list[str]] = {}
    for path in folder.glob(_MONTH_GLOB):
        month = path.rpartition("/")[2][: len("yyyy-MM")]
        if months is None or month in months:
            month_paths.setdefault(month, []).append(path)
    for month in sorted(set(months or ()) - set(month_paths)):
        log.warning("%s has no files for %s; skipping that month", folder.uri, month)
    return month_paths


def _filter_months(df: DataFrame, months: Sequence[str]) -> DataFrame:
    month = F.trim("file_month")
    filtered_df = df.where(month.isin(*months))
    for missing_month in sorted(
        set(months) - set(filtered_df.agg(F.collect_set(month)).first()[0])
    ):
        log.warning("the feed has no rows for %s; skipping that month", missing_month)
    return filtered_df


def _require_files(location: Location) -> None:
    if not location.has_data():
        raise MissingInputError(f"there is no input file at {location.uri}")
