"""Reader for delimited text files with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardgauge.config import SourceConfig
from cardgauge.functions.expressions import to_select_exprs, quoted
from cardgauge.functions.text import cleaned, parse_as
from cardgauge.sources.schemas import Schema, as_ddl

MALFORMED = "is_malformed"
_CORRUPT_RECORD_COLUMN = "_broken_line"


def read_delimited(
    spark: SparkSession, paths: Sequence[str], schema: Schema, source: SourceConfig
) -> DataFrame:
    """Read one row per line, with the columns of ``schema`` and an ``is_malformed`` flag.

    A line is malformed if it has the wrong number of fields or a non-blank typed field that fails
    to parse. Its other fields are kept, unless ``source`` is configured to drop malformed lines.
    Strings are not trimmed; empty, missing and unparseable fields become null.
    """
    # With column pruning the parser skips the field count check, so short lines would go undetected.
    raw_df = spark.read.option("columnPruning", False).csv(
        list(paths),
        schema=as_ddl(dict.fromkeys([*schema, _CORRUPT_RECORD_COLUMN], "string")),
        sep=source.delimiter,
        header=source.header,
        escape='"',
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    column_exprs = {}
    malformed_conditions = [f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL"]
    for name, data_type in schema.items():
        raw_column = quoted(name)
        if data_type == "string":
            column_exprs[name] = raw_column
        else:
            column_exprs[name] = parse_as(cleaned(raw_column), data_type)
            malformed_conditions.append(
                f"({cleaned(raw_column)} IS NOT NULL AND {column_exprs[name]} IS NULL)"
            )
    parsed_df = raw_df.selectExpr(
        *to_select_exprs({**column_exprs, MALFORMED: " OR ".join(malformed_conditions)})
    )
    return (
        parsed_df.where(f"NOT {MALFORMED}") if source.malformed == "drop" else parsed_df
    )
