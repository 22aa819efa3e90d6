"""Strict extraction of JSON object fields as strings, entirely within the JVM.

Spark's parser ignores anything after the first object and reformats numbers, so that 1.50 becomes 1.5.
Both are worked around with a marker: the hash of the input text, which the text itself cannot contain.
The text is parsed inside an array, where it must be the only element between two sentinel objects holding
the marker, and its numbers pass through the parser as strings wrapped in markers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.sources.schemas import as_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Captures the text from the previous match up to the next unquoted number, then that number if it is a JSON value.
_NEXT_NUMBER_PATTERN = (
    r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)"""
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def with_json_fields(df: DataFrame, column: str, fields: Sequence[str]) -> DataFrame:
    """Add the top-level ``fields`` of ``column`` as columns: strings unescaped, other values as JSON text.

    Numbers keep their original formatting, even in nested values, which lose only their whitespace. All fields
    are null unless the column holds exactly one complete JSON object.
    """
    marker = F.col("_seal")
    items = F.col("_parsed.items")
    marked_json = F.regexp_replace(
        column,
        _NEXT_NUMBER_PATTERN,
        F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"')),
    )
    sentinel = F.concat(F.lit('{"_seal":"'), marker, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        marked_json,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"items array<struct<{as_ddl(dict.fromkeys([*fields, '_seal'], 'string'))}>>, broken string"
    has_sentinels = (F.get(items, 0)["_seal"] == marker) & (
        F.get(items, 2)["_seal"] == marker
    )
    is_valid = F.col("_parsed.broken").isNull() & has_sentinels
    values = F.struct(
        *(
            _strip_number_markers(F.get(items, 1)[name], marker).alias(name)
            for name in fields
        )
    )
    return (
        df.withColumn("_seal", F.concat(F.lit("#"), F.sha1(column)))
        # Generator expressions stop the optimiser from re-parsing the JSON for each field and downstream filter.
        .withColumn(
            "_parsed",
            F.explode_outer(
                F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
            ),
        ).select(*df.columns, F.inline_outer(F.array(F.when(is_valid, values))))
    )


def _strip_number_markers(value: Column, marker: Column) -> Column:
    """Remove the markers and quotes that were added around the numbers in ``value``."""
    unquoted = F.replace(
        F.replace(value, F.concat(F.lit('"'), marker)), F.concat(marker, F.lit('"'))
    )
    return F.when(value.contains(marker), F.replace(unquoted, marker)).otherwise(value)
