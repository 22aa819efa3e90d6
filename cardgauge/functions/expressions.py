"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def day_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def age_in_days(day: date, column: str) -> str:
    """Return the number of days from ``column`` to ``day``: 1 for the previous day, 0 or less for later dates."""
    return f"datediff({day_literal(day)}, {column})"


def is_in(column: str, codes: Iterable[str]) -> str:
    """Build an ``IN`` predicate for library-defined ``codes``. Use ``lit`` for user-supplied values."""
    return f"{column} IN ({', '.join(repr(code) for code in codes)})"


def classify(
    column: str, codes_by_label: Mapping[str, Iterable[str]], default: str
) -> str:
    """Map the code in ``column`` to its label, using ``default`` for unmapped and null codes."""
    branches = " ".join(
        f"WHEN {is_in(column, codes)} THEN '{label}'"
        for label, codes in codes_by_label.items()
    )
    return f"CASE {branches} ELSE '{default}' END"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of output name to expression."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def to_named_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for ``agg`` from a mapping of output name to expression."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return to_named_columns({column: f"sum({column})" for column in columns})
