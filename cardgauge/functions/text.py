"""Helpers for parsing padded, blank and malformed feed text. Invalid values become null instead of raising."""

from collections.abc import Iterable

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"

# Spark's casts accept more than the feeds allow, such as 2024-7 for a date or 1e3 for an amount.
_TYPE_PATTERNS = {
    "date": DATE_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "decimal": NUMBER_PATTERN,
}


def cleaned(text: str) -> str:
    """Trim ``text`` and convert empty strings to null."""
    return f"nullif(trim({text}), '')"


def full_match(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regex ``pattern``."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_as(text: str, data_type: str) -> str:
    """Cast ``text`` to ``data_type``, returning null if it does not match that type's expected format."""
    cast_expr = f"try_cast({text} AS {data_type})"
    pattern = _TYPE_PATTERNS.get(data_type.partition("(")[0])
    return (
        f"if({full_match(text, pattern)}, {cast_expr}, NULL)" if pattern else cast_expr
    )


def zero_pad(text: str, width: int) -> str:
    """Left-pad ``text`` with zeros to ``width``. Unlike ``lpad``, this does not truncate longer values."""
    return f"if(length({text}) < {width}, lpad({text}, {width}, '0'), {text})"


def pack_key(values: Iterable[str]) -> str:
    """Concatenate ``values`` into a composite key, which is far cheaper to group by than many columns.

    Nulls count as empty strings. The separator byte cannot occur in UTF-8, which prevents key collisions.
    """
    parts = ", ".join(f"coalesce(string({value}), '')" for value in values)
    return f"concat_ws(string(X'FF'), {parts})"


def unpack_key(key: str, position: int) -> str:
    """Extract the field at 1-based ``position`` from a ``key`` built by ``pack_key``. Empty fields become null."""
    return f"nullif(substring_index(substring_index({key}, string(X'FF'), {position}), string(X'FF'), -1), '')"


def fingerprint(values: Iterable[str]) -> str:
    """Build a 16-byte surrogate key for rows without an id: the first half of the SHA-256 of their cleaned values."""
    return f"unhex(left(sha2({pack_key(values)}, 256), 32))"


def row_hash(values: Iterable[str], seed: int = 0) -> str:
    """Compute a fast 64-bit hash of ``values``. Unlike plain ``xxhash64``, it is sensitive to null positions."""
    return f"xxhash64({seed}, {', '.join(f'{value}, isnull({value})' for value in values)})"
