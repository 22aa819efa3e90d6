"""Aggregates over look-back windows.

Rows have an ``age`` column, in days before the run day. Windows are nested, so a single pass with one
conditional aggregate per window computes them all. Rows with a null date are excluded from every window.
"""

from collections.abc import Callable, Iterable

from cardgauge.functions.money import from_cents

WINDOWS = (1, 7, 30, 60, 90)
LOOK_BACK_DAYS = max(WINDOWS)


def per_window(
    name: str, build_expr: Callable[[int], str], windows: Iterable[int] = WINDOWS
) -> dict[str, str]:
    """Build one expression per window, named ``<name>_<days>d``."""
    return {f"{name}_{days}d": build_expr(days) for days in windows}


def total(measure: str, days: int, min_age: int | None = None) -> str:
    """Sum ``measure`` up to an age of ``days``, defaulting to 0. Without ``min_age``, include future-dated rows."""
    age_filter = (
        f"age <= {days}" if min_age is None else f"age BETWEEN {min_age} AND {days}"
    )
    return f"coalesce(sum({measure}) FILTER (WHERE {age_filter}), 0)"


def counts(name: str, measure: str, windows: Iterable[int] = WINDOWS) -> dict[str, str]:
    """Sum a row-count measure over each window."""
    return per_window(name, lambda days: total(measure, days), windows)


def amounts(
    name: str, measure: str, windows: Iterable[int] = WINDOWS
) -> dict[str, str]:
    """Sum a measure in cents over each window and convert the totals to amounts."""
    return per_window(name, lambda days: from_cents(total(measure, days)), windows)
