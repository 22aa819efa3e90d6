"""Reference SQL definitions for validating query results against a second engine (DuckDB).

Each package keeps them in its ``sql`` folder, one file per result. A file may select from the feeds
and from other definitions by name. ``$run_day`` is a placeholder for the run day, and
``name__2024_07_15`` refers to the definition ``name`` evaluated for another run day.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path

from cardgauge.plans.trial import RUN_DAY

_TABLE_REFERENCE_PATTERN = re.compile(
    r"\b(FROM|JOIN) ([a-z][a-z0-9_]*?)(?:__(\d{4}_\d\d_\d\d))?\b"
)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def render_definition(name: str, run_day: date = RUN_DAY) -> str:
    """Render the definition ``name`` as a single SQL statement over the feeds."""
    return prepend_definitions(f"SELECT * FROM {name}", run_day)


def prepend_definitions(statement: str, run_day: date = RUN_DAY) -> str:
    """Prepend a CTE for every definition that ``statement`` references, directly or transitively."""
    ctes: dict[str, str] = {}

    def resolve_references(sql: str, day: date) -> str:
        def replace_reference(match: re.Match[str]) -> str:
            keyword, name, day_suffix = match.groups()
            if not has_definition(name):
                return match.group()
            effective_day = (
                date.fromisoformat(day_suffix.replace("_", "-")) if day_suffix else day
            )
            alias = f"{name}_on_{effective_day:%Y%m%d}"
            if alias not in ctes:
                ctes[alias] = resolve_references(
                    _find_sql_files()[name].read_text(encoding="utf-8"), effective_day
                )
            return f"{keyword} {alias}"

        return _TABLE_REFERENCE_PATTERN.sub(replace_reference, sql).replace(
            "$run_day", f"DATE '{day}'"
        )

    body = resolve_references(statement, run_day)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)" if ctes else body
