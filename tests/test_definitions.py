"""Check that every query with a SQL definition matches the result of running that definition in DuckDB."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import cardgauge
from cardgauge.definitions import render_definition, has_definition
from tests.comparing import assert_same_rows, collect_rows, run_sql

_MODULES = [
    importlib.import_module(f"cardgauge.{path.parent.name}.queries")
    for path in sorted(Path(cardgauge.__file__).parent.glob("*/queries.py"))
]
QUERIES = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if has_definition(name) and "data_dir" in inspect.signature(query).parameters
}


@pytest.fixture(scope="class")
def answers(request, spark, odd_dir):
    """Yield a future of (actual, expected) rows per selected query. Small queries leave cores idle, so run them concurrently."""

    def compute_actual_and_expected(name: str) -> tuple[list[dict], list[dict]]:
        return collect_rows(QUERIES[name](spark, odd_dir)), run_sql(
            render_definition(name), odd_dir
        )

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "answers" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compute_actual_and_expected, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["auth_normalize", "decision_stream_hourly"])
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, configure, odd_dir, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_same_rows(
        collect_rows(QUERIES[name](spark, odd_dir)),
        run_sql(render_definition(name), odd_dir),
    )
