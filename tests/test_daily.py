"""Tests for the daily pipeline over two run days, including a failure and restart, and for its downstream jobs."""

import pytest

from cardgauge import ConfigError, Run, tables
from cardgauge.cli import JOBS
from cardgauge.config import SourceConfig
from cardgauge.definitions import render_definition
from cardgauge.plans.daily import (
    STEPS,
    RunJournal,
    StepFailedError,
    run_daily,
    count_stored_rows,
)
from cardgauge.plans.trial import unique_database_name, create_trial_run
from tests.building import days_ago_date
from tests.comparing import assert_same_rows, collect_multiset, collect_rows, run_sql


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    """Populate a warehouse with a successful Monday run and a Tuesday run restarted after the call feed arrived late."""
    tuesday_run = create_trial_run(
        spark, odd_dir, catalog_database=unique_database_name()
    )
    run_daily(tuesday_run.on(days_ago_date(1)))
    run_without_calls = tuesday_run.with_settings(
        feeds={"call_events": SourceConfig(path=f"{odd_dir}/not_delivered")}
    )
    with pytest.raises(StepFailedError, match="step 5"):
        run_daily(run_without_calls)
    assert [
        tuesday_run.warehouse.daily(step.table).latest_day() for step in STEPS[3:]
    ] == [days_ago_date(0), *[days_ago_date(1)] * 3]
    run_daily(tuesday_run)
    return tuesday_run


def assert_table_matches_definition(run: Run, table: str, definition_name: str) -> None:
    expected = run_sql(render_definition(definition_name), run.config.feed_folder)
    assert_same_rows(
        collect_rows(run.stored(table, dated=True).selectExpr(*expected[0])), expected
    )


def test_restart_resumes_at_the_failed_step(run):
    events = RunJournal(run).events
    assert [event["step"] for event in events if event["outcome"] == "started"] == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
    ]
    assert [event["step"] for event in events if event["outcome"] == "failed"] == [5]
    assert RunJournal(run).next_step() == 1
    assert count_stored_rows(run).where("row_count > 0").count() == len(STEPS)


@pytest.mark.parametrize(
    "name",
    [
        "auth_feed_audit",
        "merchant_distinct_cards_approx",
        "mcc_amount_percentiles_approx",
    ],
)
def test_remaining_reports_write_rows(run, name):
    assert JOBS[name](run) > 0


def test_missing_setting_fails_before_the_first_step(make_run):
    run = make_run(history_start=None)
    with pytest.raises(ConfigError):
        run_daily(run)
    assert RunJournal(run).events == []


def test_empty_feeds_produce_readable_tables_with_configured_schema(make_run):
    run = make_run(account_columns=["orig_account_nbr", "balance decimal(14,2)"])
    run_daily(run)
    assert collect_multiset(count_stored_rows(run), "row_count") == {(0,): len(STEPS)}
    assert run.stored(tables.ACCOUNTS).dtypes == [
        ("orig_account_nbr", "string"),
        ("balance", "decimal(14,2)"),
    ]
