"""Tests for configuration, run days and the CLI."""

from datetime import date, datetime
from pathlib import Path

import pytest

from cardgauge import Config, ConfigError, Run, load_config, tables
from cardgauge.cli import JOBS, main
from cardgauge.config import JdbcConfig, SourceConfig, StreamingConfig, TablePair
from cardgauge.run_days import (
    parse_run_day,
    previous_run_day,
    recent_months,
    run_days_between,
)
from tests.building import make_account_feeds

ROOT = Path(__file__).parents[1]


def test_example_config_loads_and_omits_secrets_from_repr(monkeypatch):
    # Both credentials are dummy test values.
    monkeypatch.setenv("CARDGAUGE_SECRET", "made-up secret")
    monkeypatch.setenv("CARDGAUGE_DATABASE_PASSWORD", "made-up password")
    config = load_config(ROOT / "example.toml")
    assert config.secret == "made-up secret"
    assert config.database("tokenized").options["password"] == "made-up password"
    assert config.source("card_auths").table == "raw.card_auths"
    assert config.source("card_tokens").path.endswith("/feeds/card_tokens.parquet")
    assert config.table_pairs[0].qa_partition == {"as_of_date": date(2024, 7, 16)}
    assert "made-up" not in repr(config)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "warehouse = ",
        'warehouse = " "',
        'warehouse = { env = "CARDGAUGE_NOT_SET" }',
        'warehouse = "w"\nwearhouse = "w"',
        'warehouse = "w"\nwrite_mode = "upsert"',
        'warehouse = "w"\nhistory_start = "March"',
        'warehouse = "w"\ngibberish_threshold = 0',
        'warehouse = "w"\nretention_days = 1.5',
        'warehouse = "w"\naccount_columns = []',
        'warehouse = "w"\nfeeds = 3',
        'warehouse = "w"\n[spark]\nspark.sql.shuffle.partitions = 9',
    ],
)
def test_rejects_invalid_config_file(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ConfigError):
        load_config(tmp_path / "settings.toml")


@pytest.mark.parametrize(
    "build",
    [
        lambda: SourceConfig(),
        lambda: SourceConfig(path="p", table="t"),
        lambda: SourceConfig(path="p", format="xml"),
        lambda: SourceConfig(path="p", columns=[]),
        lambda: SourceConfig(path="p", columns=["a", "a"]),
        lambda: SourceConfig(path="p", malformed="fail"),
        lambda: JdbcConfig("mysql://host"),
        lambda: StreamingConfig(starting_position="latest"),
        lambda: StreamingConfig(starting_position={"0": -1}),
        lambda: StreamingConfig(kafka={"subscribe": "topic"}),
        lambda: TablePair(
            "../pair", SourceConfig(path="a"), SourceConfig(path="b"), ["k"]
        ),
        lambda: TablePair(
            "pair", SourceConfig(path="a"), SourceConfig(path="b"), ["k"], columns=["k"]
        ),
        lambda: Config("w").needed("secret"),
        lambda: Config("w").source("card_auths"),
        lambda: Config("w").database("tokenized"),
    ],
)
def test_rejects_invalid_or_missing_setting(build):
    with pytest.raises(ConfigError):
        build()


@pytest.mark.parametrize(
    "day",
    [
        None,
        "",
        "20240716",
        "2024-7-16",
        "2024-02-30",
        "2024-07-14",
        datetime(2024, 7, 16),
    ],
)
def test_rejects_invalid_run_day(day):
    with pytest.raises(ConfigError):
        parse_run_day(day)


def test_calendar_skips_sundays_and_handles_year_boundaries():
    assert previous_run_day(date(2024, 7, 15)) == date(2024, 7, 13)
    assert previous_run_day(date(2024, 7, 16)) == date(2024, 7, 15)
    assert [
        day.day for day in run_days_between(date(2024, 7, 12), date(2024, 7, 16))
    ] == [12, 13, 15, 16]
    assert recent_months(date(2024, 1, 31), 3) == ["2024-01", "2023-12", "2023-11"]


def test_run_rejects_missing_config_and_unknown_feeds(spark):
    for config in (None, Config("w", feeds={"card_autz": SourceConfig(path="p")})):
        with pytest.raises(ConfigError):
            Run(spark, config, "2024-07-16")
    with pytest.raises(ConfigError, match="needs a run day"):
        Run.undated(spark, Config("w")).stored(tables.ACCOUNTS)


def test_cli_exit_codes_distinguish_success_failure_and_config_errors(
    make_run, tmp_path
):
    run = make_run(make_account_feeds(3))
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        f'warehouse = "{run.config.warehouse}"\nfeed_folder = "{run.config.feed_folder}"'
    )

    def run_cli(job: str, day: str | None = "2024-07-16") -> int:
        return main(
            [job, "--config", str(config_path), *(["--run-day", day] if day else [])]
        )

    assert run_cli("account_xref_load", day="2024-07-14") == 2
    assert run_cli("account_xref_load", day=None) == 2
    assert run_cli("dealer_reference_load", day=None) == 0
    assert run_cli("token_vault_upsert") == 2
    assert run_cli("claim_case_load") == 1
    assert run_cli("account_xref_load") == 0
    assert run_cli("claim_case_load") == 0
    assert run.warehouse.snapshot(tables.CROSS_REFERENCE).read().count() == 3


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    for text in (capsys.readouterr().out, (ROOT / "README.md").read_text()):
        assert [name for name in JOBS if name not in text] == []
