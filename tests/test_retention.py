"""Tests for purging daily partitions."""

from datetime import date

import pytest

from cardgauge import ConfigError, MissingInputError, tables
from cardgauge.housekeeping.retention import purge, purge_partitions
from cardgauge.plans.trial import RUN_DAY, unique_database_name
from cardgauge.sources.catalog import CatalogTable
from cardgauge.sources.scratch import scratch_folder
from tests.building import days_ago_date, make_df

DAYS = [
    date(2024, 3, 1),
    days_ago_date(91),
    days_ago_date(90),
    days_ago_date(5),
    days_ago_date(-1),
]


def make_daily_df(spark):
    return make_df(spark, "id int, as_of_date date", list(enumerate(DAYS)))


def make_managed_table(spark, location: str) -> CatalogTable:
    database = unique_database_name()
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    make_daily_df(spark).write.partitionBy("as_of_date").saveAsTable(
        f"{database}.daily"
    )
    return CatalogTable(spark, f"{database}.daily")


def test_purge_drops_expired_and_missing_partitions_and_is_idempotent(spark, tmp_path):
    table = make_managed_table(spark, scratch_folder(spark))
    spark.sql(
        f"ALTER TABLE {table.name} PARTITION (as_of_date = '{days_ago_date(5)}') SET LOCATION '{tmp_path}/absent'"
    )
    expired_location = table.location(days_ago_date(91))
    assert list(purge(table, RUN_DAY, 90).values()) == [
        "kept",
        "expired",
        "kept",
        "missing",
        "kept",
    ]
    assert not expired_location.exists()
    assert purge(table, RUN_DAY, 90) == dict.fromkeys(DAYS[::2], "kept")
    assert spark.table(table.name).count() == 3


def test_purged_warehouse_partitions_keep_their_files_but_cannot_be_read(
    spark, make_run
):
    run = make_run(catalog_database=unique_database_name())
    profiles = run.warehouse.daily(tables.CUSTOMER_PROFILES)
    profiles.write_days(make_daily_df(spark), days=[days_ago_date(2)])
    assert [purge_partitions(run), purge_partitions(run)] == [1, 0]
    assert (
        profiles.days() == profiles.catalog_entry.days()
        and days_ago_date(91) not in profiles.days()
    )
    assert profiles.read_range().count() == len(DAYS) - 1
    assert (profiles.folder / f"as_of_date={days_ago_date(91)}").has_data()
    with pytest.raises(MissingInputError, match="purged"):
        profiles.read(days_ago_date(91))
    profiles.write(make_daily_df(spark).select("id"), days_ago_date(91))
    assert profiles.read(days_ago_date(91)).count() == len(DAYS)


def test_ledger_is_never_purged(make_run):
    with pytest.raises(ConfigError):
        purge_partitions(make_run(purged_tables=[f"warehouse.{tables.AUTH_LEDGER}"]))


def test_purge_rejects_managed_table_not_created_by_run(spark, tmp_path):
    table = make_managed_table(spark, str(tmp_path))
    with pytest.raises(ConfigError):
        purge(table, RUN_DAY, 90)
    assert spark.table(table.name).count() == len(DAYS)
