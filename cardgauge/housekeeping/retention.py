"""Purge daily partitions that have expired or whose storage is missing.

The purge only drops partitions through the catalog. For an external table this leaves the files in place,
so their folders are marked as purged, which hides them from the jobs, and are logged for the storage
owner. For a managed table the catalog also deletes the files, which is only allowed if
this run created the table in its own scratch space.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame

from cardgauge import tables
from cardgauge.config import require
from cardgauge.plans.run import Run
from cardgauge.run_days import days_before
from cardgauge.sources.catalog import PARTITION, CatalogTable
from cardgauge.sources.scratch import is_own_scratch
from cardgauge.sources.warehouse import PURGED_MARKER

log = logging.getLogger(__name__)

KEPT = "kept"
EXPIRED = "expired"
MISSING = "missing"


def is_expired(day: date, run_day: date, retention_days: int) -> bool:
    """Check whether a partition is past retention. The first day of each month is kept as a monthly snapshot."""
    return day < days_before(run_day, retention_days) and day.day != 1


def plan_purge(
    table: CatalogTable, run_day: date, retention_days: int
) -> dict[date, str]:
    """Return the planned purge action for each registered partition, without reading any data columns."""
    registered_days = table.days()
    table.spark.catalog.refreshTable(table.name)
    non_empty_days = set(
        table.spark.table(table.name)
        .selectExpr(f"collect_set(date({PARTITION}))")
        .first()[0]
    )

    def get_action(day: date) -> str:
        if is_expired(day, run_day, retention_days):
            return EXPIRED
        return (
            KEPT if day in non_empty_days or table.location(day).exists() else MISSING
        )

    return {day: get_action(day) for day in registered_days}


def purge(table: CatalogTable, run_day: date, retention_days: int) -> dict[date, str]:
    """Drop the expired and missing partitions of ``table`` and return the action taken for each partition."""
    actions = plan_purge(table, run_day, retention_days)
    partitions_to_drop = {
        day: table.location(day) for day, action in actions.items() if action != KEPT
    }
    is_managed = table.is_managed()
    require(
        not is_managed
        or all(
            is_own_scratch(folder) or not folder.exists()
            for folder in partitions_to_drop.values()
        ),
        f"{table.name} is a managed table, so purging it would delete files that this run did not make",
    )
    for day, folder in partitions_to_drop.items():
        if actions[day] == EXPIRED and not is_managed and folder.exists():
            (folder / PURGED_MARKER).write_text("")
            log.info("%s is purged and can be removed", folder.uri)
    table.drop_partitions(partitions_to_drop)
    log.info(
        "dropped %d of %d partitions of %s",
        len(partitions_to_drop),
        len(actions),
        table.name,
    )
    return actions


def build_purge_report(table: CatalogTable, actions: dict[date, str]) -> DataFrame:
    """Return one row per partition checked by a purge, with its action and remaining readable row count."""
    actions_df = table.spark.createDataFrame(
        list(actions.items()), f"{PARTITION} date, action string"
    )
    counts_df = table.spark.table(table.name).groupBy(PARTITION).count()
    return actions_df.join(counts_df, PARTITION, "left").selectExpr(
        PARTITION, "action", "coalesce(count, 0) AS rows_left"
    )


def purge_partitions(run: Run) -> int:
    """Purge the configured catalog tables (default: customer profiles) and return the number of partitions dropped."""
    table_names = run.config.purged_tables or [
        f"{run.config.needed('catalog_database')}.{tables.CUSTOMER_PROFILES}"
    ]
    require(
        all(
            name.rpartition(".")[2] not in (tables.AUTH_LEDGER, tables.LEDGER_TOKENS)
            for name in table_names
        ),
        "the authorisation ledger cannot be purged, since later partitions do not repeat earlier ones",
    )
    results = [
        purge(CatalogTable(run.spark, name), run.day, run.config.retention_days)
        for name in table_names
    ]
    return sum(action != KEPT for actions in results for action in actions.values())
