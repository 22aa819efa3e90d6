"""Jobs that write the card tables used by all downstream jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge import tables
from cardgauge.cards.credit import (
    STATEMENT_MONTHS,
    latest_applications,
    latest_statements,
)
from cardgauge.cards.crossref import CARD, TOKEN, build_xref
from cardgauge.cards.dealers import dealer_reference
from cardgauge.cards.history import (
    extract_statement_cycles,
    filter_valid_on,
    build_validity_periods,
)
from cardgauge.cards.vault import issue_tokens, tokenize, get_vault_pairs
from cardgauge.config import require
from cardgauge.operators.cleaning import clean_strings
from cardgauge.operators.joins import lookup, union_all
from cardgauge.plans.run import Run
from cardgauge.run_days import recent_months
from cardgauge.sources.database import read_database_table
from cardgauge.sources.scratch import stage


def build_cross_reference(run: Run) -> DataFrame:
    return build_xref(
        run.feed("card_accounts"), run.feed("card_tokens"), run.feed("card_identities")
    )


def build_statements(run: Run) -> DataFrame:
    recent_statements = run.feed(
        "card_statements", months=recent_months(run.day, STATEMENT_MONTHS)
    )
    return latest_statements(recent_statements, run.feed("card_accounts"))


def build_applications(run: Run) -> DataFrame:
    return latest_applications(run.feed("card_applications"))


def read_cross_reference(run: Run) -> DataFrame:
    return run.warehouse.snapshot(tables.CROSS_REFERENCE).read()


def load_cross_reference(run: Run) -> int:
    """Write the cross-reference of cards, accounts, tokens and customers."""
    return run.warehouse.snapshot(tables.CROSS_REFERENCE).write(
        build_cross_reference(run), run.config.write_mode
    )


def load_statements(run: Run) -> int:
    """Write each card's latest statement from the run day's month and the previous month."""
    return run.warehouse.snapshot(tables.STATEMENTS).write(
        build_statements(run), run.config.write_mode
    )


def load_applications(run: Run) -> int:
    """Write the latest approved version of each credit application."""
    return run.warehouse.snapshot(tables.APPLICATIONS).write(
        build_applications(run), run.config.write_mode
    )


def load_dealer_reference(run: Run) -> int:
    """Write the current client, dealer name, product and country for each sales hierarchy."""
    dealers = dealer_reference(run.feed("card_accounts"), run.feed("card_applications"))
    return run.warehouse.snapshot(tables.DEALERS).write(dealers, run.config.write_mode)


def load_status_history(run: Run) -> int:
    """Merge the latest two statement months into the card history, or run a full load if it does not exist."""
    if not run.warehouse.snapshot(tables.CARD_HISTORY).is_stored():
        return initialize_status_history(run, run.feed("card_statements"))
    return merge_statement_months(run, recent_months(run.day, STATEMENT_MONTHS))


def initialize_status_history(run: Run, statements: DataFrame) -> int:
    """Build and write the card history from ``statements``.

    The cycles are also written because they cannot be reconstructed from the validity periods.
    """
    cycles_table = run.warehouse.snapshot(tables.CARD_CYCLES)
    cycles_table.write(extract_statement_cycles(statements))
    return run.warehouse.snapshot(tables.CARD_HISTORY).write(
        build_validity_periods(cycles_table.read())
    )


def merge_statement_months(run: Run, months: Sequence[str]) -> int:
    """Recompute validity periods for cards with incoming or stored cycles in ``months``, leaving others unchanged.

    The cycles are written last, so an interrupted merge can be completed by rerunning it.
    """
    history_table, cycles_table = (
        run.warehouse.snapshot(name)
        for name in (tables.CARD_HISTORY, tables.CARD_CYCLES)
    )
    incoming_cycles = stage(
        extract_statement_cycles(run.feed("card_statements", months))
    )
    is_reloaded_month = F.col("file_month").isin(*months).eqNullSafe(True)
    affected_cards = (
        incoming_cycles.union(cycles_table.read().where(is_reloaded_month))
        .select(CARD)
        .distinct()
    )
    merged_cycles = incoming_cycles.union(cycles_table.read().where(~is_reloaded_month))
    recomputed_periods = build_validity_periods(
        lookup(merged_cycles, affected_cards, CARD, "semi")
    )
    rows_written = history_table.write(
        lookup(history_table.read(), affected_cards, CARD, "anti").union(
            recomputed_periods
        )
    )
    cycles_table.write(merged_cycles)
    return rows_written


def read_status_history(run: Run, as_of: date | None = None) -> DataFrame:
    """Read the card history, optionally filtered to the periods in effect on ``as_of``."""
    history = run.warehouse.snapshot(tables.CARD_HISTORY).read()
    return history if as_of is None else filter_valid_on(history, as_of)


def read_card_numbers(run: Run) -> DataFrame:
    """Read card numbers from the account dimension and the vault feed, including duplicates and nulls."""
    return clean_strings(
        union_all(
            run.feed(name).select(CARD) for name in ("card_accounts", "card_tokens")
        )
    )


def upsert_token_vault(run: Run) -> int:
    """Append the feed's new (card, token) pairs to the vault and issue tokens for cards without one.

    Existing pairs are never updated or deleted, so reruns are idempotent.
    """
    secret = run.config.needed("secret")
    vault = run.warehouse.snapshot(tables.TOKEN_VAULT)
    incoming_pairs = get_vault_pairs(run.feed("card_tokens")).distinct()
    existing_pairs = vault.read() if vault.is_stored() else incoming_pairs.limit(0)
    issued_pairs = issue_tokens(
        read_card_numbers(run), existing_pairs.unionByName(incoming_pairs), secret
    )
    new_pairs = lookup(
        incoming_pairs, existing_pairs, [CARD, TOKEN], "anti"
    ).unionByName(issued_pairs)
    return vault.write(new_pairs, "append")


def import_snapshots(run: Run) -> int:
    """Copy the configured database tables into the warehouse as ORC, with card numbers tokenised."""
    rows_written = 0
    for snapshot in run.config.needed("snapshot_imports"):
        database = run.config.database(snapshot.database)
        source_df = read_database_table(
            run.spark, database, snapshot.table, snapshot.split_by
        )
        require(
            snapshot.card_column in source_df.columns,
            f"{snapshot.table} has no column {snapshot.card_column}",
        )
        tokenized_df = tokenize(
            source_df, snapshot.card_column, run.feed("card_tokens")
        )
        rows_written += run.warehouse.snapshot(snapshot.name, "orc").write(tokenized_df)
    return rows_written
