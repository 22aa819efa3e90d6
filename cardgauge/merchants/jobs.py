"""Jobs that write the merchant tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge import tables
from cardgauge.auths.feed import filter_by_load_date
from cardgauge.auths.ledger import resolve_auth_source
from cardgauge.auths.loads import find_changed_days, loads_to_json, loads_from_json
from cardgauge.functions.windows import LOOK_BACK_DAYS
from cardgauge.merchants.baselines import (
    amount_percentiles,
    build_card_sketches,
    estimate_distinct_cards,
)
from cardgauge.merchants.gibberish import score_card_names, threshold_sweep, train_model
from cardgauge.plans.run import Run
from cardgauge.run_days import days_before
from cardgauge.sources.feeds import input_files_fingerprint


def get_or_train_gibberish_model(run: Run) -> DataFrame:
    """Return the stored gibberish model, retraining it on the full corpus if the corpus has changed."""
    corpus = run.feed("documents")
    model_table = run.warehouse.snapshot(tables.GIBBERISH_MODEL)
    fingerprint = corpus.agg(input_files_fingerprint(corpus)).first()[0]
    if fingerprint is None or fingerprint != model_table.note().read_json():
        model_table.write(train_model(corpus))
        model_table.note().write_json(fingerprint)
    return model_table.read()


def load_gibberish_scores(run: Run) -> int:
    """Write the gibberish score for each (card, merchant name) pair from the last 90 days."""
    recent = filter_by_load_date(
        resolve_auth_source(run).copies(run.day),
        days_before(run.day, LOOK_BACK_DAYS),
        run.day,
    )
    scores = score_card_names(
        recent, get_or_train_gibberish_model(run), run.config.gibberish_threshold
    )
    return run.warehouse.snapshot(tables.GIBBERISH_SCORES).write(
        scores, run.config.write_mode
    )


def read_gibberish_scores(run: Run) -> DataFrame:
    return run.warehouse.snapshot(tables.GIBBERISH_SCORES).read()


def load_card_sketches(run: Run) -> int:
    """Incrementally write card sketches per merchant and date for loads not yet processed.

    Late-arriving and changed loads are included. Rows deleted upstream cannot be removed from a sketch.
    """
    table = run.warehouse.daily(tables.CARD_SKETCHES)
    auths = resolve_auth_source(run)
    prior_days = [day for day in table.days() if day < run.day]
    loads = auths.loads(run.day)
    processed_loads = loads_from_json(
        (table.note(prior_days[-1]).read_json() or {}) if prior_days else {}
    )
    changed_auths = auths.copies(run.day).where(
        F.col("as_of_date").isin(find_changed_days(processed_loads, loads))
    )
    rows_written = run.store(
        tables.CARD_SKETCHES, build_card_sketches(changed_auths, run.day)
    )
    table.note(run.day).write_json(loads_to_json(loads))
    return rows_written


def build_distinct_cards(run: Run) -> DataFrame:
    """Estimate distinct cards from all sketches up to the run day, since old loads may hold future-dated rows."""
    return estimate_distinct_cards(
        run.warehouse.daily(tables.CARD_SKETCHES).read_range(last=run.day), run.day
    )


def build_threshold_sweep(run: Run) -> DataFrame:
    return threshold_sweep(read_gibberish_scores(run), run.stored(tables.CLAIM_CHARGES))


def report_distinct_cards(run: Run) -> int:
    """Update the card sketches and write each merchant's approximate distinct card counts."""
    load_card_sketches(run)
    return run.store(tables.DISTINCT_CARDS, build_distinct_cards(run))


def report_threshold_sweep(run: Run) -> int:
    """Write the number of names flagged at each gibberish threshold, and how many of those were disputed."""
    return run.store(tables.THRESHOLD_SWEEP, build_threshold_sweep(run))


def report_amount_percentiles(run: Run) -> int:
    """Write the approximate percentiles of approved amounts per merchant category."""
    return run.store(
        tables.AMOUNT_PERCENTILES, amount_percentiles(resolve_auth_source(run))
    )
