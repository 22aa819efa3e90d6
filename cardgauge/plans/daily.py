"""The daily pipeline: seven sequential steps, stopping at the first failure and resuming from it."""

import json
import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardgauge import tables
from cardgauge.accounts.jobs import load_daily_accounts, load_timeboxed
from cardgauge.accounts.state import ACCOUNT_STATE
from cardgauge.auths.jobs import load_auth_ledger
from cardgauge.cards.jobs import (
    load_applications,
    load_cross_reference,
    load_statements,
)
from cardgauge.claims.jobs import load_claim_cases, load_claim_charges
from cardgauge.customers.jobs import load_customer_losses
from cardgauge.errors import JobError
from cardgauge.merchants.jobs import load_gibberish_scores
from cardgauge.operators.joins import union_all
from cardgauge.plans.run import Job, Run, in_sequence, in_parallel
from cardgauge.risk.jobs import load_bin6_merchant_risk
from cardgauge.run_days import previous_run_day

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A pipeline step: a job and its main output table."""

    number: int
    name: str
    table: str
    job: Job


class StepFailedError(JobError):
    """Raised when a step of the daily pipeline fails; subsequent steps are not started."""

    def __init__(self, step: Step, cause: Exception):
        super().__init__(f"step {step.number} ({step.name}) failed: {cause}")
        self.step = step


def _advance_state(run: Run) -> None:
    """Advance the account state. If none exists yet, first seed the previous run day's state from history."""
    if not run.warehouse.daily(tables.ACCOUNT_STATE).days():
        ACCOUNT_STATE.seed(run.on(previous_run_day(run.day)))
    ACCOUNT_STATE.advance(run)


_load_from_feeds = in_parallel(
    in_sequence(load_auth_ledger, load_gibberish_scores),
    load_cross_reference,
    load_statements,
    load_applications,
)

STEPS = (
    Step(1, "account_xref_load", tables.CROSS_REFERENCE, _load_from_feeds),
    Step(
        2,
        "claim_case_load",
        tables.CLAIM_CASES,
        in_sequence(load_claim_cases, load_claim_charges),
    ),
    Step(3, "customer_loss_load", tables.CUSTOMER_LOSSES, load_customer_losses),
    Step(
        4, "risk_by_bin6_merchant", tables.BIN6_MERCHANT_RISK, load_bin6_merchant_risk
    ),
    Step(5, "account_timeboxed_load", tables.ACCOUNT_TIMEBOXED, load_timeboxed),
    Step(6, "account_delta_load", tables.ACCOUNT_STATE, _advance_state),
    Step(7, "account_daily_load", tables.ACCOUNTS, load_daily_accounts),
)


class RunJournal:
    """A log of step starts and outcomes for one run day, stored in the warehouse as JSON Lines."""

    def __init__(self, run: Run):
        self._file = run.warehouse.root / f"journal/{run.day}.jsonl"
        text = self._file.read_text() if self._file.exists() else ""
        # Skip the text after the last newline: it is either empty or a record truncated by a crash.
        self.events = [json.loads(line) for line in text.split("\n")[:-1]]

    def record(self, step: Step, outcome: str) -> None:
        log.info("step %d (%s) %s", step.number, step.name, outcome)
        now = datetime.now(UTC).isoformat()
        self.events.append(
            {"at": now, "step": step.number, "job": step.name, "outcome": outcome}
        )
        self._file.write_text(
            "".join(f"{json.dumps(event)}\n" for event in self.events)
        )

    def next_step(self) -> int:
        """Return the step number to resume from, or 1 if there is no incomplete attempt."""
        if not self.events:
            return 1
        last_event = self.events[-1]
        return (
            last_event["step"] % len(STEPS) + 1
            if last_event["outcome"] == "succeeded"
            else last_event["step"]
        )


def run_daily(run: Run) -> None:
    """Run the daily pipeline, resuming the last attempt for this run day if it did not finish."""
    # Any step may be rerun, so each must overwrite its previous output to stay idempotent.
    run = run.with_settings(write_mode="overwrite")
    for setting in ("watched_merchant", "history_start"):
        run.config.needed(setting)
    journal = RunJournal(run)
    for step in STEPS[journal.next_step() - 1 :]:
        journal.record(step, "started")
        try:
            step.job(run)
        except Exception as error:
            journal.record(step, "failed")
            raise StepFailedError(step, error) from error
        journal.record(step, "succeeded")


def count_stored_rows(run: Run) -> DataFrame:
    """Return one row per step with its output table's row count for the run day."""

    def count_step_rows(step: Step) -> DataFrame:
        is_snapshot = step.table == tables.CROSS_REFERENCE
        df = (
            run.warehouse.snapshot(step.table).read()
            if is_snapshot
            else run.stored(step.table)
        )
        return df.selectExpr(
            f"{step.number} AS step_no",
            f"'{step.name}' AS job_name",
            "count(*) AS row_count",
        )

    return union_all(map(count_step_rows, STEPS))
