"""The ledger: cleaned, deduplicated authorisations, partitioned by the first run day after they were loaded.

Deduplicating authorisations requires a shuffle of the feed's history. The ledger does this once
a day, for new loads only, so other jobs just scan the columns and partitions they need. Each
ledger load first compares the feed with what was already ingested, then reprocesses from the
earliest day that arrived late or was corrected. Afterwards the ledger matches the cleaned feed.
"""

import logging
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge import tables
from cardgauge.auths.feed import (
    AUTH_COLUMNS,
    AuthFeed,
    AuthSource,
    clean_auths,
    deduplicate_auths,
    filter_by_load_date,
    restore_derivable_ids,
    nullify_derivable_ids,
)
from cardgauge.auths.loads import (
    LoadFingerprints,
    find_changed_days,
    fingerprint_loads,
    loads_to_json,
    loads_from_json,
)
from cardgauge.cards.crossref import TOKEN
from cardgauge.errors import MissingInputError
from cardgauge.functions.expressions import day_literal
from cardgauge.operators.sieve import split_candidate_matches
from cardgauge.plans.run import Run, in_parallel
from cardgauge.sources.catalog import PARTITION

log = logging.getLogger(__name__)

# An input split of the feed expands about 20x when decoded into rows. Rereading it in several
# tasks is cheaper than sorting it in a single task that spills to disk.
_SORTS_PER_SPLIT = 4


class AuthLedger:
    """A table in which each run day's partition holds the authorisations first loaded since the previous partition.

    Partitions are incremental, so they are tracked in a manifest, and reads fail if one is missing.
    ``tokens`` records each card's first use in the same way, which avoids a full table scan.
    ``auth_id`` hashes do not compress, so they are stored only when they cannot be recomputed on read.
    """

    def __init__(self, run: Run):
        self._run = run
        self.table = run.warehouse.daily(tables.AUTH_LEDGER)
        self.tokens = run.warehouse.daily(tables.LEDGER_TOKENS)
        self._register = self.table.folder / "_register.json"

    def covers(self, run_day: date) -> bool:
        """Return whether the ledger has been loaded on ``run_day`` or later."""
        return any(day >= run_day for day in self._entered()[0])

    def extend(self) -> int:
        """Update the ledger with the feed's loads before the run day and return the number of rows written.

        A rerun writes nothing unless the feed has changed. A skipped run day is included in the next one's partition.
        """
        (manifest_days, previous_loads), stored_days = (
            self._entered(),
            self.table.days(),
        )
        days = sorted(
            {*stored_days, max([self._run.day, *manifest_days, *stored_days])}
        )
        raw = filter_by_load_date(self._feed.raw, None, days[-1])
        if manifest_days:
            loads = fingerprint_loads(raw, previous_loads)
            # Keep the leading partitions that are in the manifest, still exist, and predate every feed change.
            invalid_days = {*days, *manifest_days} - set(manifest_days).intersection(
                stored_days
            )
            num_valid = min(
                bisect_right(
                    days,
                    min(find_changed_days(previous_loads, loads), default=date.max),
                ),
                bisect_left(days, min(invalid_days, default=date.max)),
            )
            if stale_days := set(days[num_valid:]).intersection(manifest_days):
                log.warning(
                    "the ledger no longer matches the feed; entering all again from partition %s",
                    min(stale_days),
                )
            rows_written = (
                self._enter(
                    days[num_valid - 1] if num_valid else None, days[num_valid:]
                )
                if days[num_valid:]
                else 0
            )
        else:
            initial_load = in_parallel(
                lambda _: fingerprint_loads(raw, {}), lambda _: self._enter(None, days)
            )
            loads, rows_written = initial_load(self._run)
        self._register.write_json(
            {"days": [day.isoformat() for day in days], "loads": loads_to_json(loads)}
        )
        return rows_written

    def authorisations(
        self,
        columns: Iterable[str] = AUTH_COLUMNS,
        where: str = "true",
        loaded_from: date | None = None,
        loaded_before: date | None = None,
    ) -> DataFrame:
        """Return one row per authorisation that matches ``where`` and was first loaded in the given date range.

        Load dates that the ledger does not cover yet are read from the feed.
        """
        partitions = self._partitions(loaded_from, loaded_before)
        auths = restore_derivable_ids(self.table.read(*partitions)).drop(PARTITION)
        if (loaded_before or date.max) > partitions[-1]:
            auths = auths.unionByName(self._new_auths(partitions[-1], loaded_before))
        in_range = filter_by_load_date(
            auths.withColumnRenamed("loaded_on", "as_of_date"),
            loaded_from,
            loaded_before,
        )
        return in_range.where(where).selectExpr(*dict.fromkeys(columns), "as_of_date")

    def copies(self, loaded_before: date | None = None) -> DataFrame:
        return self.authorisations(
            ["auth_id", *AUTH_COLUMNS], loaded_before=loaded_before
        )

    def used_tokens(self, loaded_before: date) -> DataFrame:
        self._require_reach(loaded_before)
        first_uses = self.tokens.read(*self._partitions(None, loaded_before))
        return first_uses.where(F.col("loaded_on") < loaded_before).select(TOKEN)

    def loads(self, loaded_before: date) -> LoadFingerprints:
        self._require_reach(loaded_before)
        return {
            day: load for day, load in self._entered()[1].items() if day < loaded_before
        }

    @cached_property
    def _feed(self) -> AuthFeed:
        return AuthFeed.of(self._run)

    def _entered(self) -> tuple[list[date], LoadFingerprints]:
        """Read the partition dates and feed fingerprints of the last completed ledger load from the manifest."""
        manifest = self._register.read_json() or {"days": [], "loads": {}}
        return [date.fromisoformat(day) for day in manifest["days"]], loads_from_json(
            manifest["loads"]
        )

    def _enter(self, since: date | None, days: Sequence[date]) -> int:
        """Overwrite the partitions for ``days``, which follow the ``since`` partition, in one pass."""
        when_clauses = " ".join(
            f"WHEN loaded_on < {day} THEN {day}" for day in map(day_literal, days)
        )
        partition = F.expr(f"CASE {when_clauses} END")
        auths = nullify_derivable_ids(self._new_auths(since, days[-1])).withColumn(
            PARTITION, partition
        )
        first_uses = self._new_tokens(since, days[-1]).withColumn(PARTITION, partition)
        rows_written, _ = in_parallel(
            lambda _: self.table.write_days(
                auths.sortWithinPartitions(PARTITION, "tran_date"), days
            ),
            lambda _: self.tokens.write_days(first_uses, days),
        )(self._run)
        return rows_written

    def _new_auths(self, since: date | None, before: date | None) -> DataFrame:
        raw = filter_by_load_date(self._feed.raw, since, before)
        num_buckets = _SORTS_PER_SPLIT if since is None else 1
        auths = deduplicate_auths(raw, num_buckets).withColumnRenamed(
            "as_of_date", "loaded_on"
        )
        if since is None:
            return auths
        incoming = clean_auths(raw)
        existing = _filter_to_matching_dates(
            self.table.read(*self._partitions(None, since)), incoming
        )
        candidates, _ = split_candidate_matches(
            existing, incoming, [TOKEN, "tran_ts", "tran_amount"]
        )
        return auths.join(
            restore_derivable_ids(candidates).select("auth_id"), "auth_id", "anti"
        )

    def _new_tokens(self, since: date | None, before: date) -> DataFrame:
        incoming = filter_by_load_date(self._feed.copies(), since, before)
        first_uses = (
            incoming.dropna(subset=TOKEN)
            .groupBy(TOKEN)
            .agg(F.min("as_of_date").alias("loaded_on"))
        )
        return (
            first_uses
            if since is None
            else first_uses.join(self.used_tokens(since), TOKEN, "anti")
        )

    def _partitions(
        self, loaded_from: date | None, loaded_before: date | None
    ) -> list[date]:
        """Return the partitions that overlap the load date range, or the last one if the range is after them all."""
        manifest_days = self._entered()[0]
        stored_days = self.table.days()
        if not manifest_days:
            raise MissingInputError("the authorisation ledger has not been loaded")
        *earlier_days, last_day = manifest_days[
            : bisect_left(manifest_days, loaded_before or date.max) + 1
        ]
        required_days = [
            *(day for day in earlier_days if day > (loaded_from or date.min)),
            last_day,
        ]
        if missing := set(required_days) - set(stored_days):
            raise MissingInputError(
                f"the authorisation ledger has lost its partition {min(missing)}; load it again"
            )
        return required_days

    def _require_reach(self, run_day: date) -> None:
        if not self.covers(run_day):
            raise MissingInputError(
                f"the authorisation ledger does not reach {run_day}"
            )


def resolve_auth_source(run: Run) -> AuthSource:
    """Return the ledger if it has been reconciled with the feed for the run day, otherwise the raw feed."""
    ledger = AuthLedger(run)
    if ledger.covers(run.day):
        return ledger
    log.info(
        "the authorisation ledger does not reach %s; reading the raw feed", run.day
    )
    return AuthFeed.of(run)


def _filter_to_matching_dates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep ``existing`` rows whose tran_date is null or occurs in ``incoming``, as duplicates always share a date.

    Two-digit years allow at most 36,525 dates. Passing them as literals lets predicate pushdown skip
    most of the ledger, whose files are sorted by date.
    """
    tran_dates = incoming.agg(F.collect_set("tran_date")).first()[0]
    return existing.where(
        F.col("tran_date").isin(tran_dates) | F.col("tran_date").isNull()
    )
