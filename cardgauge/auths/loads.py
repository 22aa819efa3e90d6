"""Detect late-arriving, appended or corrected loads of the authorisation feed.

An incremental job records a checksum for every load date it has processed, and compares them
with the feed's current checksums on its next run.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.functions.text import row_hash
from cardgauge.sources.feeds import input_files_fingerprint, aggregate_checksum


class LoadFingerprint(NamedTuple):
    """A checksum of a daily load's ``content`` and a fingerprint of its input ``files``."""

    content: str
    files: str | None


LoadFingerprints = dict[date, LoadFingerprint]


def fingerprint_loads(raw: DataFrame, previous: LoadFingerprints) -> LoadFingerprints:
    """Fingerprint each load in ``raw``, reading only the days whose files differ from those in ``previous``."""
    file_fingerprints = {}
    if previous:
        file_fingerprints = dict(
            raw.groupBy("as_of_date").agg(input_files_fingerprint(raw)).collect()
        )
    unchanged = {
        day: load
        for day, load in previous.items()
        if load.files and load.files == file_fingerprints.get(day)
    }
    changed_rows = (
        raw.where(
            F.col("as_of_date").isin(list(file_fingerprints.keys() - unchanged.keys()))
        )
        if previous
        else raw
    )
    checksums = changed_rows.groupBy("as_of_date").agg(
        aggregate_checksum(F.expr(row_hash(raw.columns))),
        input_files_fingerprint(changed_rows),
    )
    return unchanged | {
        day: LoadFingerprint(content, files)
        for day, content, files in checksums.collect()
    }


def find_changed_days(
    previous: LoadFingerprints, current: LoadFingerprints
) -> list[date]:
    """Return the load dates that were added, removed or whose content changed, oldest first."""
    checksums = (
        {(day, load.content) for day, load in loads.items()}
        for loads in (previous, current)
    )
    return sorted({day for day, _ in set.symmetric_difference(*checksums)})


def loads_to_json(loads: LoadFingerprints) -> dict[str, LoadFingerprint]:
    return {day.isoformat(): load for day, load in loads.items()}


def loads_from_json(payload: dict[str, list]) -> LoadFingerprints:
    return {
        date.fromisoformat(day): LoadFingerprint(*load) for day, load in payload.items()
    }
