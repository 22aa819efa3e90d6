"""Clean, parse, classify and deduplicate raw authorisation rows.

The feed has no IDs and resends rows, sometimes days later and with different padding. Rows that
are identical after cleaning count as one authorisation, which keeps its earliest load date.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.auths.loads import LoadFingerprints, fingerprint_loads
from cardgauge.cards.crossref import TOKEN
from cardgauge.functions.codes import OUTCOME_TRANCODES
from cardgauge.functions.expressions import to_select_exprs, classify, day_literal
from cardgauge.functions.text import (
    DATE_PATTERN,
    TIME_PATTERN,
    cleaned,
    fingerprint,
    full_match,
    pack_key,
    parse_as,
    row_hash,
    zero_pad,
)
from cardgauge.operators.joins import null_safe_join, union_all
from cardgauge.operators.sieve import split_candidate_duplicates
from cardgauge.plans.run import Run
from cardgauge.sources.schemas import FEED_SCHEMAS

IS_APPROVED = "outcome = 'approved'"
IS_DECLINED = "outcome = 'declined'"
IS_DECIDED = "outcome IN ('approved', 'declined')"

AUTH_COLUMNS = tuple(
    """card_token tran_date tran_ts outcome trancode tran_amount total_pay_amt merchant_id merchant_name
    mcc country_cd entry_mode special_cond ecom_ind ucaf_cd aav_ctrl card_tier cvv2_outcome avs_outcome
    vaa_score r3_score ems_score strategy""".split()
)

_TEXT_FIELDS = [
    name
    for name, data_type in FEED_SCHEMAS["card_auths"].items()
    if data_type == "string"
]
_NUMERIC_FIELDS = [
    name
    for name in FEED_SCHEMAS["card_auths"]
    if name not in (*_TEXT_FIELDS, "as_of_date")
]
_PASSTHROUGH_FIELDS = [
    name for name in AUTH_COLUMNS if name in FEED_SCHEMAS["card_auths"]
]

_DATE_PARTS_SQL = "'20', trim(date_yy), '-', trim(date_mm), '-', trim(date_dd)"
_TIMESTAMP_SQL = f"concat({_DATE_PARTS_SQL}, ' ', trim(time_hh), ':', trim(time_mm), ':', trim(time_ss))"

# Expressions that derive each authorisation column from a raw row. Invalid dates and times become null.
_CLEANING_EXPRS = {
    name: cleaned(name) if name in _TEXT_FIELDS else name for name in AUTH_COLUMNS
} | {
    "tran_date": parse_as(f"concat({_DATE_PARTS_SQL})", "date"),
    "tran_ts": f"try_cast(if({full_match(_TIMESTAMP_SQL, f'{DATE_PATTERN} {TIME_PATTERN}')}, {_TIMESTAMP_SQL}, NULL) AS TIMESTAMP_NTZ)",
    "outcome": classify("trim(trancode)", OUTCOME_TRANCODES, "other"),
    "entry_mode": zero_pad(cleaned("entry_mode"), 2),
}

# Normalise each raw text field so that duplicates compare equal.
_COMPARISON_EXPRS = {name: f"trim({name})" for name in _TEXT_FIELDS} | {
    "entry_mode": _CLEANING_EXPRS["entry_mode"]
}

# Duplicates always match on these keys, while distinct authorisations rarely do.
_DATETIME_FIELDS = ("date_yy", "date_mm", "date_dd", "time_hh", "time_mm", "time_ss")
_DEDUP_BLOCKING_KEYS = [
    *map(cleaned, (TOKEN, "merchant_id", *_DATETIME_FIELDS)),
    "tran_amount",
]

# Up to this many columns, shuffling every row costs little more than finding the candidate duplicates.
_MAX_NARROW_COLUMNS = 8


class AuthSource(Protocol):
    """Interface for reading authorisations from either the raw feed or the ledger built from it."""

    def authorisations(
        self,
        columns: Iterable[str] = AUTH_COLUMNS,
        where: str = "true",
        loaded_from: date | None = None,
        loaded_before: date | None = None,
    ) -> DataFrame:
        """Return ``columns`` and as_of_date for authorisations matching ``where`` and first loaded in the range."""

    def copies(self, loaded_before: date | None = None) -> DataFrame:
        """Return each authorisation at least once, with its ``auth_id``, for callers that tolerate duplicates."""

    def used_tokens(self, loaded_before: date) -> DataFrame:
        """Return each card_token with at least one authorisation, regardless of age."""

    def loads(self, loaded_before: date) -> LoadFingerprints:
        """Return the fingerprints of the feed loads that the authorisations come from."""


@dataclass(frozen=True)
class AuthFeed:
    """The raw feed, in which a row may be resent after any number of days."""

    raw: DataFrame

    @classmethod
    def of(cls, run: Run) -> "AuthFeed":
        return cls(run.feed("card_auths"))

    def authorisations(
        self,
        columns: Iterable[str] = AUTH_COLUMNS,
        where: str = "true",
        loaded_from: date | None = None,
        loaded_before: date | None = None,
    ) -> DataFrame:
        """Return one row per authorisation that matches ``where`` and was first loaded in the given date range.

        Deduplication is a job's largest shuffle, so callers specify the ``columns`` they need, and ``where``
        is applied before it. Earlier loads are only needed to detect duplicates, so their rows are shuffled only
        if they share a transaction date with a requested row. Two-digit years allow at most 36,525 such dates.
        When many columns are requested over the full history, only candidate duplicates are shuffled.
        """
        output_columns = list(dict.fromkeys(columns))
        loaded = filter_by_load_date(self.raw, None, loaded_before)
        if loaded_from is not None or len(output_columns) <= _MAX_NARROW_COLUMNS:
            return _deduplicate_by_first_load(
                loaded, output_columns, where, loaded_from
            )
        candidates, unique_rows = split_candidate_duplicates(
            loaded, _DEDUP_BLOCKING_KEYS
        )
        unique_auths = (
            _clean_columns(unique_rows, output_columns)
            .where(where)
            .selectExpr(*output_columns, "as_of_date")
        )
        return unique_auths.union(
            _deduplicate_by_first_load(candidates, output_columns, where, None)
        )

    def copies(self, loaded_before: date | None = None) -> DataFrame:
        """Return the cleaned rows, including duplicates, each with its own load date. Requires no shuffle."""
        return clean_auths(filter_by_load_date(self.raw, None, loaded_before))

    def used_tokens(self, loaded_before: date) -> DataFrame:
        return self.copies(loaded_before).select(TOKEN).dropna().distinct()

    def loads(self, loaded_before: date) -> LoadFingerprints:
        return fingerprint_loads(filter_by_load_date(self.raw, None, loaded_before), {})


def clean_auths(raw: DataFrame) -> DataFrame:
    """Clean, parse and classify each raw row, and add an ``auth_id`` that its duplicates share.

    The transformation is stateless, so it also works on streaming DataFrames.
    """
    return _with_auth_id(_clean_columns(raw, AUTH_COLUMNS))


def deduplicate_auths(raw: DataFrame, num_buckets: int = 1) -> DataFrame:
    """Clean rows as ``clean_auths`` does, keeping only the earliest load of each authorisation.

    Only candidate duplicates are shuffled. Other rows are hashed by card into ``num_buckets`` tasks per input split.
    """
    candidates, unique_rows = split_candidate_duplicates(raw, _DEDUP_BLOCKING_KEYS)
    grouped = _clean_columns(candidates, AUTH_COLUMNS).groupBy(
        *AUTH_COLUMNS, "remainder"
    )
    bucketed = union_all(
        unique_rows.where(f"pmod(xxhash64(trim({TOKEN})), {num_buckets}) = {bucket}")
        for bucket in range(num_buckets)
    )
    return clean_auths(bucketed).union(
        _with_auth_id(grouped.agg(F.min("as_of_date").alias("as_of_date")))
    )


def nullify_derivable_ids(auths: DataFrame) -> DataFrame:
    """Set ``auth_id`` to null where the other columns determine it, i.e. where the raw date and time were valid."""
    return auths.withColumn("auth_id", F.expr("if(tran_ts IS NULL, auth_id, NULL)"))


def restore_derivable_ids(auths: DataFrame) -> DataFrame:
    """Reverse ``nullify_derivable_ids``. A non-null tran_ts uniquely determines the six raw date and time fields."""
    ts_parts = [
        f"substr(string(tran_ts), {start}, 2)" for start in (3, 6, 9, 12, 15, 18)
    ]
    return auths.withColumn(
        "auth_id",
        F.expr(f"coalesce(auth_id, {fingerprint([*_PASSTHROUGH_FIELDS, *ts_parts])})"),
    )


def is_verification_failure(column: str) -> str:
    """Return a SQL predicate matching a CVV2 or AVS result code of 1, with or without leading zeros."""
    return f"{column} = '1' OR ({column} LIKE '0%1' AND {full_match(column, '0+1')})"


def filter_by_load_date(
    df: DataFrame, loaded_from: date | None, loaded_before: date | None
) -> DataFrame:
    """Filter to load dates from ``loaded_from`` (inclusive) to ``loaded_before`` (exclusive). None means unbounded."""
    if loaded_from is not None:
        df = df.where(f"as_of_date >= {day_literal(loaded_from)}")
    if loaded_before is not None:
        df = df.where(f"as_of_date < {day_literal(loaded_before)}")
    return df


def _deduplicate_by_first_load(
    raw: DataFrame, columns: Sequence[str], where: str, loaded_from: date | None
) -> DataFrame:
    auths = _clean_columns(raw, columns).where(where)
    if loaded_from is not None:
        tran_dates = (
            filter_by_load_date(auths, loaded_from, None).select("tran_date").distinct()
        )
        auths = null_safe_join(auths, F.broadcast(tran_dates), "tran_date", "semi")
    # Hash the rest of the deduplication key into 128 bits to reduce the shuffle size.
    key_hashes = [
        F.expr(row_hash(["remainder", *_NUMERIC_FIELDS], seed)) for seed in (1, 2)
    ]
    first_loads = auths.groupBy(*columns, *key_hashes).agg(
        F.min("as_of_date").alias("as_of_date")
    )
    return filter_by_load_date(first_loads, loaded_from, None).selectExpr(
        *columns, "as_of_date"
    )


def _clean_columns(raw: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Clean all columns, and pack the text fields not in ``key_columns`` into ``remainder`` for deduplication."""
    remainder = pack_key(
        expression
        for name, expression in _COMPARISON_EXPRS.items()
        if name not in key_columns
    )
    return raw.selectExpr(
        *to_select_exprs(_CLEANING_EXPRS | {"remainder": remainder}), "as_of_date"
    )


def _with_auth_id(auths: DataFrame) -> DataFrame:
    return auths.selectExpr(
        f"{fingerprint([*_PASSTHROUGH_FIELDS, 'remainder'])} AS auth_id",
        *AUTH_COLUMNS,
        "as_of_date",
    )
