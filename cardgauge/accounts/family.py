"""Define and compute families of account attributes."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.cards.crossref import ACCOUNT
from cardgauge.functions.expressions import to_select_exprs
from cardgauge.functions.windows import LOOK_BACK_DAYS
from cardgauge.operators.joins import join_one_to_one, union_all
from cardgauge.sources.scratch import stage

# An account whose recent authorisation count exceeds this is a skewed key, too large for a single task.
SKEW_THRESHOLD_ROWS = 500_000

_SMALL_PARTITION_ROWS = 20_000


@dataclass(frozen=True)
class Family:
    """Related attributes computed from an account's authorisations.

    Attributes:
        compute: Aggregates authorisations to one row per account. Families that share the same
            function are computed together, in one aggregation.
        reads: The authorisation columns required in addition to ``age`` and ``cents``.
        attributes: Output columns, as aggregate expressions over the columns that ``compute`` prepares.
        measures: Per-authorisation expressions that the attributes sum.
        marks: Boolean flags that measures reference by name. They can be shuffled instead of their source columns.
        horizon: The maximum authorisation age, in days, that can affect the attributes.
    """

    compute: Callable[[DataFrame, Sequence["Family"]], DataFrame]
    reads: tuple[str, ...]
    attributes: Mapping[str, str]
    measures: Mapping[str, str] = field(default_factory=dict)
    marks: Mapping[str, str] = field(default_factory=dict)
    horizon: int = LOOK_BACK_DAYS


def merge_mappings(mappings: Iterable[Mapping[str, str]]) -> dict[str, str]:
    return {
        name: expression for mapping in mappings for name, expression in mapping.items()
    }


def with_flags(auths: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Add the flag columns of ``families`` that are missing from ``auths``. Null conditions become false."""
    flags = merge_mappings(family.marks for family in families)
    missing = {
        name: f"coalesce({condition}, false)"
        for name, condition in flags.items()
        if name not in auths.columns
    }
    return auths.selectExpr("*", *to_select_exprs(missing))


def compute_families(auths: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Return one row per account in ``auths`` with the attributes of all ``families``."""
    flagged = with_flags(auths, families)
    compute_fns = dict.fromkeys(family.compute for family in families)
    first, *others = (
        compute(flagged, [family for family in families if family.compute is compute])
        for compute in compute_fns
    )
    return join_one_to_one(first, others, ACCOUNT)


def compute_families_single_shuffle(
    auths: DataFrame,
    families: Sequence[Family],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Run ``compute_families`` with one shared shuffle. ``auths`` should be materialised and have few columns.

    Most accounts have so few rows that partial aggregates would be larger, so their rows are shuffled directly.
    Only skewed accounts, at most one per ``skew_threshold`` rows, are pre-aggregated map-side.
    """
    is_recent = f"age <= {max(family.horizon for family in families)}"
    account_counts = stage(
        auths.groupBy(ACCOUNT).agg(F.expr(f"count_if({is_recent}) AS size"))
    )
    total_rows, max_rows = account_counts.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    # A placeholder row, outside every window, preserves accounts that have only older authorisations.
    recent = union_all([auths.where(is_recent), account_counts.select(ACCOUNT)])
    if max_rows <= skew_threshold:
        return compute_families(_repartition_by_account(recent, total_rows), families)
    skewed = F.broadcast(account_counts.where(F.col("size") > skew_threshold))
    subsets = _repartition_by_account(
        recent.join(skewed, ACCOUNT, "anti"), total_rows
    ), recent.join(skewed, ACCOUNT, "semi")
    return union_all(compute_families(subset, families) for subset in subsets)


def _repartition_by_account(auths: DataFrame, row_count: int) -> DataFrame:
    """Repartition by account, allowing AQE to coalesce partitions only when they are small.

    AQE uses compressed size, which is a fraction of the memory the aggregations need.
    """
    num_partitions = int(auths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if row_count < num_partitions * _SMALL_PARTITION_ROWS:
        return _shared(auths.repartition(ACCOUNT))
    return _shared(auths.repartition(num_partitions, ACCOUNT))


def _shared(shuffled: DataFrame) -> DataFrame:
    """Observe every column to prevent column pruning, so that all consumers reuse the same shuffle."""
    return shuffled.observe(
        f"gathered_{uuid4().hex}",
        *(F.count(name).alias(name) for name in shuffled.columns),
    )
