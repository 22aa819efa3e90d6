"""Distributed suffix array construction and repeat detection over integer sequences.

Suffixes are ranked by prefix doubling (Manber and Myers 1993): level k ranks their first 2^k
symbols using two ranks from the previous level. Fully ranked sequences are excluded from later levels,
so a long sequence only adds passes over its own rows. No group is larger than one sequence or one block
of the array, so frequent symbols cannot create oversized groups.

Input rows have a unique numeric id ``sequence``, which defines their order, and a ``symbols`` array.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardgauge.llm.frames import with_row_index
from cardgauge.operators.joins import null_safe_join, union_all
from cardgauge.sources.scratch import stage

_UNLIMITED = np.iinfo(np.int32).max


def find_longest_repeats(sequences: DataFrame, block_size: int = 2048) -> DataFrame:
    """Return the ``length`` of the longest substring at each (``sequence``, ``offset``) that also starts earlier.

    Positions with no repeat are omitted. Suffixes with a common prefix form an interval of the suffix
    array. Intervals are resolved block by block; only the earliest suffix of an interval that touches
    a block boundary is carried over to a larger block.
    """
    suffix_array, suffix_count = build_suffix_array(sequences)
    pending = suffix_array.withColumns({"length": F.lit(0), "open": F.lit(True)})
    schema = "index long, sequence long, offset int, lcp int, length int, open boolean"
    resolved, span = [], block_size
    while True:
        scanned = pending.groupBy(F.expr(f"index div {span}")).applyInArrow(
            _match_suffixes_in_block, schema
        )
        if span >= suffix_count:
            return (
                union_all([*resolved, scanned])
                .where("length > 0")
                .select("sequence", "offset", "length")
            )
        scanned = stage(scanned)
        resolved.append(scanned.where("NOT open"))
        pending = scanned.where("open")
        span = span * max(2, block_size // 8)


def build_suffix_array(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Return the suffixes (``sequence``, ``offset``) with their ``index`` in sort order, and the suffix count.

    ``lcp`` is the length of the longest common prefix (LCP) with the preceding suffix.
    """
    levels = _build_rank_levels(sequences)
    fully_ranked = union_all(
        level.where(F.col("size") <= 1 << k) for k, level in enumerate(levels)
    )
    suffixes = fully_ranked.selectExpr(
        "sequence", "offset", "size - offset AS remaining", "ranks"
    )
    suffix_array, suffix_count = with_row_index(suffixes, "ranks", "sequence", "offset")
    previous = suffix_array.selectExpr(
        "index + 1 AS index", "struct(sequence, offset, remaining, ranks) AS other"
    )
    equal_levels = "size(filter(zip_with(ranks, other.ranks, (own, its) -> own = its), equal -> equal))"
    neighbours = suffix_array.join(previous, "index", "left").selectExpr(
        "index",
        "sequence",
        "offset",
        "other.sequence AS other_sequence",
        "other.offset AS other_offset",
        "least(remaining, coalesce(other.remaining, 0)) AS most",
        f"int(least(most, shiftrightunsigned(shiftleft(1L, {equal_levels}), 1))) AS lcp",
    )
    return (
        _refine_lcp(stage(neighbours), levels).select(
            "index", "sequence", "offset", "lcp"
        ),
        suffix_count,
    )


def _build_rank_levels(sequences: DataFrame) -> list[DataFrame]:
    """Return the active suffixes of each level, with their current ``rank`` and all ``ranks`` up to that level."""
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 1
    with_size = sequences.withColumn("size", F.size("symbols"))
    symbols = with_size.selectExpr(
        "sequence", "size", "posexplode(symbols) AS (offset, rank)"
    )
    levels = [symbols.withColumn("ranks", F.array("rank"))]
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    for step in (1 << k for k in range((max_length - 1).bit_length())):
        active = (
            levels[-1].where(F.col("size") > step).withColumnRenamed("rank", "front")
        )
        pairs = active.withColumn("back", F.lead("front", step).over(sequence_window))
        ordered = (
            pairs.select("front", "back")
            .distinct()
            .orderBy("front", F.asc_nulls_first("back"))
        )
        ranked = null_safe_join(
            pairs,
            ordered.withColumn("rank", F.monotonically_increasing_id()),
            ["front", "back"],
        )
        columns = (
            "sequence",
            "size",
            "offset",
            "rank",
            "array_append(ranks, rank) AS ranks",
        )
        levels.append(stage(ranked.selectExpr(*columns).hint("rebalance")))
    return levels


def _refine_lcp(neighbours: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Refine ``lcp`` from a power-of-two lower bound to its exact value, resolving one bit per lower level."""
    needs_refinement = F.expr("lcp > 1 AND lcp < most")
    pairs = neighbours.where(needs_refinement)
    max_lcp = pairs.agg(F.max("lcp")).first()[0] or 1
    for k in reversed(range(max_lcp.bit_length() - 1)):
        for side in ("", "other_"):
            ranks = levels[k].selectExpr(
                f"sequence AS {side}sequence", "offset AS next", f"rank AS {side}rank"
            )
            pairs = pairs.withColumn("next", F.col(f"{side}offset") + F.col("lcp"))
            pairs = pairs.join(ranks, [f"{side}sequence", "next"], "left")
        pairs = pairs.withColumn(
            "lcp", F.expr(f"lcp + if(rank = other_rank, {1 << k}, 0)")
        )
        pairs = pairs.select(neighbours.columns)
    return neighbours.where(~needs_refinement).union(pairs)


def _match_suffixes_in_block(block: pa.Table) -> pa.Table:
    """Match suffixes against earlier ones in the block, and mark those needing cross-block matching as ``open``.

    A suffix is resolved once its match within the block is at least as long as any possible match
    outside it. The earlier suffix it matched represents it in later passes.
    """
    block = block.sort_by("index")
    lcp = block["lcp"].to_numpy().copy()
    next_lcp = np.append(lcp[1:], _UNLIMITED)
    positions = list(
        zip(
            block["sequence"].to_numpy().tolist(),
            block["offset"].to_numpy().tolist(),
            strict=True,
        )
    )
    left_lcp = _lcp_with_earlier_suffix(positions, lcp.tolist())
    right_lcp = _lcp_with_earlier_suffix(
        reversed(positions), reversed(next_lcp.tolist())
    )[::-1]
    length = np.max([block["length"].to_numpy(), left_lcp, right_lcp], axis=0).astype(
        np.int32
    )
    unresolved = length < np.maximum(
        np.minimum.accumulate(lcp), np.minimum.accumulate(next_lcp[::-1])[::-1]
    )
    lcp[unresolved] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(unresolved)[:-1] + 1)
    )
    passthrough_cols = {name: block[name] for name in ("index", "sequence", "offset")}
    return pa.table(
        passthrough_cols | {"lcp": lcp, "length": length, "open": unresolved}
    )


def _lcp_with_earlier_suffix(
    positions: Iterable[tuple[int, int]], adjacent_lcps: Iterable[int]
) -> list[int]:
    """Return each suffix's LCP with the nearest preceding entry that has an earlier position, or 0 if none does."""
    match_lengths, stack = [], []
    for position, lcp in zip(positions, adjacent_lcps, strict=True):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        match_lengths.append(lcp if stack else 0)
        stack.append((position, match_lengths[-1]))
    return match_lengths
