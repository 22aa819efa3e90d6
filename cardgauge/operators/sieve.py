"""Bloom filtering that lets rows with no possible match skip a shuffle.

A Bloom filter of the relevant keys is broadcast to every task; its size is bounded regardless of key count.
It has no false negatives, but its false positive rate grows as it fills, so the candidate rows still need an
exact join or aggregation. Each of the two output DataFrames scans the input separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words; must be a power of two. Each key sets four bits in a single word.
FILTER_WORDS = 1 << 19

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
    for offset in (40, 46, 52, 58)
)


def split_candidate_matches(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches with ``other_df`` and definite non-matches. Key types must be identical."""
    return _split_by_bloom_filter(rows, on, other_df.selectExpr(_hash_sql(on)))


def split_candidate_duplicates(
    rows: DataFrame, key_exprs: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates on ``key_exprs`` and rows that are definitely unique."""
    return _split_by_bloom_filter(
        rows,
        key_exprs,
        rows.selectExpr(_hash_sql(key_exprs))
        .groupBy("_hash")
        .count()
        .where("count > 1"),
    )


def _hash_sql(key_exprs: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key_exprs)}) AS _hash"


def _split_by_bloom_filter(
    rows: DataFrame, key_exprs: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index = f"(_hash & {FILTER_WORDS - 1})"
    bloom_filter = hashes.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits")
    )
    probed_df = rows.selectExpr("*", _hash_sql(key_exprs)).join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left"
    )
    missing_bits = f"(~coalesce(_bits, 0L) & ({_BLOOM_MASK_SQL}))"
    return probed_df.where(f"{missing_bits} = 0").select(
        *rows.columns
    ), probed_df.where(f"{missing_bits} != 0").select(*rows.columns)
