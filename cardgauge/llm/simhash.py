"""Near-duplicate detection with SimHash (Charikar 2002), using exact tiled comparison of fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. The
bound also holds per segment and adds up across segments. Distinct fingerprints are therefore bucketed
into tiles by segment popcounts, and two tiles are compared only if their counts are within the radius.
More segments prune more tile pairs but replicate each tile more often; the matches are the same.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.llm.frames import document_key, apply_text_udf, unique_column_name
from cardgauge.llm.links import to_star_edges, with_component_minimum
from cardgauge.operators.joins import lookup
from cardgauge.sources.scratch import stage, stage_and_count

SEED = 42

# Shuffling a fingerprint to another task costs about as much as this many comparisons.
_REPLICATION_COST_IN_COMPARISONS = 500

# Number of hashes whose bits are unpacked and counted per batch.
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of ``text`` as a signed long.

    A-Z is lowercased and text is split on ASCII whitespace. A bit is set if it is set in the XXH64 of over
    half the shingles. Text shorter than ``shingle_words`` forms one shingle; blank or null text returns 0.
    """
    require(shingle_words >= 1, "shingle_words must be at least 1")
    return apply_text_udf(partial(_compute_fingerprint, shingle_words), "long", text)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if their Hamming distance is at most ``radius``. Null and blank texts have
    fingerprint 0 and match like any other. ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = stage(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    groups = _find_group_representatives(
        fingerprints, F.col("doc_id"), radius, tile_size
    )
    return lookup(fingerprints, groups, "node").selectExpr(
        "doc_id", "node AS fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``simhash_groups`` component, preserving all columns.

    Keeps the lowest id, nulls last. Ties are broken by text hash, and exact duplicate rows are kept once.
    """
    fingerprints = stage(
        docs.select(
            document_key().alias("key"), simhash("text", shingle_words).alias("node")
        )
    )
    representatives = _find_group_representatives(
        fingerprints, F.col("key"), radius, tile_size
    ).where("least = leader")
    # Flatten the key into top-level columns so the join can reuse the dropDuplicates shuffle.
    key_cols = {
        unique_column_name(docs, field): document_key()[field]
        for field in ("id", "digest")
    }
    deduped = docs.withColumns(key_cols).dropDuplicates(list(key_cols))
    return deduped.join(
        representatives.select("leader.*").toDF(*key_cols), list(key_cols), "semi"
    ).drop(*key_cols)


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, tile_size: int, segments: int
) -> DataFrame:
    """Return edges (a, b) connecting exactly the distinct fingerprints (``node``) transitively within ``radius``."""
    bounds = pairwise(64 * i // segments for i in range(segments + 1))
    counts = (
        F.bit_count(F.shiftrightunsigned(F.shiftleft("node", start), 64 - end + start))
        for start, end in bounds
    )
    popcounts = nodes.select("node", F.array(*counts).alias("counts"))
    tile_counts = popcounts.groupBy("counts").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    salted = lookup(popcounts, tile_counts, "counts").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )
    tiles = stage(
        salted.groupBy("counts", "part").agg(F.collect_list("node").alias("members"))
    )

    # Keep one of each pair of opposite offsets, since two tiles only need to be compared once.
    offsets = [
        list(offset)
        for offset in _enumerate_segment_offsets(segments, radius)
        if offset >= (0,) * segments
    ]
    probes = tiles.withColumn(
        "step", F.explode(F.from_json(F.lit(str(offsets)), "array<array<int>>"))
    ).selectExpr(
        "zip_with(counts, step, (count, change) -> count + change) AS counts",
        "forall(step, change -> change = 0) AS at_home",
        "part AS visitor_part",
        "members AS visitors",
    )
    tile_pairs = lookup(probes, tiles, "counts").where(
        "NOT at_home OR visitor_part <= part"
    )
    return tile_pairs.select("visitors", "members").mapInArrow(
        partial(_compare_tiles, radius), "a long, b long"
    )


def _find_group_representatives(
    fingerprints: DataFrame, sort_key: Column, radius: int, tile_size: int
) -> DataFrame:
    """Return each distinct ``node`` with the minimum sort key of its rows (``least``) and its group (``leader``)."""
    require(
        0 <= radius <= 64 and tile_size >= 1,
        "radius must be from 0 to 64, and tile_size at least 1",
    )
    nodes, node_count = stage_and_count(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("least"))
    )
    edges = find_near_duplicate_edges(
        nodes, radius, tile_size, _choose_segment_count(node_count, radius)
    )
    return with_component_minimum(nodes, edges, "least", "leader")


def _choose_segment_count(node_count: int, radius: int) -> int:
    """Return the segment count minimising replication and comparison cost for ``node_count`` random fingerprints."""

    def estimate_cost(segments: int) -> float:
        num_offsets = sum(
            2**k * math.comb(segments, k) * math.comb(radius, k)
            for k in range(segments + 1)
        )
        bucket_size = node_count / (math.pi * 64 / segments) ** (segments / 2)
        return (num_offsets + 1) * (_REPLICATION_COST_IN_COMPARISONS + bucket_size)

    return min(range(1, 33), key=estimate_cost)


def _enumerate_segment_offsets(segments: int, radius: int) -> list[tuple[int, ...]]:
    """Return all popcount offset vectors of length ``segments`` with an L1 norm of at most ``radius``."""
    if segments == 0:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _enumerate_segment_offsets(segments - 1, radius - abs(delta))
    ]


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left_tile, right_tile in zip(*batch.columns, strict=True):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            within_radius = (
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            if within_radius.any():
                left_idx, right_idx = np.divmod(
                    np.flatnonzero(within_radius), len(right)
                )
                edges.append(to_star_edges(left[left_idx], right[right_idx]))
        if edges:
            yield pa.record_batch(
                list(to_star_edges(*np.concatenate(edges, axis=1))), names=["a", "b"]
            )
