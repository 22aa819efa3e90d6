"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors share the same nearest reference points, or pivots (Chavez et al. 2008; Tellez et al.
2011). Each distinct vector gets a signature of its nearest pivots in order, and is added to the posting
lists of the first few. Pairs in a list that share enough pivots are candidates, and a candidate becomes
an edge only if its exact cosine similarity meets the threshold. Long lists are compared in tiles, and
tasks return counts and spanning edges, so the pairs in a dense cluster are never materialised as rows.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.llm.links import to_star_edges, with_component_minimum
from cardgauge.operators.joins import lookup, null_safe_join
from cardgauge.sources.scratch import stage, stage_and_count

# Number of similarity matrix cells per batch when computing pivot signatures.
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot index.

    The pivot count is ``pivots_per_root`` times the square root of the number of distinct vectors, drawn
    from a sample of at most ``max_pivot_values`` scalar values in total. A vector's signature is its
    ``nearest`` pivots, and it is indexed under the first ``listed``. Candidate pairs share at least
    ``min_shared`` pivots.

    On random 64-dimensional pairs with a cosine similarity of exactly 0.95, the defaults give 99% recall
    with up to 16,000 pivots, and 93% at the maximum pivot count. Recall is higher for more similar pairs.
    """

    pivots_per_root: float = 4.0
    max_pivot_values: int = 1 << 24
    nearest: int = 16
    listed: int = 5
    min_shared: int = 5
    tile_size: int = 1024


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows into connected components of near duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts the other
    rows found with a cosine similarity of at least ``threshold``, including exact duplicates.
    ``component_id`` is the minimum id in the component, and ``kept`` is true if that is the row's own id.
    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing, and vectors
    of different dimensions never match. A component's id is null only if all of its ids are null.
    """
    require(0 < threshold <= 1, "threshold must be above 0 and at most 1")
    require(
        1 <= index.listed <= index.nearest < 256,
        "an index needs 1 <= listed <= nearest < 256",
    )
    input_df = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    is_valid = F.expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    digest = F.struct(
        F.xxhash64("vector").alias("high"),
        F.xxhash64(F.size("vector"), "vector").alias("low"),
    )
    distinct_df = (
        input_df.where(is_valid)
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    )
    nodes, n_nodes = stage_and_count(
        distinct_df.withColumns(
            {"digest": digest, "node": F.monotonically_increasing_id()}
        )
    )

    pivots = _choose_pivots(nodes, n_nodes, threshold, index)
    matches = stage(
        _find_neighbours(_with_nearest_pivots(nodes, pivots, index), threshold, index)
    )
    degrees = matches.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    edges = matches.selectExpr("node AS a", "root AS b")
    components = with_component_minimum(
        nodes.drop("vector"), edges, "least", "leader"
    ).join(degrees, "node", "left")
    members = input_df.select("vec_id", F.when(is_valid, digest).alias("digest"))
    return null_safe_join(members, components, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(neighbours, 0) AS n_links",
        "bigint(coalesce(leader, vec_id)) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )


def _choose_pivots(
    nodes: DataFrame, n_nodes: int, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample well-separated vectors as pivots, since noise would determine the ranking of near-duplicate pivots."""
    dim = nodes.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if dim is None:
        return np.ones((1, 1))
    sample_size = max(
        1,
        min(
            math.ceil(index.pivots_per_root * math.sqrt(n_nodes)),
            index.max_pivot_values // dim,
        ),
    )
    sample_table = (
        nodes.where(F.size("vector") == dim)
        .orderBy("digest")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    sample = _normalise_rows(_to_matrix(sample_table["vector"])).astype(np.float32)
    cos_double_angle = min(2 * threshold**2 - 1, 0.99)
    batch_size = max(1, _CELLS_PER_BATCH // len(sample))
    is_redundant = [
        np.tril(
            sample[start : start + batch_size] @ sample[: start + batch_size].T
            > cos_double_angle,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(sample), batch_size)
    ]
    return sample[~np.concatenate(is_redundant)]


def _with_nearest_pivots(
    nodes: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    """Add each node's ``nearest`` pivots, ordered by distance."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)
    k = min(index.nearest, len(pivots))

    @F.arrow_udf("array<int>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        pivot_ids = _nearest_pivots(vectors, broadcast_pivots.value, k)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * k, pivot_ids.ravel()
        )

    signature_columns = {"width": F.size("vector"), "nearest": find_nearest("vector")}
    return stage(
        nodes.select("node", "copies", "vector").withColumns(signature_columns)
    )


def _find_neighbours(
    signatures: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return, per tile pair and matched ``node``, the number of matching rows and a ``root`` it is connected to."""
    postings = signatures.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.listed))
    )
    list_sizes = postings.groupBy("width", "pivot").count().where("count > 1")
    tiled = lookup(postings, list_sizes, ["width", "pivot"]).withColumn(
        "parts", F.ceil(F.col("count") / index.tile_size)
    )
    replicated = tiled.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS part",
        "explode(sequence(0, parts - 1)) AS visited",
    )
    keyed = replicated.withColumns(
        {"low": F.least("part", "visited"), "high": F.greatest("part", "visited")}
    )

    def compare(members: pa.Table) -> pa.Table:
        return _compare_tiles(members, threshold, index)

    tile_pairs = keyed.groupBy("width", "pivot", "low", "high")
    return tile_pairs.applyInArrow(compare, "node long, neighbours long, root long")


def _nearest_pivots(vectors: pa.Array, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return each vector's ``k`` most similar pivots. Pivots are truncated or wrapped to match its dimension."""
    pivot_ids = np.empty((len(vectors), k), np.int32)
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        resized_pivots = (
            pivots
            if dim == pivots.shape[1]
            else pivots.take(np.arange(dim), axis=1, mode="wrap")
        )
        row_indices = np.flatnonzero(dims == dim)
        batch_size = max(1, _CELLS_PER_BATCH // len(pivots))
        for rows in np.split(
            row_indices, range(batch_size, len(row_indices), batch_size)
        ):
            distances = (
                -_normalise_rows(_to_matrix(vectors.take(rows))).astype(np.float32)
                @ resized_pivots.T
            )
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            pivot_ids[rows] = np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
    return pivot_ids


def _compare_tiles(members: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    pivot, low, high = (members[name][0].as_py() for name in ("pivot", "low", "high"))
    left, right = (
        np.flatnonzero(members["part"].to_numpy() == tile) for tile in (low, high)
    )
    signatures = _to_matrix(members["nearest"])
    count_shared = partial(_count_shared_pivots, signatures[left], signatures[right])
    candidates = count_shared(index.nearest) >= min(
        index.min_shared, signatures.shape[1]
    )
    # Deduplicate pairs that appear in several posting lists by counting them only under the lowest pivot id.
    candidates &= count_shared(index.listed, pivot) == 0
    if low == high:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    unit_vectors = _normalise_rows(_to_matrix(members["vector"]))
    left_idx, right_idx = np.nonzero(
        candidates[row_mask][:, col_mask]
        & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    src, dst = left[left_idx], right[right_idx]

    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    degrees = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)
    node_order = np.argsort(nodes)
    roots = nodes.copy()
    linked_nodes, component_roots = to_star_edges(nodes[src], nodes[dst])
    roots[node_order[np.searchsorted(nodes, linked_nodes, sorter=node_order)]] = (
        component_roots
    )
    return pa.table({"node": nodes, "neighbours": degrees, "root": roots}).filter(
        degrees > 0
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, first: int, below: float = math.inf
) -> np.ndarray:
    """Count the pivots shared by each pair of rows from ``left`` and ``right``.

    Considers only the ``first`` pivots of each row, and only pivot ids less than ``below``. The membership
    matrix covers just the pivots present on both sides, so its size does not grow with the index.
    """
    left, right = left[:, :first], right[:, :first]
    common = np.intersect1d(left, right[right < below])
    left, right = (
        np.where(np.isin(side, common), common.searchsorted(side), len(common))
        for side in (left, right)
    )
    membership = np.zeros((len(common) + 1, len(right)), np.uint8)
    membership[right, np.arange(len(right))[:, None]] = right < len(common)
    return sum(membership[pivots] for pivots in left.T)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute value to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
