"""Clustering of near-duplicate pairs into connected components, without collecting any component in one place."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.operators.components import connected_components
from cardgauge.operators.joins import lookup


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges ``src[i]``-``dst[i]`` with one edge from each non-root node to its component's minimum node.

    A task that finds all pairs in a dense component then emits fewer edges than the component has nodes.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` in each ``node``'s connected component under ``edges`` (a, b)."""
    components = lookup(nodes, connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return lookup(
        components,
        components.groupBy("root").agg(F.min(value_col).alias(output_col)),
        "root",
    ).drop("root")
