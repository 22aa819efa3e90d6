"""Bounded, deterministic sampling of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.llm.frames import unit_hash
from cardgauge.operators.joins import lookup
from cardgauge.sources.scratch import stage


def sample_binary_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample whole documents (``doc_id``, ``text``, ``key``) with a 0/1 ``label`` joined from ``labels`` by id.

    Null labels and null ids are ignored. Multiple labels for an id are resolved by majority vote; ties give 1.
    """
    majority_label = (F.avg(label_col) >= 0.5).cast("int")
    doc_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(majority_label.alias("label"))
    )
    candidates = (
        lookup(docs.select("doc_id", *_key_and_size()), doc_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    return _sample_within_limits(
        docs, candidates.orderBy("key"), max_examples, max_bytes
    )


def sample_balanced_examples(
    docs: DataFrame, label_col: str, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample documents stratified by ``label_col``, with roughly equal class sizes where there are enough rows.

    Returns the same columns as ``sample_binary_examples``. Duplicate rows use their minimum label.
    """
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        *_key_and_size(), F.col(label_col).alias("label")
    )
    candidates = stage(
        labelled.groupBy("key", "size").agg(F.min("label").alias("label"))
    )
    with_class_counts = lookup(candidates, candidates.groupBy("label").count(), "label")
    return _sample_within_limits(
        docs,
        with_class_counts.orderBy(unit_hash("key") * F.col("count"), "key"),
        max_examples,
        max_bytes,
    )


def _key_and_size() -> tuple[Column, Column]:
    return F.xxhash64("doc_id", "text").alias("key"), F.coalesce(
        F.octet_length("text"), F.lit(0)
    ).alias("size")


def _sample_within_limits(
    docs: DataFrame, candidates: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Greedily select from the first ``max_examples`` candidates up to ``max_bytes`` in total, and deduplicate."""
    top_candidates = (
        candidates.limit(max_examples).select("key", "size", "label").toArrow()
    )
    fits, remaining_bytes = [], max_bytes
    for size in top_candidates["size"].to_numpy().tolist():
        fits.append(size <= remaining_bytes)
        remaining_bytes -= size * fits[-1]
    selected = top_candidates.filter(pa.array(fits, pa.bool_())).select(
        ["key", "label"]
    )
    keys = docs.sparkSession.createDataFrame(
        selected, candidates.select("key", "label").schema
    )
    return (
        docs.select("doc_id", "text", _key_and_size()[0])
        .join(F.broadcast(keys), "key")
        .distinct()
    )
