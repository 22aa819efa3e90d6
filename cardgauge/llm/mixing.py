"""Mixing sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.llm.frames import (
    join_lookup,
    with_row_index,
    apply_text_udf,
    unit_hash,
    unique_column_name,
)
from cardgauge.operators.joins import null_safe_join
from cardgauge.sources.scratch import restage, stage

# Either a mapping from source to weight (missing sources get 0), or a sequence of weights assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return apply_text_udf(lambda value: len(value.split()), "long", text)


def compute_source_targets(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Compute each ``source``'s word count ``source_size``, ``target`` word count, sampling ``rate`` and ``seed``.

    A budget of ``total`` times the corpus word count is allocated by weight. Each target is capped at
    ``max_rate`` times the source size; the excess is redistributed by weight, or dropped if no source has
    capacity. Null is a separate source, duplicate rows are counted separately, and a source with no words has rate 0.

    A few long documents can push a small source far from its target, so each source uses the seed in ``seeds``
    whose sample is closest to the target (the smallest on a tie). Pass a single seed for fully independent draws.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    require(
        weight_values and min(total, max_rate, *weight_values) >= 0,
        "give weights, and no negative weight, total or max_rate",
    )
    require(seeds, "give at least one seed")
    doc_sizes = stage(
        docs.select(
            "source", word_count().alias("size"), _document_hash().alias("document")
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_weights(source_sizes, weights).withColumn(
        "room", F.col("source_size") * float(max_rate)
    )
    allocation = F.col("weight") * _words_per_weight(sources, total)
    size = F.col("source_size")
    rate = F.when(
        size > 0, F.least(allocation / size, F.lit(float(max_rate)))
    ).otherwise(0.0)
    targets = sources.select(
        "source",
        "source_size",
        F.least(allocation, "room").alias("target"),
        rate.alias("rate"),
    )
    return restage(doc_sizes, _with_best_seed(targets, doc_sizes, seeds))


def plan_mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the columns from ``compute_source_targets`` and the number of ``copies`` that ``mix_sources`` emits."""
    docs_with_targets = join_lookup(docs, targets, {"source": F.col("source")})
    return docs_with_targets.withColumn(
        "copies", _copy_count(_document_hash(), F.col("rate"), F.col("seed"))
    )


def mix_sources(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Sampling hashes the id, text and source seed, so it is deterministic and duplicate rows get the same count.
    Columns are unchanged, and sources missing from ``targets`` are dropped.
    """
    rate_col, seed_col, copy_col = (
        unique_column_name(docs, name) for name in ("rate", "seed", "copy")
    )
    rates = targets.select(
        "source", F.col("rate").alias(rate_col), F.col("seed").alias(seed_col)
    )
    copies = F.array_repeat(
        F.lit(0), _copy_count(_document_hash(), F.col(rate_col), F.col(seed_col))
    )
    return (
        join_lookup(docs, rates, {"source": F.col("source")})
        .withColumn(copy_col, F.explode(copies))
        .drop(rate_col, seed_col, copy_col)
    )


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _copy_count(doc_hash: Column, rate: Column, seed: Column) -> Column:
    has_extra_copy = unit_hash(seed.cast("long"), doc_hash) < rate - F.floor(rate)
    return F.coalesce(F.floor(rate).cast("int") + has_extra_copy.cast("int"), F.lit(0))


def _with_best_seed(
    targets: DataFrame, doc_sizes: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add each source's best seed, evaluating all ``seeds`` in one pass with sizes summed before any shuffle."""
    trials = null_safe_join(doc_sizes, targets, "source").withColumn(
        "seed", F.explode(F.lit(list(seeds)))
    )
    sampled_words = F.sum(
        F.col("size") * _copy_count(F.col("document"), F.col("rate"), F.col("seed"))
    )
    totals_by_seed = trials.groupBy(*targets.columns, "seed").agg(
        sampled_words.alias("taken")
    )
    return totals_by_seed.groupBy(targets.columns).agg(
        F.expr("min_by(seed, (abs(taken - target), seed)) AS seed")
    )


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = source_sizes.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return stage(
            null_safe_join(source_sizes, weights_df, "source", "left").fillna(
                {"weight": 0.0}
            )
        )
    indexed_sources, _ = with_row_index(source_sizes, F.asc_nulls_last("source"))
    weight_index = (F.col("index") % len(weights)).cast("int")
    return indexed_sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _words_per_weight(sources: DataFrame, total: float) -> float:
    """Compute the words allocated per unit of weight after redistributing the excess from capped sources.

    Uses iterative water-filling; no source rows are collected to the driver.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("room")
        remaining_budget = F.sum("source_size") * float(total) - F.sum(
            F.when(is_capped, F.col("room")).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level
