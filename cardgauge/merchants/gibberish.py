"""Detection of gibberish merchant names, which card testers tend to register.

Names are scored with a character bigram model trained on English prose.
Training and scoring normalise text the same way, keeping only lowercased ASCII letters and spaces.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardgauge.cards.crossref import TOKEN
from cardgauge.functions.expressions import to_named_columns
from cardgauge.functions.money import safe_divide
from cardgauge.operators.joins import join_one_to_one, null_safe_join
from cardgauge.sources.scratch import stage

ALPHABET = string.ascii_lowercase + " "

# Pseudocount for additive smoothing, so unseen bigrams have a small but non-zero probability.
PRIOR_COUNT = 10

# Added to the plausibility before inverting it, which keeps scores below 1000.
SCORE_FLOOR = 0.001

SWEEP_THRESHOLDS = range(10, 101, 10)

_ALPHABET_SIZE = len(ALPHABET)

# Counting needs over ten bytes of memory per byte of text, so batches are processed in slices of this size.
_STEP_BYTES = 1 << 18

# Spark sends Python 10,000 rows per Arrow batch, so texts are chunked to keep each batch to a few megabytes.
_CHUNK_BYTES = 512


def train_model(documents: DataFrame) -> DataFrame:
    """Compute the count and log probability of all 729 character bigrams from the English ``documents``."""
    observed_counts = _count_pairs(
        _split_into_chunks(documents.where("lang = 'en' AND text IS NOT NULL"))
    )
    all_bigrams = documents.sparkSession.range(
        0, _ALPHABET_SIZE * _ALPHABET_SIZE, numPartitions=1
    )
    counts = (
        observed_counts.unionByName(
            all_bigrams.selectExpr("id AS pair", "0L AS pair_count")
        )
        .groupBy(
            F.expr(
                f"substr('{ALPHABET}', pair DIV {_ALPHABET_SIZE} + 1, 1) AS first_char"
            ),
            F.expr(
                f"substr('{ALPHABET}', pair % {_ALPHABET_SIZE} + 1, 1) AS second_char"
            ),
        )
        .agg(F.sum("pair_count").alias("pair_count"))
    )
    smoothed = F.col("pair_count") + PRIOR_COUNT
    return counts.withColumn(
        "log_prob",
        F.ln(smoothed / F.sum(smoothed).over(Window.partitionBy("first_char"))),
    )


def score_names(rows: DataFrame, model: DataFrame, threshold: float) -> DataFrame:
    """Add the plausibility, gibberish score and gibberish flag for each row's full ``merchant_name``.

    Plausibility is the geometric mean of the name's bigram probabilities, or 1 if it has no bigrams.
    The fixed-size model is inlined into the query plan as a literal to avoid a join.
    """
    log_probs = {
        (row.first_char, row.second_char): row.log_prob for row in model.collect()
    }
    literals = ", ".join(
        f"{log_probs[first, second]!r}D" for first in ALPHABET for second in ALPHABET
    )
    letters = "split(lower(regexp_replace(merchant_name, '[^A-Za-z ]', '')), '')"
    num_bigrams = "size(letters) - 1"
    log_prob = f"array({literals})[letters[at - 1] * {_ALPHABET_SIZE} + letters[at]]"
    log_sum = (
        f"aggregate(sequence(1, {num_bigrams}), 0D, (sum, at) -> sum + {log_prob})"
    )
    return (
        rows.selectExpr(
            "*",
            f"transform({letters}, letter -> instr('{ALPHABET}', letter) - 1) AS letters",
        )
        .selectExpr(
            *rows.columns,
            f"if({num_bigrams} > 0, exp({log_sum} / ({num_bigrams})), 1D) AS plausibility",
        )
        .selectExpr("*", f"1 / ({SCORE_FLOOR}D + plausibility) AS gibberish_score")
        .withColumn("gibberish_flag", F.col("gibberish_score") > threshold)
    )


def score_card_names(auths: DataFrame, model: DataFrame, threshold: float) -> DataFrame:
    """Return ``score_names`` results per distinct (token, name) pair in ``auths``, scoring each name only once."""
    card_name_pairs = stage(auths.select(TOKEN, "merchant_name").distinct())
    scores = score_names(
        card_name_pairs.select("merchant_name").distinct(), model, threshold
    )
    return null_safe_join(card_name_pairs, scores, "merchant_name")


def flagged_names(scores: DataFrame) -> DataFrame:
    """Return the distinct merchant names flagged on any card."""
    return scores.where("gibberish_flag").select("merchant_name").distinct()


def threshold_sweep(scores: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the flagged name count per candidate threshold, with precision and recall against disputed names."""
    names = (
        scores.dropna(subset="merchant_name")
        .groupBy("merchant_name")
        .agg(F.max("gibberish_score").alias("score"))
    )
    disputed = (
        charges.select("merchant_name").distinct().selectExpr("*", "true AS disputed")
    )
    per_threshold = ", ".join(
        f"struct({threshold} AS threshold, count_if(score > {threshold}) AS flagged_names, "
        f"count_if(score > {threshold} AND disputed) AS flagged_disputed)"
        for threshold in SWEEP_THRESHOLDS
    )
    return (
        join_one_to_one(names, [disputed], "merchant_name")
        .agg(
            *to_named_columns(
                {
                    "thresholds": f"array({per_threshold})",
                    "disputed_names": "count(disputed)",
                }
            )
        )
        .selectExpr("inline(thresholds)", "disputed_names")
        .selectExpr(
            "* EXCEPT (disputed_names)",
            f"{safe_divide('flagged_disputed', 'flagged_names')} AS flag_precision",
            f"{safe_divide('flagged_disputed', 'disputed_names')} AS flag_recall",
        )
    )


def _split_into_chunks(documents: DataFrame) -> DataFrame:
    """Split each text into byte chunks on consecutive rows, with ``continues`` true for all but the first."""
    starts = (
        f"explode(sequence(1, greatest(length(bytes), 1), {_CHUNK_BYTES})) AS start"
    )
    exploded = documents.selectExpr("binary(text) AS bytes").selectExpr("bytes", starts)
    return exploded.selectExpr(
        f"substr(bytes, start, {_CHUNK_BYTES}) AS text", "start > 1 AS continues"
    )


def _count_pairs(texts: DataFrame) -> DataFrame:
    """Count character bigrams per partition, keyed by bigram id. Bigrams do not span line breaks.

    Counting directly on a batch's bytes avoids exploding the corpus into one row per character.
    All bytes of non-ASCII characters are above 127, so dropping them removes exactly those characters.
    Each row is a separate text unless the optional ``continues`` column marks it as continuing the previous row.
    """
    line_break = _ALPHABET_SIZE
    ignored = _ALPHABET_SIZE + 1
    byte_to_symbol = np.full(256, ignored, np.uint16)
    byte_to_symbol[ord("\n")] = line_break
    for symbol, character in enumerate(ALPHABET):
        byte_to_symbol[[ord(character), ord(character.upper())]] = symbol

    def iter_byte_slices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the batch's bytes in slices, with a line break before each text. A slice may end mid-text."""
        binary = batch["text"].cast(pa.large_binary())
        _, offsets, content = binary.buffers()
        starts = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        continuation_rows = (
            np.flatnonzero(batch["continues"])
            if "continues" in batch.column_names
            else []
        )
        breaks = np.delete(starts, continuation_rows)
        for start in range(starts[0], starts[-1], _STEP_BYTES):
            end = min(start + _STEP_BYTES, starts[-1])
            low, high = np.searchsorted(breaks, [start, end])
            yield np.insert(
                np.frombuffer(content, np.uint8)[start:end],
                breaks[low:high] - start,
                ord("\n"),
            )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_symbols = line_break + 1
        counts = np.zeros(num_symbols * num_symbols, np.int64)
        symbols = np.empty(0, np.uint16)
        for batch in batches:
            for byte_slice in iter_byte_slices(batch):
                encoded = byte_to_symbol[byte_slice]
                symbols = np.concatenate([symbols[-1:], encoded[encoded != ignored]])
                counts += np.bincount(
                    symbols[:-1] * num_symbols + symbols[1:], minlength=counts.size
                )
        bigram_counts = counts.reshape(num_symbols, num_symbols)[
            :line_break, :line_break
        ].ravel()
        yield pa.record_batch(
            {"pair": np.arange(bigram_counts.size), "pair_count": bigram_counts}
        )

    return texts.mapInArrow(count_bigrams, "pair bigint, pair_count bigint")
