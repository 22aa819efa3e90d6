"""Scoring texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of every order.
The weights are bucketed by the length and frequency of the longest observed context. They are fitted by
expectation-maximisation on a held-out ("deleted") split of the training texts, which is excluded from the
counts during fitting. Texts are then scored with the counts of all training texts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.llm.blocks import BLOCK_BYTES, MAX_REQUESTS, unpack_rows
from cardgauge.llm.frames import unit_hash
from cardgauge.llm.ngram_counts import (
    DELETED,
    END,
    RETAINED,
    UNCOUNTED,
    CountedCorpus,
    count_ngrams,
    counts_by_position,
)

# Number of frequency bands. A context's band is the bit length of its count.
_NUM_BANDS = 64

# Weights are fitted on a histogram of the held-out tokens' probability ratios. Quantising the ratios to a
# log2 grid with a fixed resolution and number of steps bounds each bucket's histogram size for any corpus.
_STEPS_PER_DOUBLING = 2
_QUANTIZATION_STEPS = 40

_MAX_ITERATIONS = 500


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
    keys_per_shard: int = 1 << 20,
    max_requests: int = MAX_REQUESTS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows. Return the ``keep`` columns plus:

    - ``score``: the log10 probability of the text's words and one end token;
    - ``base_score``: the same under a baseline unigram model with add-one smoothing;
    - ``n_tokens`` and ``n_known``: the text's total and in-vocabulary token counts;
    - ``train_tokens``: the token count across all training rows.

    A null or blank text contains only the end token. Duplicate rows are counted separately. All unseen
    words share one extra vocabulary entry, so both scores are 0 when there are no training rows.
    """
    require(
        1 <= order <= 5 and 0 <= deleted_share < 1,
        "order must be from 1 to 5, and deleted_share in [0, 1)",
    )
    # Split by text hash so that duplicates cannot leak between the held-out and retained splits.
    split = F.when(unit_hash("text") < deleted_share, DELETED).otherwise(RETAINED)
    role = F.when(is_training, split).otherwise(UNCOUNTED)
    corpus = count_ngrams(
        docs, role, order, keep, block_bytes, keys_per_shard, max_requests
    )
    weights = fit_interpolation_weights(corpus, order)
    total_tokens = corpus.tokens
    vocab_size = corpus.vocabulary

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, weights, total_tokens, vocab_size)

    responses = corpus.replies.select("block", "length", "shard", "counts")
    schema = f"row {corpus.row_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = (
        corpus.blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score, schema)
    )
    return unpack_rows(scores, keep)


def fit_interpolation_weights(corpus: CountedCorpus, order: int) -> np.ndarray:
    """Fit per-bucket weights for the uniform estimate and each n-gram order on all held-out tokens.

    Orders with an unseen context get weight 0. A bucket with no held-out tokens falls back to the weights
    of the next lower band, or to uniform weights.
    """
    total_tokens = corpus.retained_tokens
    vocab_size = corpus.vocabulary

    def build_histogram(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_block_histogram(block, responses, order, total_tokens, vocab_size)

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        return _fit_bucket_weights(histogram, order)

    blocks = corpus.blocks.where(F.col("role") == DELETED).select(
        "block", "codes", "words"
    )
    responses = corpus.replies.where("retained IS NOT NULL").selectExpr(
        "block", "length", "shard", "retained AS counts"
    )
    block_histograms = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(build_histogram, "cell long, tokens long")
    )
    histogram = block_histograms.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    by_bucket = histogram.groupBy(
        F.expr(f"cell div {(_QUANTIZATION_STEPS + 1) ** (order + 1)}")
    )
    fitted_weights = dict(
        by_bucket.applyInArrow(
            fit_bucket, "bucket long, weights array<double>"
        ).collect()
    )

    weights = np.empty(((order + 1) * _NUM_BANDS, order + 1))
    for bucket in range(len(weights)):
        weights[bucket] = fitted_weights.get(
            bucket,
            (
                weights[bucket - 1]
                if bucket % _NUM_BANDS
                else _uniform_weights(bucket, order)
            ),
        )
    return weights


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    usable = np.arange(order + 1) <= bucket // _NUM_BANDS
    return usable / usable.sum()


def _estimate_probabilities(
    codes: np.ndarray, counts: list[np.ndarray], total_tokens: int, vocab_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each position's bucket and probability estimates, from uniform up to the highest order.

    Every word is followed by a token, so a context's count equals that of the shorter n-gram ending one
    position earlier. The start-of-document count equals the end token count.
    """
    is_doc_start = np.roll(codes == END, 1)
    n_docs = counts[0][-1]
    buckets = np.zeros(len(codes), np.int32)
    estimates = [np.broadcast_to(1 / (vocab_size + 1), len(codes))]
    context_counts = np.broadcast_to(total_tokens, len(codes))
    for length, count in enumerate(counts, 1):
        estimates.append(count / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            length * _NUM_BANDS + np.frexp(context_counts)[1],
            buckets,
        )
        context_counts = np.where(is_doc_start, n_docs, np.roll(count, 1))
    return buckets, estimates


def _build_block_histogram(
    block: pa.Table, responses: pa.Table, order: int, total_tokens: int, vocab_size: int
) -> pa.Table:
    """Count ``tokens`` per ``cell``, which encodes the bucket and each estimate's quantised ratio to the maximum."""
    buckets, estimates = _estimate_probabilities(
        *counts_by_position(block, responses, order), total_tokens, vocab_size
    )
    cells = buckets.astype(np.int64)
    max_estimate = np.max(estimates, axis=0)
    for estimate in estimates:
        ratio = np.maximum(
            estimate / max_estimate, 2 ** (-_QUANTIZATION_STEPS / _STEPS_PER_DOUBLING)
        )
        cells = cells * (_QUANTIZATION_STEPS + 1) + np.rint(
            -_STEPS_PER_DOUBLING * np.log2(ratio)
        ).astype(np.int64)
    return pa.table(
        list(np.unique(cells, return_counts=True)), names=["cell", "tokens"]
    )


def _fit_bucket_weights(histogram: pa.Table, order: int) -> pa.Table:
    """Fit a bucket's weights by expectation-maximisation. One evenly split pseudocount keeps them positive."""
    histogram = histogram.sort_by("cell")
    buckets, *steps = np.unravel_index(
        histogram["cell"].to_numpy(),
        ((order + 1) * _NUM_BANDS, *[_QUANTIZATION_STEPS + 1] * (order + 1)),
    )
    likelihoods = 2 ** (-np.array(steps) / _STEPS_PER_DOUBLING)
    token_counts = histogram["tokens"].to_numpy()
    weights = prior = _uniform_weights(buckets[0], order)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = prior + weights * (
            likelihoods @ (token_counts / (weights @ likelihoods))
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return pa.table({"bucket": buckets[:1], "weights": [weights]})


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    weights: np.ndarray,
    total_tokens: int,
    vocab_size: int,
) -> pa.Table:
    codes, counts = counts_by_position(block, responses, weights.shape[1] - 1)
    buckets, estimates = _estimate_probabilities(
        codes, counts, total_tokens, vocab_size
    )
    probabilities = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, estimates, strict=True)
    )
    doc_starts = np.flatnonzero(np.roll(codes == END, 1))
    return pa.table(
        {
            "row": block["rows"][0].values,
            "n_tokens": np.diff(doc_starts, append=len(codes)),
            "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), total_tokens),
            "base_score": np.add.reduceat(
                np.log10((counts[0] + 1) / (total_tokens + vocab_size + 1)), doc_starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), doc_starts),
        }
    )
