"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training texts. The weights are fitted on a bounded sample by
FTRL-Proximal (McMahan et al. 2013), whose elastic-net penalty leaves most of them at exactly 0.
Probabilities are calibrated by temperature scaling on held-out examples (Guo et al. 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.llm.arrays import (
    LETTER,
    MARK,
    character_classes,
    code_points,
    decode_utf8,
    run_starts,
)
from cardgauge.llm.examples import sample_balanced_examples
from cardgauge.llm.frames import apply_text_udf, with_struct_fields

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18

# Multiplicative hashing constant: an odd number close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Hold out every Nth example of each language for temperature calibration.
_CALIBRATION_STRIDE = 5

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters.

    The per-weight learning rate is ``alpha`` / (``beta`` + sqrt(sum of squared gradients)). Training runs
    for at least ``min_steps`` updates, provided there are 100 or more examples.
    """

    alpha: float = 2.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.001
    min_steps: int = 3000


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``weights`` has a column per language and a row per active feature. ``row_of`` maps each feature to its
    row; inactive features map to a row of zeros.
    """

    languages: list[str]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, vector: SparseVector) -> np.ndarray:
        return vector[1] @ self.weights.take(self.row_of.take(vector[0]), axis=0)


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = 6000,
    max_bytes: int = 12 << 20,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a classifier to predict ``label_col`` from ``text``, ignoring rows with null labels.

    The weights are fitted on at most ``max_examples`` whole texts totalling at most ``max_bytes``, balanced
    across languages. The sample is deduplicated and excludes texts with no letters.
    """
    labelled = docs.select(
        "doc_id", "text", F.col(label_col).cast("string").alias("label")
    ).where("label IS NOT NULL")
    idf = _inverse_document_frequencies(labelled)
    ngrams = apply_text_udf(
        partial(_ngram_counts, character_classes()),
        "struct<features: array<int>, counts: array<int>>",
    )
    examples = with_struct_fields(
        sample_balanced_examples(labelled, "label", max_examples, max_bytes), ngrams
    )
    sample = (
        examples.where("size(features) > 0")
        .select("key", "label", "features", "counts")
        .toArrow()
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    vectors = [
        _tf_idf(features.values.to_numpy(), counts.values.to_numpy(), idf)
        for features, counts in zip(sample["features"], sample["counts"], strict=True)
    ]

    by_language = np.lexsort([sample["key"].to_numpy(), labels])
    rank = (
        np.arange(len(labels))
        - np.searchsorted(labels[by_language], labels[by_language])
        + 1
    )
    train_indices = by_language[rank % _CALIBRATION_STRIDE > 0]
    holdout_indices = by_language[rank % _CALIBRATION_STRIDE == 0]
    row_of, weights = _fit_ftrl(
        [vectors[i] for i in train_indices], labels[train_indices], len(languages), ftrl
    )
    model = LanguageModel(languages.tolist(), idf, row_of, weights)
    margins = np.array([model.margins(vectors[i]) for i in holdout_indices])
    return model._replace(
        temperature=_fit_temperature(margins, labels[holdout_indices])
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``. Ties are broken by language name.

    Null texts and texts with no letters get "und" with score 0, as do all texts if the model has no languages.
    """
    predict = partial(_predict, character_classes(), model)
    return with_struct_fields(
        docs, apply_text_udf(predict, "struct<lang_pred: string, score: double>")
    )


def _predict(
    class_of: np.ndarray, model: LanguageModel, text: bytes
) -> tuple[str, float]:
    features, counts = _ngram_counts(class_of, text)
    if not len(features) or not model.languages:
        return UNDETERMINED, 0.0
    probabilities = _softmax(
        model.margins(_tf_idf(features, counts, model.idf)).astype(float)
        / model.temperature
    )
    return model.languages[probabilities.argmax()], float(probabilities.max())


def _ngram_counts(class_of: np.ndarray, text: bytes) -> SparseVector:
    """Count the hashed character n-grams of the lower-cased words, separated and padded by single spaces."""
    chars = code_points(f" {decode_utf8(text).lower()} ")
    classes = class_of.take(chars)
    if classes.min() > LETTER:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    in_word = classes <= MARK
    chars = np.where(in_word, chars, np.uint32(ord(" ")))[
        np.append(True, in_word[1:] | in_word[:-1])
    ]
    hashes = [(chars + _HASH_MULTIPLIER) * _HASH_MULTIPLIER]
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ chars[shift:]) * _HASH_MULTIPLIER)
    features = np.sort(np.concatenate(hashes) >> (32 - FEATURE_BITS)).view(np.int32)
    starts = run_starts(features)
    return features[starts], np.diff(starts, append=len(features)).astype(np.int32)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    class_of = character_classes()
    n_features = 1 << FEATURE_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(
            n_features + 1, np.int64
        )  # The extra slot holds the total document count.
        for batch in batches:
            doc_freqs[n_features] += len(batch)
            for text in batch["text"]:
                doc_freqs[_ngram_counts(class_of, text.as_py() or b"")[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(F.col("text").cast("binary")).mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["holders"].to_numpy(), n_features + 1
    )
    return (
        1 + np.log((1 + doc_freqs[n_features]) / (1 + doc_freqs[:n_features]))
    ).astype(np.float32)


def _fit_ftrl(
    vectors: list[SparseVector], labels: np.ndarray, n_languages: int, ftrl: FtrlParams
) -> tuple[np.ndarray, np.ndarray]:
    """Train for whole epochs with seeded shuffling, and return the model's ``row_of`` and ``weights``."""
    feature_mask = np.zeros(1 << FEATURE_BITS, bool)
    for features, _ in vectors:
        feature_mask[features] = True
    feature_to_row = np.cumsum(feature_mask) - 1
    z_sums, squared_grad_sums = np.zeros(
        (2, feature_mask.sum(), n_languages), np.float32
    )

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + grad_norm) / ftrl.alpha + ftrl.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(math.ceil(ftrl.min_steps / max(len(vectors), 100))):
        for i in rng.permutation(len(vectors)):
            rows = feature_to_row.take(vectors[i][0])
            values = vectors[i][1]
            z, squared_grads = z_sums.take(rows, axis=0), squared_grad_sums.take(
                rows, axis=0
            )
            grad_norm = np.sqrt(squared_grads)
            weights = compute_weights(z, grad_norm)
            errors = _softmax(values @ weights)
            errors[labels[i]] -= 1
            gradient = np.outer(values, errors)
            squared_grad_sums[rows] = squared_grads = squared_grads + gradient**2
            z_sums[rows] = (
                z
                + gradient
                - (np.sqrt(squared_grads) - grad_norm) / ftrl.alpha * weights
            )

    weights = compute_weights(z_sums, np.sqrt(squared_grad_sums))
    feature_mask[feature_mask] = is_active = weights.any(axis=1)
    return (np.cumsum(feature_mask) * feature_mask).astype(np.int32), np.pad(
        weights[is_active], ((1, 0), (0, 0))
    )


def _fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss on ``margins``.

    Labels are smoothed with one pseudo-example in total, since an error-free sample does not imply certainty.
    """
    if not len(labels):
        return 1.0
    targets = (
        np.eye(margins.shape[1])[labels] * len(labels) + 1 / margins.shape[1]
    ) / (len(labels) + 1)

    def loss(temperature: float) -> float:
        scaled = margins / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(np.geomspace(1 / 32, 32, 161), key=loss))


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max())
    return exp_margins / exp_margins.sum()
