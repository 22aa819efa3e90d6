"""Toxicity scoring with k-nearest neighbours (kNN), returning the labelled neighbours as evidence.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its
topic. Texts are therefore TF-IDF vectors over terms chosen by supervised feature selection, as is
standard for kNN on text (Yang and Pedersen 1997). The search is exact, and votes are weighted by
similarity. A logistic regression fitted on out-of-fold votes calibrates them into a probability and
learns how much to discount a vote based on a single isolated word.
"""

from collections import Counter
from collections.abc import Iterable
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.llm.arrays import (
    DIGIT,
    character_classes,
    code_points,
    decode_utf8,
    run_starts,
)
from cardgauge.llm.block_max import BlockMaxIndex
from cardgauge.llm.examples import sample_binary_examples
from cardgauge.llm.frames import apply_text_udf, with_struct_fields
from cardgauge.llm.lasso import fit_lasso_logistic, sigmoid
from cardgauge.sources.scratch import stage

# Terms are whole words plus, for longer words, a prefix of this length that matches inflected forms.
STEM_LENGTH = 5

# Prior vote weight for the non-toxic class, so a few distant neighbours cannot dominate the score.
_SMOOTHING = 0.1

_NUM_FOLDS = 4
_SHINGLE_WORDS = 5
_NEIGHBOURS_SCHEMA = "array<struct<doc_id: long, cosine: double, toxic: int>>"


class Examples(NamedTuple):
    """Labelled texts as postings (``rows``, ``terms``, ``counts``) sorted by row, with one label per row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(
            self.rows[mask], self.terms[mask], self.counts[mask], self.labels
        )


class Jury:
    """Similarity-weighted kNN classifier that indexes ``examples`` over the ``selected`` terms."""

    def __init__(self, examples: Examples, idf: np.ndarray, k: int):
        self.selected = _select_informative_terms(examples, len(idf))
        self.labels = examples.labels
        self.idf = idf
        self.k = k
        rows, terms, counts, _ = examples.where(self.selected[examples.terms])
        weights = (1 + np.log(counts)) * idf[terms]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        # Cluster examples into blocks by highest-weighted term to keep the other blocks' upper bounds low.
        top_postings = np.lexsort([-weights, rows])[run_starts(rows)]
        self.members = rows[top_postings][
            np.argsort(terms[top_postings], kind="stable")
        ]
        row_to_position = np.zeros(len(self.labels), np.int64)
        row_to_position[self.members] = np.arange(len(self.members))
        self.index = BlockMaxIndex(row_to_position[rows], terms, weights, len(idf))

    def vote(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's vote features, and the row indices and cosine similarities of its neighbours.

        The features are the toxic vote share, and that share times the log of the summed sublinear term frequencies.
        """
        is_selected = self.selected[terms]
        if not is_selected.any():
            return np.zeros(2), self.members[:0], np.empty(0)
        sublinear_tf = 1 + np.log(counts[is_selected])
        weights = sublinear_tf * self.idf[terms[is_selected]]
        positions, cosines = self.index.nearest(
            terms[is_selected], weights / np.linalg.norm(weights), self.k
        )
        neighbours = self.members[positions]
        votes = cosines**2
        toxic_share = votes @ self.labels[neighbours] / (votes.sum() + _SMOOTHING)
        return (
            toxic_share * np.array([1, np.log(sublinear_tf.sum())]),
            neighbours,
            cosines,
        )


class ToxicityModel(NamedTuple):
    """Calibrated kNN model. The probability is the sigmoid of ``intercept`` plus ``slopes`` times the vote features."""

    vocabulary: dict[str, int]
    jury: Jury
    doc_ids: np.ndarray
    intercept: float
    slopes: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    k: int = 15,
    max_examples: int = 20_000,
    max_bytes: int = 1 << 27,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on labelled documents, capped at ``max_examples``, ``max_bytes`` in total and ``max_terms``.

    ``labels`` has ``doc_id`` and the column ``label`` (1 for toxic). Null labels are ignored, and duplicate labels
    are resolved by majority vote. Texts are deduplicated. Document frequencies are computed over all of ``docs``.
    """
    require(k >= 1, "k must be at least 1")
    train_df = _deduplicate_examples(
        sample_binary_examples(docs, labels, label, max_examples, max_bytes)
    )
    candidates = {
        term: term_id
        for term_id, term in enumerate(_select_candidate_terms(train_df, max_terms))
    }
    idf = _inverse_document_frequencies(docs, candidates)
    sample = (
        with_struct_fields(train_df, _term_counts(candidates))
        .drop("text")
        .toArrow()
        .sort_by("key")
        .combine_chunks()
    )
    terms, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "counts")
    )
    rows = pc.list_parent_indices(sample["terms"]).to_numpy()
    examples = Examples(rows, terms, counts, sample["label"].to_numpy())
    classifier = Jury(examples, idf, k)
    vocabulary = {
        term: term_id
        for term, term_id in candidates.items()
        if classifier.selected[term_id]
    }
    return ToxicityModel(
        vocabulary,
        classifier,
        sample["doc_id"].to_numpy(),
        *_calibrate(examples, idf, k),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the probability ``score``, the ``matched_terms`` and the ``neighbours``, ordered nearest first.

    A text with no vocabulary terms, including null or empty text, has no neighbours and gets the
    intercept-only score, which is 0 if no example was toxic. Neighbour ties are broken by index position.
    """
    result_type = f"struct<score: double, matched_terms: array<string>, neighbours: {_NEIGHBOURS_SCHEMA}>"
    return with_struct_fields(
        docs,
        apply_text_udf(partial(_score_text, character_classes(), model), result_type),
    )


def _score_text(class_of: np.ndarray, model: ToxicityModel, text: bytes) -> tuple:
    term_counts = Counter(
        filter(model.vocabulary.__contains__, _extract_terms(class_of, text))
    )
    matched_terms = sorted(term_counts)
    term_ids = np.array([model.vocabulary[term] for term in matched_terms], np.int64)
    vote_features, rows, cosines = model.jury.vote(
        term_ids, np.array([term_counts[term] for term in matched_terms])
    )
    neighbours = zip(
        model.doc_ids[rows].tolist(),
        cosines.tolist(),
        model.jury.labels[rows].tolist(),
        strict=True,
    )
    return (
        float(sigmoid(model.intercept + model.slopes @ vote_features)),
        matched_terms,
        list(neighbours),
    )


def _extract_terms(class_of: np.ndarray, text: bytes) -> Iterable[str]:
    points = code_points(decode_utf8(text).lower())
    words = (
        np.where(class_of.take(points) <= DIGIT, points, np.uint32(ord(" ")))
        .tobytes()
        .decode("utf-32-le")
        .split()
    )
    return chain(
        words, [word[:STEM_LENGTH] for word in words if len(word) > STEM_LENGTH]
    )


def _term_counts(vocabulary: dict[str, int]) -> Column:
    """Return a struct column with the ids of each text's in-vocabulary ``terms`` and their ``counts``."""
    class_of = character_classes()

    def count_terms(text: bytes) -> tuple[list[int], list[int]]:
        term_counts = Counter(
            filter(vocabulary.__contains__, _extract_terms(class_of, text))
        )
        return [vocabulary[term] for term in term_counts], list(term_counts.values())

    return apply_text_udf(count_terms, "struct<terms: array<int>, counts: array<int>>")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, which removes exact duplicates and most near duplicates."""

    def compute_minhash(text: bytes) -> bytes:
        words = text.split()
        starts = range(max(1, len(words) - _SHINGLE_WORDS + 1))
        return min(
            xxhash.xxh3_64_digest(b" ".join(words[start : start + _SHINGLE_WORDS]))
            for start in starts
        )

    hashed = stage(
        examples.withColumn("mark", apply_text_udf(compute_minhash, "binary"))
    )
    min_keys = hashed.groupBy("mark", "label").agg(F.min("key").alias("key"))
    return hashed.join(F.broadcast(min_keys), "key", "semi").drop("mark")


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the top terms by chi-square that occur in two or more toxic examples and at least triple the odds."""
    class_of = character_classes()
    base_rate = examples.agg(
        F.expr("(coalesce(sum(label), 0) + 0.5d) / (count(*) + 1)")
    ).first()[0]
    terms = apply_text_udf(
        lambda text: list(set(_extract_terms(class_of, text))), "array<string>"
    )
    by_term = examples.select("label", F.explode(terms).alias("term")).groupBy("term")
    toxic, clean = F.col("toxic"), F.col("clean")
    class_counts = by_term.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    candidates = class_counts.where(
        (toxic >= 2) & (toxic * (1 - base_rate) >= 3 * base_rate * clean)
    )
    association = (toxic * (1 - base_rate) - clean * base_rate) / F.sqrt(toxic + clean)
    return (
        candidates.orderBy(association.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_pylist()
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: dict[str, int]
) -> np.ndarray:
    counts = (
        docs.select(F.explode(_term_counts(vocabulary)["terms"]).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        counts["term"].to_numpy(), counts["count"].to_numpy(), len(vocabulary)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_freq))


def _select_informative_terms(
    examples: Examples, n_terms: int, n_iter: int = 10, min_support: float = 0.5
) -> np.ndarray:
    """Return a mask of the terms that explain toxic labels not explained by other terms.

    Rare words that happen to occur only in toxic texts correlate with the label as strongly as insults do.
    A noisy-OR model separates them: each toxic example is attributed to its terms in proportion to their
    strength (the probability that the term alone makes a text toxic), and strengths are re-estimated from
    those attributions. A term is kept if its total attribution is at least ``min_support`` examples.
    """
    rows, terms, _, labels = examples.where(examples.labels[examples.rows] > 0)
    doc_freq = np.bincount(examples.terms, minlength=n_terms)
    strength = 0.1 * (np.bincount(terms, minlength=n_terms) >= 2)
    for _ in range(n_iter):
        toxic_prob = 1 - 0.999 * np.exp(
            np.bincount(rows, np.log1p(-strength)[terms], len(labels))
        )
        strength = (
            strength
            * np.bincount(terms, 1 / toxic_prob[rows], n_terms)
            / (doc_freq + 1)
        )
    return strength * (doc_freq + 1) >= min_support


def _calibrate(examples: Examples, idf: np.ndarray, k: int) -> tuple[float, np.ndarray]:
    """Fit a logistic regression on out-of-fold kNN vote features and return its intercept and slopes."""
    if not examples.labels.any():
        return -np.inf, np.zeros(2)
    n_examples = len(examples.labels)
    vote_features = np.zeros((n_examples, 2))
    row_offsets = np.searchsorted(examples.rows, np.arange(n_examples + 1))
    for fold in range(_NUM_FOLDS):
        classifier = Jury(examples.where(examples.rows % _NUM_FOLDS != fold), idf, k)
        for row in range(fold, n_examples, _NUM_FOLDS):
            row_slice = slice(row_offsets[row], row_offsets[row + 1])
            vote_features[row] = classifier.vote(
                examples.terms[row_slice], examples.counts[row_slice]
            )[0]
    return fit_lasso_logistic(
        vote_features, examples.labels, np.ones(n_examples), 0.5 / n_examples
    )
