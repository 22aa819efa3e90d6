"""Text quality classification using a small weighted rule ensemble over language-agnostic text statistics."""

from collections import Counter
from functools import partial
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.llm.arrays import (
    DIGIT,
    MARK,
    OTHER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    character_classes,
    code_points,
    decode_utf8,
)
from cardgauge.llm.examples import sample_binary_examples
from cardgauge.llm.frames import apply_text_udf, unique_column_name, with_struct_fields
from cardgauge.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

# Trailing characters that mark a line as ending a sentence.
_SENTENCE_TERMINATORS = tuple(char.encode() for char in '.!?"”。')


class TextStatistics(NamedTuple):
    """Features available to the rules. Character ratios exclude whitespace, and a zero denominator gives 0."""

    words: float
    mean_word_length: float
    word_length_spread: float
    longest_word: float
    short_word_share: float
    letterless_word_share: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    letter_share: float
    capital_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    control_share: float
    words_per_line: float
    repeated_line_share: float
    sentence_line_share: float
    compressed_share: float


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the ``TextStatistics`` of the full ``text`` as a struct. All fields are 0 for null or empty text."""
    fields = ", ".join(f"{name}: double" for name in TextStatistics._fields)
    return apply_text_udf(
        partial(_compute_statistics, character_classes()), f"struct<{fields}>", text
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    max_bytes: int = 1 << 27,
    n_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` labelled documents totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and the ``label`` column, where 1 means high quality. Null labels are ignored,
    and duplicates are resolved by majority vote. With no labels every text scores 0.5; with a single class,
    all scores are close to that class.
    """
    examples = sample_binary_examples(docs, labels, label, max_examples, max_bytes)
    sample = (
        with_struct_fields(examples, text_statistics())
        .drop("text")
        .toArrow()
        .sort_by("key")
    )
    features = np.array([sample[name].to_numpy() for name in TextStatistics._fields])
    return fit_rule_ensemble(
        TextStatistics._fields,
        features,
        sample["label"].to_numpy(),
        n_trees,
        max_depth,
        penalty,
    )


def score_quality(
    docs: DataFrame, rules: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the probability that the text is high quality as ``output_col``. Null and empty texts are also scored."""
    stats_col = unique_column_name(docs, "statistics")
    score = F.struct(rules.probability(F.col(stats_col)).alias(output_col))
    return with_struct_fields(
        docs.withColumn(stats_col, text_statistics()), score
    ).drop(stats_col)


def filter_by_quality(
    docs: DataFrame, rules: RuleEnsemble, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, rules, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def _compute_statistics(class_of: np.ndarray, text: bytes) -> TextStatistics:
    classes = class_of.take(code_points(decode_utf8(text)))
    class_counts = np.bincount(classes, minlength=OTHER + 1).tolist()
    n_letters = sum(class_counts[: MARK + 1])
    n_non_space = len(classes) - class_counts[SPACE]
    starts, ends = (
        np.flatnonzero(np.diff(classes != SPACE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = ends - starts
    words = text.split()
    word_counts = Counter(words)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    return TextStatistics(
        words=len(lengths),
        mean_word_length=_safe_divide(n_non_space, len(lengths)),
        word_length_spread=float(lengths.std()) if len(lengths) else 0.0,
        longest_word=int(lengths.max(initial=0)),
        short_word_share=_safe_divide(np.count_nonzero(lengths <= 3), len(lengths)),
        letterless_word_share=_safe_divide(
            np.count_nonzero(np.minimum.reduceat(classes, starts) > MARK), len(lengths)
        ),
        distinct_word_share=_safe_divide(len(word_counts), len(words)),
        top_word_share=_safe_divide(
            max(word_counts.values(), default=1) - 1, len(words)
        ),
        stutter_share=_safe_divide(sum(map(eq, words, words[1:])), len(words)),
        letter_share=_safe_divide(n_letters, n_non_space),
        capital_share=_safe_divide(class_counts[UPPER], n_letters),
        digit_share=_safe_divide(class_counts[DIGIT], n_non_space),
        punctuation_share=_safe_divide(class_counts[PUNCTUATION], n_non_space),
        symbol_share=_safe_divide(class_counts[SYMBOL], n_non_space),
        control_share=_safe_divide(class_counts[OTHER], n_non_space),
        words_per_line=_safe_divide(len(words), len(lines)),
        repeated_line_share=_safe_divide(len(lines) - len(set(lines)), len(lines)),
        sentence_line_share=_safe_divide(
            sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines), len(lines)
        ),
        compressed_share=_safe_divide(pa.compress(text, "lz4_raw").size, len(text)),
    )


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
