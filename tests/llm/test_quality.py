"""Test rule ensembles and evaluate the quality classifier on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardgauge.llm.examples import sample_binary_examples
from cardgauge.llm.lasso import fit_lasso_logistic, sigmoid
from cardgauge.llm.quality import (
    fit_quality_rules,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from cardgauge.llm.queries import quality_scores, read_table
from cardgauge.llm.rule_ensemble import fit_rule_ensemble
from tests.comparing import assert_row_contains, collect_multiset
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 12))
    targets = rng.random(2000) < sigmoid(2 * features[:, 0] - features[:, 1] + 0.5)
    intercept, weights = fit_lasso_logistic(features, targets, np.ones(2000), 0.03)
    gradient = (sigmoid(intercept + features @ weights) - targets) @ features / 2001
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.03, 0.03], abs=1e-4)
        and (np.abs(gradient[2:]) <= 0.03).all()
    )


def test_sparse_ensemble_learns_conjunction_and_scores_without_python_udf(spark):
    features = np.random.default_rng(1).random((6, 3000))
    labels = (features[0] > 0.6) & (features[3] <= 0.5)
    model = fit_rule_ensemble(
        "abcdef", features[:, :2000], labels[:2000].astype(int), 40, 3, 0.005
    )
    assert len(model.rules) <= 12 and " and " in str(model)
    held_out_df = spark.createDataFrame(features[:, 2000:].T.tolist(), list("abcdef"))
    scores_df = held_out_df.select(model.probability(F.struct("*")))
    assert "EvalPython" not in scores_df._jdf.queryExecution().executedPlan().toString()
    assert np.mean((np.ravel(scores_df.collect()) > 0.5) == labels[2000:]) > 0.98


def test_text_statistics_match_hand_computed_values(spark):
    row = (
        documents(spark, [(1, "Go go go 42 $\nEnd.\nEnd.")])
        .select(text_statistics())
        .first()[0]
        .asDict()
    )
    assert_row_contains(
        row,
        words=7.0,
        longest_word=4.0,
        letterless_word_share=2 / 7,
        stutter_share=2 / 7,
        capital_share=3 / 12,
    )
    assert_row_contains(
        row,
        digit_share=2 / 17,
        symbol_share=1 / 17,
        repeated_line_share=1 / 3,
        sentence_line_share=2 / 3,
    )


def test_per_class_recall_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    eval_df = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_multiset(eval_df, "quality", "predicted")
    assert (
        confusion_matrix[0, 0] >= 19 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 49 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50
    )


def test_filters_low_quality_documents_and_scores_edge_case_rows(spark):
    rng = random.Random(2)
    # Synthetic low-quality documents repeat a single word.
    rows = [
        (n, generate_text(rng, 80) if n % 4 else f"{generate_text(rng, 1)} " * 80)
        for n in range(200)
    ]
    labels_df = make_labels_df(
        spark,
        [
            *((n, int(n % 4 > 0)) for n in range(120)),
            (0, 0),
            (130, None),
            (None, 1),
            (999, 0),
        ],
    )
    docs = with_conflicting_columns(
        documents(spark, [*rows, *make_edge_case_rows(300)])
    )
    rules = fit_quality_rules(docs, labels_df)
    scores = score_quality(docs, rules).select("score").collect()
    assert len(scores) == docs.count() and all(0 < score < 1 for (score,) in scores)
    filtered_df = filter_by_quality(docs, rules)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_multiset(filtered_df.where("doc_id < 200"), "doc_id")) == [
        (n,) for n in range(200) if n % 4
    ]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_sampling_respects_limits_and_deduplicates_rows(spark):
    docs = documents(spark, [(n, "x" * 10) for n in range(50)] * 3)
    labels_df = make_labels_df(
        spark, [(n, label) for n in range(50) for label in (0, 1)]
    )
    assert collect_multiset(
        sample_binary_examples(docs, labels_df, "quality", 20, 1000), "label"
    ) == {(1,): 20}
    assert sample_binary_examples(docs, labels_df, "quality", 20, 75).count() == 7


@pytest.mark.parametrize(
    ("labels", "least", "most"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.8, 1)]
)
def test_handles_empty_or_single_class_labels(spark, labels, least, most):
    docs = documents(spark, [(1, "a b"), (2, None)])
    rules = fit_quality_rules(docs, make_labels_df(spark, labels))
    assert all(
        least <= row.score <= most for row in score_quality(docs, rules).collect()
    )
    assert score_quality(documents(spark, []), rules).collect() == []
