"""Test language identification on held-out texts."""

import random

import numpy as np
import pytest

from cardgauge.llm.language import FtrlParams, fit_language_model, identify_language
from cardgauge.llm.queries import language_predictions, read_table
from tests.comparing import collect_multiset
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Syllables for each synthetic language; the first two languages overlap.
SYLLABLES = {"aa": "ta ne ri so lu ma", "bb": "ta ne ri so ku vo", "cc": "да не ми ко"}


def generate_labelled_texts(rng, languages, num_words):
    return [
        (n, generate_text(rng, num_words, SYLLABLES[language]), language)
        for n, language in enumerate(languages)
    ]


def test_accuracy_and_calibration_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    held_out_df = language_predictions(spark, data_dir).where("held_out")
    eval_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    count, accuracy, confidence = eval_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert (
        count > 200
        and accuracy >= 0.98
        and confidence == pytest.approx(accuracy, abs=0.04)
    )


def test_scores_are_calibrated_for_overlapping_languages(spark):
    rng = random.Random(0)
    model = fit_language_model(
        documents(spark, generate_labelled_texts(rng, ["aa", "bb"] * 1500, 1), "lang")
    )
    eval_df = identify_language(
        documents(spark, generate_labelled_texts(rng, ["aa", "bb"] * 1500, 1), "lang"),
        model,
    )
    accuracy, confidence = eval_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert 0.7 < accuracy < 0.9 and confidence == pytest.approx(accuracy, abs=0.05)


def test_sampling_preserves_rare_language_and_l1_yields_sparse_weights(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        generate_labelled_texts(rng, ["aa"] * 400 + ["bb"] * 400 + ["cc"] * 3, 40),
        "lang",
    )
    sparse_model, dense_model = (
        fit_language_model(docs, max_examples=40, ftrl=FtrlParams(l1=l1))
        for l1 in (0.1, 0)
    )
    assert (
        np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(dense_model.weights) / 2
    )
    held_out_df = documents(
        spark, generate_labelled_texts(rng, list(SYLLABLES) * 10, 40), "lang"
    )
    assert (
        identify_language(held_out_df, sparse_model)
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (doc_id, text, "aa" if doc_id == 100 else None)
        for doc_id, text in make_edge_case_rows(100)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *generate_labelled_texts(random.Random(2), ["aa", "cc"] * 10, 30),
                *edge_case_rows,
            ],
            "lang",
        )
    )
    predictions = identify_language(docs, fit_language_model(docs)).collect()
    assert len(predictions) == docs.count()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("aa", "cc") if has_letter else ("und",))
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = documents(spark, [], "lang")
    model = fit_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert collect_multiset(identify_language(documents(spark, [(1, "a")]), model)) == {
        (1, "a", "und", 0.0): 1
    }
