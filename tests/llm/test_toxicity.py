"""Test the block-max index against a full scan and evaluate toxicity scores on held-out documents."""

import random

import numpy as np
import pytest

from cardgauge.llm.block_max import BlockMaxIndex
from cardgauge.llm.queries import read_table, toxicity_scores
from cardgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparing import collect_multiset
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic placeholders for toxic terms.
INSULTS = ["grumph", "zixxle", "blorgh", "fnarp"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("block_size", "k"), [(1, 3), (8, 1), (8, 15), (1000, 15), (8, 900)]
)
def test_index_matches_full_scan_including_ties(block_size, k):
    rng = np.random.default_rng(block_size)
    vectors = (
        rng.integers(1, 5, (700, 40))
        * (rng.random((700, 40)) < 0.6 / np.arange(1, 41))
        / 4
    )
    example_ids, term_ids = np.nonzero(vectors[:600])
    index = BlockMaxIndex(
        example_ids, term_ids, vectors[example_ids, term_ids], 40, block_size
    )
    for query in vectors[600:]:
        dot_products = vectors[:600] @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        actual, cosines = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (
            actual.tolist() == expected.tolist()
            and cosines.tolist() == dot_products[expected].tolist()
        )


def test_precision_recall_and_calibration_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    eval_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    toxic, predicted, scores = np.array(
        eval_df.select("toxic", "predicted", "score").collect()
    ).T
    assert toxic @ predicted >= 0.9 * max(toxic.sum(), predicted.sum()) > 50
    assert scores.mean() == pytest.approx(toxic.mean(), abs=0.02)


def test_reports_evidence_and_does_not_overfit_rare_words_in_near_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(rng, 150)
            + ("" if n % 5 else f" {' '.join(rng.sample(INSULTS, 2))}!"),
        )
        for n in range(400)
    ]
    duplicated_text = f"quixo {generate_text(rng, 150)} vyvyx grumph zixxle"
    rows += [
        (n, f"{duplicated_text} {generate_text(rng, 1)}") for n in range(400, 550, 5)
    ]
    labels_df = make_labels_df(
        spark, [*((n, int(n % 5 == 0)) for n, _ in rows), (1, None), (None, 1), (5, 1)]
    )
    unlabelled_rows = [
        (900, "quixo tane vyvyx"),
        (901, f"{generate_text(rng, 5000)} «GRUMPH», fnarp"),
        (902, "blorghing zixxlers"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *unlabelled_rows, *make_edge_case_rows(1000)])
    )
    scored_rows = score_toxicity(docs, fit_toxicity_model(docs, labels_df)).collect()
    assert len(scored_rows) == docs.count()
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == {
        n for n, _ in rows if n % 5 == 0
    } | {901, 902}
    (toxic_row,) = (row for row in scored_rows if row.doc_id == 901)
    assert {"grumph", "fnarp"} <= set(toxic_row.matched_terms) and len(
        toxic_row.neighbours
    ) == 15
    nearest = toxic_row.neighbours[0]
    assert nearest.cosine == pytest.approx(1) and nearest.toxic == 1
    assert (
        "grumph" in dict(rows)[nearest.doc_id] and "fnarp" in dict(rows)[nearest.doc_id]
    )
    assert all(
        row.neighbours == [] and 0 < row.score < 0.05
        for row in scored_rows
        if not row.text
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_scores_are_zero_without_toxic_examples(spark, rows):
    docs = documents(spark, rows)
    scores_df = score_toxicity(
        docs, fit_toxicity_model(docs, make_labels_df(spark, [(1, 0)]))
    )
    assert collect_multiset(scores_df, "doc_id", "score") == {
        (doc_id, 0.0): 1 for doc_id, _ in rows
    }
