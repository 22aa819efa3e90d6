"""Test that each corpus pipeline stage takes effect and held-out labels do not leak into training."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cardgauge.llm.queries import (
    held_out,
    language_predictions,
    load_production_tokenizer,
    quality_scores,
    read_table,
    toxicity_scores,
)
from cardgauge.llm.simhash import simhash_groups
from cardgauge.sources.scratch import stage
from tests.comparing import collect_multiset
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, samples):
    data_dir = str(samples / "sf0.01")
    sample_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_doc = (
        sample_df.join(labels_df.where("quality = 1"), "doc_id")
        .orderBy(F.desc("n_chars"))
        .first()
    )
    duplicates = [
        (5000, high_quality_doc.text),
        (5001, high_quality_doc.text.replace(" ", "  ")),
    ]
    results = [
        with_conflicting_columns(
            sample_df.unionByName(
                documents(spark, [*duplicates, *make_edge_case_rows(6000)]),
                allowMissingColumns=True,
            )
        )
    ]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))
    _, filtered_df, line_deduped_df, deduped_df, mixed_df, encoded_df = results
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    retained_counts = collect_multiset(
        labels_df.join(filtered_df, "doc_id", "semi"), "quality"
    )
    label_counts = collect_multiset(labels_df, "quality")
    assert (
        retained_counts[(0,)] <= 0.05 * label_counts[(0,)]
        and retained_counts[(1,)] >= 0.99 * label_counts[(1,)]
    )
    remaining_duplicates = [
        set(collect_multiset(result.where("doc_id IN (5000, 5001)"), "doc_id"))
        for result in results[1:4]
    ]
    assert remaining_duplicates == [{(5000,), (5001,)}, {(5001,)}, set()]
    assert line_deduped_df.where("NOT n_chars <=> length(text)").isEmpty()
    assert simhash_groups(deduped_df).where("doc_id != component_id").isEmpty()
    assert set(collect_multiset(mixed_df, "doc_id", "text")) < set(
        collect_multiset(deduped_df, "doc_id", "text")
    )
    assert max(collect_multiset(mixed_df, "doc_id", "text").values()) in (2, 3)

    tokenizer = SentencePieceProcessor(
        model_proto=load_production_tokenizer(spark), add_bos=True, add_eos=True
    )
    expected = Counter(
        (row.doc_id, tuple(tokenizer.encode(row.text or "")))
        for row in mixed_df.collect()
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_df.collect())
        == expected
    )


def test_empty_tables(spark, samples, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, str(samples / "sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(quality_scores, 5, 0), (toxicity_scores, 4, 2), (language_predictions, 4, 2)],
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, samples, tmp_path, query, folds, fold
):
    data_dir = str(samples / "sf0.001")
    is_held_out = held_out(folds, fold)
    flipped_labels = {
        name: F.when(is_held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    doc_overrides = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    for name, overrides in (("labels", flipped_labels), ("documents", doc_overrides)):
        read_table(spark, data_dir, name).withColumns(overrides).repartition(
            3
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_multiset(
        query(spark, str(tmp_path)), "doc_id", "score"
    ) == collect_multiset(query(spark, data_dir), "doc_id", "score")
