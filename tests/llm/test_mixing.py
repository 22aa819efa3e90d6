"""Test source targets against SQL and hand-computed values, and check the resulting resampling."""

from collections import Counter

import pytest

from cardgauge.llm.definitions import SOURCE_TARGETS_SQL
from cardgauge.llm.mixing import mix_sources, plan_mix, compute_source_targets
from cardgauge.llm.queries import source_mix
from tests.comparing import (
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    collect_rows,
    run_sql,
)
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def test_sample_documents_match_sql(spark, samples):
    mix_df = source_mix(spark, str(samples / "sf0.01"))
    expected = run_sql(SOURCE_TARGETS_SQL, samples / "sf0.01")
    assert_same_rows(
        collect_rows(mix_df.select("doc_id", "size", "source_size", "target")), expected
    )
    assert mix_df.where("taken > 3 * size OR taken != size * copies").isEmpty()


def test_small_sources_with_long_documents_meet_targets_within_tolerance(
    spark, samples
):
    source_totals = (
        source_mix(spark, str(samples / "sf0.01"))
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert [sampled_size for _, _, sampled_size in source_totals] == pytest.approx(
        [target for _, target, _ in source_totals], rel=0.05
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    word_counts = {"B": 10, "a": 95, "é": 800, "z": 0, None: 95}
    docs = documents(
        spark,
        [(1, "w " * count, source) for source, count in word_counts.items()],
        "source",
    )
    targets = {
        source: row["target"]
        for source, row in collect_by_key(
            compute_source_targets(docs, (1, 2, 3)), "source"
        ).items()
    }
    assert targets == pytest.approx({"B": 30, "a": 285, "z": 0, "é": 400, None: 285})


def test_resampling_meets_targets_and_is_deterministic(spark):
    rows = [
        (n, "a b c", "hot" if n < 6000 else "small" if n < 7900 else "unwanted")
        for n in range(8000)
    ]
    docs = documents(spark, rows, "source")
    weights = {"hot": 2, "small": 3, "absent": 5}
    targets = compute_source_targets(docs, weights)
    copy_counts = collect_multiset(mix_sources(docs, targets), "source", "doc_id")
    for source, expected_copies, expected_total in (
        ("hot", {1}, 3200),
        ("small", {2, 3}, 4800),
        ("unwanted", set(), 0),
    ):
        counts = [count for (name, _), count in copy_counts.items() if name == source]
        assert set(counts) == expected_copies and sum(counts) == pytest.approx(
            expected_total, rel=0.03
        )
    assert copy_counts == collect_multiset(
        mix_sources(docs.repartition(5), targets), "source", "doc_id"
    )
    assert copy_counts != collect_multiset(
        mix_sources(docs, compute_source_targets(docs, weights, seeds=[99])),
        "source",
        "doc_id",
    )
    assert copy_counts == +Counter(
        {
            (row.source, row.doc_id): row.copies
            for row in plan_mix(docs, targets).collect()
        }
    )


def test_upsamples_edge_case_rows_with_null_source(spark):
    rows = make_edge_case_rows(0)
    docs = with_conflicting_columns(
        documents(spark, [(*row, None) for row in rows], "source")
    )
    mixed_df = mix_sources(docs, compute_source_targets(docs, [1], total=2))
    assert mixed_df.columns == docs.columns and collect_multiset(
        mixed_df, "doc_id", "text"
    ) == Counter(rows * 2)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", "b")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    docs = documents(spark, rows, "source")
    assert mix_sources(docs, compute_source_targets(docs, (1, 2, 3))).collect() == []
