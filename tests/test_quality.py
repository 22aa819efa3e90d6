"""Tests for reconciling two versions of a table."""

import math
import random
import statistics
from collections import Counter

import pytest

from cardgauge import tables
from cardgauge.quality import value_diff
from cardgauge.quality.duplicates import summarize_duplicate_keys
from cardgauge.quality.schema_diff import (
    schema_to_df,
    read_describe_output,
    diff_schemas,
)
from cardgauge.quality.value_diff import TableComparison
from tests.building import make_df
from tests.comparing import collect_multiset


def test_blockwise_diff_matches_brute_force_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(value_diff, "ROWS_PER_BLOCK", 2)
    rng = random.Random(9)
    qa_rows, dev_rows = (
        [
            (
                rng.choice([None, 0, 0, rng.randrange(20)]),
                rng.choice([None, "", " ", *"abc"]),
            )
            for _ in range(60)
        ]
        for _ in range(2)
    )
    common_keys = {key for key, _ in qa_rows} & {key for key, _ in dev_rows} - {None}
    expected = Counter(
        [
            (key, "only_qa", value, None)
            for key, value in set(qa_rows)
            if key not in common_keys
        ]
        + [
            (key, "only_dev", None, value)
            for key, value in set(dev_rows)
            if key not in common_keys
        ]
        + [
            (k, "changed", old, new)
            for k, old in set(qa_rows)
            for j, new in set(dev_rows)
            if j == k in common_keys and old != new
        ]
    )
    comparison = TableComparison(
        *(
            make_df(spark, "key int, value string", rows)
            for rows in (qa_rows, dev_rows)
        ),
        ["key"],
        ["value"]
    )
    assert collect_multiset(comparison.differences()) == expected
    assert comparison.statistics().first().disc_count == expected.total()

    row_counts = collect_multiset(comparison.differing_rows(), "key", "diff_side")
    diff_count = 0
    for key in {key for key, _ in row_counts}:
        qa_count, dev_count = (
            row_counts[key, side] + row_counts[key, "both"] for side in ("qa", "dev")
        )
        diff_count += (
            qa_count * dev_count - row_counts[key, "both"]
            if key is not None and qa_count and dev_count
            else qa_count + dev_count
        )
    assert diff_count == expected.total()


def test_reconciles_tables_with_only_key_columns(spark):
    qa_df = make_df(spark, "id int", [[1], [2]])
    dev_df = make_df(spark, "id int", [[2], [2]])
    assert collect_multiset(
        TableComparison(qa_df, dev_df, ["id"], []).differences()
    ) == {(1, "only_qa"): 1}
    assert collect_multiset(summarize_duplicate_keys(dev_df, ["id"])) == {
        (2, None, 2, None): 1
    }


def test_differing_rows_avoids_cartesian_product_for_many_to_many_key(spark):
    qa_df, dev_df = (
        spark.range(start, start + 1000).selectExpr("0 AS key", "id")
        for start in (0, 500)
    )
    comparison = TableComparison(qa_df, dev_df, ["key"], ["id"])
    assert collect_multiset(comparison.differing_rows(), "diff_side") == {
        ("qa",): 500,
        ("both",): 500,
        ("dev",): 500,
    }
    assert comparison.statistics().first().disc_count == 1000 * 1000 - 500


def test_read_describe_output_skips_headers_and_duplicate_columns(spark, tmp_path):
    text = "col_name |data_type\n id | BIGINT \nday|date\n\n# Partition Information|\n# col_name|\nday|date"
    (tmp_path / "described.txt").write_text(text)
    schema_df = read_describe_output(spark, str(tmp_path / "described.txt"))
    assert collect_multiset(schema_df) == {("id", "bigint"): 1, ("day", "date"): 1}
    assert collect_multiset(diff_schemas(schema_df, schema_to_df(spark.range(1)))) == {
        ("day", "date", "CNF", "DTNF"): 1
    }


def reference_stability_index(baseline: list, current: list) -> float:
    non_null = sorted(value for value in baseline if value is not None)
    edges = [
        non_null[math.ceil(k * len(non_null) / 10) - 1]
        for k in range(1, 10)
        if non_null
    ]
    histograms = [
        Counter(None if v is None else sum(edge < v for edge in edges) for v in sample)
        for sample in (baseline, current)
    ]
    proportions = [
        [max(counts[bin_id] / counts.total(), 0.0001) for counts in histograms]
        for bin_id in histograms[0] | histograms[1]
    ]
    return sum(
        (actual - expected) * math.log(actual / expected)
        for expected, actual in proportions
    )
