"""Tests for the generic DataFrame operators against brute-force reference results."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from cardgauge import ConfigError
from cardgauge.operators.cleaning import select_typed
from cardgauge.operators.components import connected_components
from cardgauge.operators.joins import attach_all, lookup
from cardgauge.operators.latest import top_n_per_key, latest_versions
from tests.building import make_df
from tests.comparing import collect_multiset


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(5)

    def make_random_df(value_col: str, num_rows: int):
        rows = [
            (rng.choice([1, 2, 3, 4, None]), rng.choice(["x", "y", None]), i % 3)
            for i in range(num_rows)
        ]
        return make_df(spark, f"a int, b string, {value_col} int", rows)

    return make_random_df("mine", 40), make_random_df("theirs", 12)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_builtin_join(sides, how):
    left, right = sides
    assert collect_multiset(lookup(left, right, ["a", "b"], how)) == collect_multiset(
        left.join(right, ["a", "b"], how)
    )


def test_attach_all_matches_left_join(sides):
    left, right = sides
    assert collect_multiset(attach_all(left, right, ["a", "b"])) == collect_multiset(
        left.join(right, ["a", "b"], "left")
    )


def test_latest_versions_keeps_ties_and_ranks_nulls_last(spark):
    expected_rows = [
        ("k", "tied", 2),
        ("k", "also tied", 2),
        ("undated", "only", None),
        (None, "new", 1),
    ]
    dropped_rows = [
        ("k", "tied", 1),
        ("k", "tied", 2),
        ("k", "undated", None),
        (None, "old", 0),
    ]
    df = make_df(
        spark, "key string, value string, version int", expected_rows + dropped_rows
    )
    assert collect_multiset(latest_versions(df, ["key"], "version")) == Counter(
        expected_rows
    )


def test_top_n_per_key_counts_duplicate_rows_separately(spark):
    df = make_df(
        spark,
        "key string, rank int",
        [("k", None), ("k", 1), ("k", 2), ("k", 2), ("few", None)],
    )
    assert collect_multiset(top_n_per_key(df, "key", ["rank"], 3)) == {
        ("k", 2): 2,
        ("k", 1): 1,
        ("few", None): 1,
    }


def test_select_typed_applies_column_specs_and_rejects_invalid_specs(spark):
    df = make_df(spark, "a int, b double", [(1, 2.5)])
    assert select_typed(df, ["b decimal(5, 1)", "a"]).dtypes == [
        ("b", "decimal(5,1)"),
        ("a", "int"),
    ]
    for invalid_specs in (["c"], ["a no_such_type"], ["a array<int>"]):
        with pytest.raises(ConfigError):
            select_typed(df, invalid_specs)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(1250, leaf) for leaf in range(1000, 1500)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = Counter(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_multiset(
            connected_components(
                make_df(spark, "a int, b int", [*edges, *edges[:9], (None, 1)])
            )
        )
        == expected
    )
