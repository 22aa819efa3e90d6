"""Test SimHash fingerprints and groups against a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from cardgauge.llm.queries import read_table, simhash_components
from cardgauge.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tests.comparing import collect_multiset
from tests.llm.corpus import (
    documents,
    reference_components,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within_radius(fingerprints, radius):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(len(rows), pairs_within_radius(fingerprints, 2))
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        zip((doc_id for doc_id, _ in rows), fingerprints, component_ids, strict=True)
    )


def test_sample_documents_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    actual = simhash_components(spark, data_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        (doc_id, int(fingerprint_hex, 16), component_id)
        for doc_id, fingerprint_hex, component_id in actual
    ) == reference_groups(rows)


def test_edge_case_rows_and_chained_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    words = generate_text(rng, 900).split()
    rows = make_edge_case_rows(100)
    for doc_id in rng.sample(range(40), 40):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        rows.append((doc_id, " ".join(words)))
    actual = simhash_groups(
        with_conflicting_columns(documents(spark, rows)), tile_size=4
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == reference_groups(rows)


@pytest.mark.parametrize(
    ("radius", "segments"), [(0, 1), (2, 1), (2, 3), (2, 8), (3, 5)]
)
def test_tile_pruning_preserves_connected_components(spark, radius, segments):
    rng, fingerprints = random.Random(segments), {0, -1, -(2**63), 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints = sorted(fingerprints)
    nodes_df = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = [
        (fingerprints.index(a), fingerprints.index(b))
        for a, b in find_near_duplicate_edges(nodes_df, radius, 5, segments).collect()
    ]
    assert reference_components(len(fingerprints), edges) == reference_components(
        len(fingerprints), pairs_within_radius(fingerprints, radius)
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A  B C"),
        (3, "A  B C"),
        (None, "a b c"),
        (9, None),
        (8, ""),
        (None, "x"),
        (3, "y z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(3, "A  B C"), (8, ""), (None, "x"), (3, "y z")]
    )


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
