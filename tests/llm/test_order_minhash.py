"""Test Order MinHash against the collision probability it estimates."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cardgauge.llm.order_minhash import fingerprint_similarity, order_minhash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def compute_similarities(spark, pairs, **minhash_kwargs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    fingerprints_df = pairs_df.select(
        *(
            order_minhash(name, **minhash_kwargs).alias(name)
            for name in pairs_df.columns
        )
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity("one", "other")
        ).collect()
    ]


def numbered_kmers(text, k):
    counts, positions = Counter(), {}
    for i in range(len(text) - k + 1):
        counts[text[i : i + k]] += 1
        positions[text[i : i + k], counts[text[i : i + k]]] = i
    return positions


def test_similarity_matches_random_permutation_estimate(spark):
    rng = random.Random(0)
    text = generate_text(rng, 25)
    pairs = [
        (text, text[:90] + generate_text(rng, 8)),
        (text, text[70:] + text[:70]),
        ("ab" * 40, "ab" * 20 + "cd" * 20),
    ]
    expected = []
    for pair in pairs:
        kmer_positions, collisions = [
            numbered_kmers(pair_text, 4) for pair_text in pair
        ], 0
        for _ in range(3000):
            rank = {
                kmer: rng.random() for kmer in kmer_positions[0] | kmer_positions[1]
            }
            left, right = (
                [
                    kmer
                    for kmer, _ in sorted(
                        sorted(positions, key=rank.get)[:2], key=positions.get
                    )
                ]
                for positions in kmer_positions
            )
            collisions += left == right
        expected.append(collisions / 3000)
    assert compute_similarities(spark, pairs, k=4, slots=4096) == pytest.approx(
        expected, abs=0.04
    )


def test_similarity_decreases_with_edits_and_is_order_sensitive(spark):
    rng = random.Random(1)
    text = generate_text(rng, 1500)
    edited_texts = [
        "".join("#" if rng.random() < rate else char for char in text)
        for rate in (0, 0.005, 0.03, 0.15)
    ]
    similarities = compute_similarities(
        spark, [(text, edited) for edited in edited_texts], slots=512
    )
    assert similarities[0] == 1 and all(
        higher > lower for higher, lower in combinations(similarities, 2)
    )
    swapped = [(text, text[len(text) // 2 :] + text[: len(text) // 2])]
    assert (
        compute_similarities(spark, swapped, picks=1, slots=512)[0] > 0.98
        and compute_similarities(spark, swapped, slots=512)[0] < 0.75
    )


def test_edge_case_fingerprints_match_only_for_identical_texts(spark):
    rows = (
        with_conflicting_columns(documents(spark, make_edge_case_rows(0)))
        .select("text", order_minhash())
        .collect()
    )
    distinct = {(text or "", bytes(fingerprint)) for text, fingerprint in rows}
    assert (
        len(distinct)
        == len({text for text, _ in distinct})
        == len({fingerprint for _, fingerprint in distinct})
    )
    assert {len(fingerprint) for _, fingerprint in distinct} == {256}


def test_empty_table(spark):
    assert documents(spark, []).select(order_minhash()).collect() == []
