"""Test embedding clusters against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa

from cardgauge.llm.pivot_index import PivotIndex, cluster_embeddings
from cardgauge.llm.queries import embedding_components
from tests.comparing import collect_multiset
from tests.llm.corpus import reference_components, with_conflicting_columns


def embeddings(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector in ``vectors``, return a random vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_vectors(
        noise - (noise * vectors).sum(-1, keepdims=True) * vectors
    )


def test_high_recall_just_above_threshold_and_no_edges_just_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(rng, base_vectors[:1500], 0.9501),
            make_vectors_at_cosine(rng, base_vectors[1500:], 0.9499),
        ]
    )
    rows = sorted(
        cluster_embeddings(
            embeddings(spark, list(enumerate(vectors.tolist())))
        ).collect()
    )
    degrees = np.array([row.n_links for row in rows])
    expected_degrees = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.99 * expected_degrees.sum() > 0


def test_dense_cluster_duplicates_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(600, 32)))
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.972))
    dense_cluster = make_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (300, 1)), 0.995
    )
    vectors = np.vstack(
        [base_vectors, dense_cluster, chain, base_vectors[:5], 3 * base_vectors[:9]]
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = [
        min(component)
        for component in reference_components(
            len(vectors), np.argwhere(adjacency).tolist()
        )
    ]
    clusters_df = cluster_embeddings(
        embeddings(spark, list(enumerate(vectors.tolist()))),
        index=PivotIndex(tile_size=64),
    )
    assert collect_multiset(clusters_df) == Counter(
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    clusters_df = cluster_embeddings(
        with_conflicting_columns(
            embeddings(
                spark, [*enumerate(invalid_vectors), *valid_rows, (23, [2.0, 4.0, 0.1])]
            )
        )
    )
    expected_clustered = [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert collect_multiset(clusters_df) == Counter(
        [*((n, 0, n, True) for n in range(12)), *expected_clustered]
    )


def test_empty_table(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_query_returns_one_row_per_vector(spark, samples):
    components_df = embedding_components(spark, str(samples / "sf0.001"))
    assert (
        components_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_multiset(components_df, "vec_id") == collect_multiset(
        spark.read.parquet(str(samples / "sf0.001/embeddings.parquet")), "vec_id"
    )
