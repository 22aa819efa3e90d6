"""Test language model scores against SQL and a pure-Python n-gram reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardgauge.llm.definitions import UNIGRAM_SCORES_SQL
from cardgauge.llm.frames import unit_hash
from cardgauge.llm.interpolation import fit_interpolation_weights, score_texts
from cardgauge.llm.ngram_counts import DELETED, RETAINED, UNCOUNTED, count_ngrams
from cardgauge.llm.queries import language_model_scores
from tests.comparing import assert_same_rows, collect_multiset, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def generate_markov_texts(count):
    """Generate synthetic texts from a noisy second-order Markov chain."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        words = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randint(0, 40)):
            words.append(
                (words[-1] + 3 * words[-2]) % 30
                if rng.random() < 0.7
                else rng.randrange(200)
            )
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def trigrams(text):
    tokens = [None, None, *(text or "").encode().lower().split(), b""]
    return zip(tokens, tokens[1:], tokens[2:], strict=False)


def reference_estimator(texts, vocab_size):
    ngram_counts = Counter()
    context_counts = Counter()
    for trigram in (trigram for text in texts for trigram in trigrams(text)):
        for start in range(3):
            ngram_counts[trigram[start:]] += 1
            context_counts[trigram[start:-1]] += 1

    def estimate(trigram):
        bucket, estimates = 0, [1 / (vocab_size + 1)]
        for order in (1, 2, 3):
            context_count = context_counts[trigram[3 - order : -1]]
            estimates.append(
                ngram_counts[trigram[3 - order :]] / context_count
                if context_count
                else 0
            )
            bucket = (
                order * 64 + context_count.bit_length() if context_count else bucket
            )
        return bucket, estimates

    return estimate


def test_sample_scores_match_sql_and_beat_unigram_baseline_on_held_out_data(
    spark, samples
):
    scores_df = language_model_scores(spark, str(samples / "sf0.01")).cache()
    table = pq.read_table(samples / "sf0.01/documents.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", table)
        connection.register(
            "folds", pa.table({"doc_id": table["doc_id"], "held_out": is_held_out})
        )
        assert_same_rows(
            collect_rows(scores_df.drop("score")),
            pa.table(connection.sql(UNIGRAM_SCORES_SQL)).to_pylist(),
        )
    assert (
        scores_df.where("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
    scores_df.unpersist()


def test_scores_and_weights_match_reference(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(generate_markov_texts(900)), *make_edge_case_rows(1000)]
        )
    )
    is_training = F.col("doc_id") % 5 > 0
    role = F.when(
        is_training, F.when(unit_hash("text") < 0.3, DELETED).otherwise(RETAINED)
    ).otherwise(UNCOUNTED)
    rows = docs.select("doc_id", "text", role).collect()
    retained, deleted = (
        [text for _, text, row_role in rows if row_role == target_role]
        for target_role in (RETAINED, DELETED)
    )
    vocab_size = len(
        {trigram[2] for text in retained + deleted for trigram in trigrams(text)}
    )
    weights = fit_interpolation_weights(
        count_ngrams(docs, role, 3, ["doc_id"], 1 << 20, 1 << 20), 3
    )
    assert (
        weights.sum(axis=1) == pytest.approx(1)
        and not weights[: 3 * 64, 3].any()
        and not weights[: 2 * 64, 2].any()
    )

    by_bucket, estimate = defaultdict(list), reference_estimator(retained, vocab_size)
    for bucket, estimates in (
        estimate(trigram) for text in deleted for trigram in trigrams(text)
    ):
        by_bucket[bucket].append(estimates)
    for bucket, estimates in by_bucket.items():
        estimates, em_weights = np.array(estimates), np.full(4, 0.25)
        for _ in range(300):
            em_weights *= (estimates / (estimates @ em_weights)[:, None]).mean(axis=0)
        assert np.log(
            estimates @ em_weights / (estimates @ weights[bucket])
        ).sum() < 1 + 0.005 * len(estimates)

    estimate = reference_estimator(retained + deleted, vocab_size)
    expected = []
    for doc_id, text, _ in rows:
        probabilities = (
            weights[bucket] @ estimates
            for bucket, estimates in map(estimate, trigrams(text))
        )
        expected.append(
            {"doc_id": doc_id, "score": sum(map(math.log10, probabilities))}
        )
    scores_df = score_texts(
        docs, is_training, deleted_share=0.3, block_bytes=9000, keys_per_shard=4000
    )
    assert_same_rows(collect_rows(scores_df.select("doc_id", "score")), expected)


def test_hot_key_relays_do_not_change_scores(spark):
    docs = documents(
        spark, [(n, f"the w{n % 40} v{n % 7}" if n % 9 else None) for n in range(120)]
    )
    is_training = F.col("doc_id") % 5 > 0
    relayed_df = score_texts(
        docs, is_training, 2, 0.3, block_bytes=150, keys_per_shard=20, max_requests=20
    )
    assert_same_rows(
        collect_rows(relayed_df), collect_rows(score_texts(docs, is_training, 2, 0.3))
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(None).cast("boolean"), order=2
    )
    assert collect_multiset(scores_df) == {
        (1, 3, 0, 0, 0.0, 0.0): 1,
        (2, 1, 0, 0, 0.0, 0.0): 1,
    }


def test_empty_table(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
