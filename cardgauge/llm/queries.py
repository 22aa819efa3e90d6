"""Entry points that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents``, ``labels`` and ``embeddings`` as Parquet. Queries that train a model
hold out one fold of the documents for evaluation, selected by a checksum of the id.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.llm.interpolation import score_texts
from cardgauge.llm.language import fit_language_model, identify_language
from cardgauge.llm.line_runs import drop_repeated_lines
from cardgauge.llm.mixing import plan_mix, compute_source_targets, word_count
from cardgauge.llm.pieces import encode_pieces, load_piece_model
from cardgauge.llm.pivot_index import cluster_embeddings
from cardgauge.llm.quality import fit_quality_rules, score_quality
from cardgauge.llm.simhash import simhash_groups
from cardgauge.llm.toxicity import fit_toxicity_model, score_toxicity

# Minimum score for a document to be classified as high quality or as toxic.
DECISION_THRESHOLD = 0.3

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, equals ``fold``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_production_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bytes:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(
        model_dir, f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILENAME}"
    )
    return load_piece_model(spark, f"{model_dir}/{PIECE_MODEL_FILENAME}")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near duplicates."""
    components = simhash_groups(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its component id, and whether deduplication keeps it."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using rules trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = held_out(5, 0)
    rules = fit_quality_rules(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_quality(docs, rules).select(
        "doc_id", is_held_out.alias("held_out"), "score", _predicted_label()
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    model = load_production_tokenizer(spark, tokenizer_dir)
    return encode_pieces(
        docs, model, outputs=("token_bytes", "decoded_text")
    ).selectExpr(
        "doc_id",
        "length(token_bytes) DIV 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, compute_source_targets(docs, SOURCE_WEIGHTS)).withColumn(
        "size", word_count()
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(7, 2)
    )
    return score_texts(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with supporting examples from the training set (75% of the labels)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = held_out(4, 2)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").where(~is_held_out)
        ),
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _predicted_label(),
        "matched_terms",
        "neighbours",
    )


def _predicted_label() -> Column:
    return (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
