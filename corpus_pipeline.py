"""From raw documents to token ids for training: filter, de-duplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the columns of ``documents``. Empty input produces empty output;
see each stage for how it handles nulls, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardgauge.llm.line_runs import deduplicate_lines
from cardgauge.llm.mixing import mix_sources, compute_source_targets
from cardgauge.llm.pieces import encode_pieces
from cardgauge.llm.quality import fit_quality_rules, filter_by_quality
from cardgauge.llm.queries import (
    DECISION_THRESHOLD,
    SOURCE_WEIGHTS,
    load_production_tokenizer,
    read_table,
)
from cardgauge.llm.simhash import drop_near_duplicates
from cardgauge.session import build_session
from cardgauge.sources.scratch import restage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules fitted on ``labels``.

    Null texts are treated as empty. If there are no labels, all documents are kept.
    """
    return filter_by_quality(
        docs,
        fit_quality_rules(docs, read_table(spark, sf_dir, "labels")),
        DECISION_THRESHOLD,
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate sequences of lines, keeping the first occurrence.

    Documents with no remaining lines are dropped. Null and blank texts are kept.
    """
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Null counts as a source; copies share an ID."""
    return mix_sources(docs, compute_source_targets(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, into ``token_ids`` and ``n_tokens``. Null texts are treated as empty."""
    encoded = encode_pieces(
        docs, load_production_tokenizer(spark), keep=("doc_id", "lang", "source")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mix", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each intermediate result in scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_transform) = STAGES
    for _, transform in preprocessing_stages:
        docs = restage(docs, transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
