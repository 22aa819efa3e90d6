"""Test chunk-table tokenization against SentencePiece's encoding of whole texts."""

import hashlib
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardgauge import ConfigError
from cardgauge.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from cardgauge.llm.queries import (
    load_production_tokenizer,
    piece_round_trip,
    read_table,
)
from tests.comparing import collect_multiset
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    return load_production_tokenizer(spark)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model, add_bos=True, add_eos=True)


def test_sample_documents_match_sentencepiece(spark, samples, library):
    data_dir = str(samples / "sf0.001")
    expected = Counter()
    for row in read_table(spark, data_dir, "documents").collect():
        ids = library.encode(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected[
            row.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert collect_multiset(piece_round_trip(spark, data_dir)) == expected


def test_edge_case_and_random_texts_match_sentencepiece_across_blocks_and_shards(
    spark, model, library
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "語",
        "🙂",
        "\x00",
        " ",
        "1",
        ".",
        "ÿ",
    ]
    rows = [
        *make_edge_case_rows(1000),
        *(
            (n, "".join(rng.choices(fragments, k=rng.randint(0, 30))))
            for n in range(600)
        ),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows)),
        model,
        block_bytes=3000,
        chunks_per_shard=500,
    )
    actual = encoded_df.select(
        "doc_id", "token_ids", decode_pieces("token_ids", model)
    ).collect()
    expected = ((doc_id, library.encode(text or "")) for doc_id, text in rows)
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter((doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected)


def test_encoding_with_hot_key_relays_matches_sentencepiece(spark, model, library):
    rows = [(n, f"the w{n} 語{n % 7} the") for n in range(150)] + [(150, None)]
    encoded_df = encode_pieces(
        documents(spark, rows),
        model,
        block_bytes=200,
        chunks_per_shard=12,
        max_requests=16,
    )
    assert {doc_id: ids for doc_id, ids in encoded_df.collect()} == {
        n: library.encode(text or "") for n, text in rows
    }


def test_bucketed_blocks_avoid_shuffle_and_leave_catalog_unchanged(spark, model):
    tables_before = spark.catalog.listTables()
    plan = (
        encode_pieces(documents(spark, [(1, "a")]), model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert spark.catalog.listTables() == tables_before


def test_passthrough_columns_without_bos_and_eos(spark, model):
    docs = with_conflicting_columns(documents(spark, [(1, None), (2, "")])).withColumn(
        "token_ids", F.lit("old")
    )
    encoded_df = encode_pieces(
        docs, model, keep=("doc_id", "row", "a.b", "token_ids"), begin_and_end=False
    )
    assert sorted(encoded_df.collect()) == [
        (n, {"name": "row"}, {"name": "a.b"}, []) for n in (1, 2)
    ]


def test_decoding_nulls_and_control_ids(spark, model, library):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([None, *library.encode("a b")],)], "ids array<int>"
    )
    assert [
        text for (text,) in ids_df.select(decode_pieces("ids", model)).collect()
    ] == [None, "", "", "a b"]


def test_rejects_model_with_pieces_spanning_word_boundaries(spark, model):
    # Patch one vocabulary piece so that it spans a word boundary.
    invalid_model = model.replace(
        "▁government".encode() + b"\x15", "govern▁ment".encode() + b"\x15"
    )
    with pytest.raises(ConfigError, match="cross white space"):
        encode_pieces(documents(spark, []), invalid_model)


def test_loads_model_from_uri(spark, model, tmp_path):
    (tmp_path / "copy.model").write_bytes(model)
    assert load_piece_model(spark, (tmp_path / "copy.model").as_uri()) == model


def test_empty_table(spark, model):
    assert encode_pieces(documents(spark, []), model).collect() == []
