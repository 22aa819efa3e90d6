"""SentencePiece encoding via a lookup table of deduplicated chunks, and decoding.

If no piece in a model has a whitespace marker after a non-marker character, pieces cannot span word
boundaries. A text's token ids are then the concatenated ids of its chunks, where a chunk is a run of
markers plus the following word. Each distinct chunk in the corpus is encoded once, and its ids are
joined back to every occurrence; see ``blocks``.
"""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardgauge.config import require
from cardgauge.llm.arrays import to_arrow_array, hash64, sizes_to_offsets
from cardgauge.llm.blocks import (
    BLOCK_BYTES,
    MAX_REQUESTS,
    ShardedTable,
    to_binary_array,
    query_shards,
    split_into_blocks,
    partition_hashes,
    dictionary_encode,
    from_binary_array,
    byte_shuffle_codes,
    to_single_list_array,
    store_blocks,
    pack_rows,
    byte_unshuffle_codes,
    unpack_rows,
)

WORD_BOUNDARY_MARKER = "▁"

_OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_bytes": "binary",
    "decoded_text": "string",
}

# Protobuf fields appended to a model to disable its normaliser: no character map, no dummy prefix
# and no whitespace removal. Chunks come from text that is already normalised.
_DISABLE_NORMALISER_PROTO = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

# This byte never occurs in valid UTF-8.
_CHUNK_SEPARATOR = b"\xff"

# Token ids use several times the memory of chunk codes, so assemble a block's documents in small batches.
_DOCUMENTS_PER_BATCH = 256


def load_piece_model(spark: SparkSession, path: str) -> bytes:
    """Read a ``.model`` file from a local path or any URI that Spark supports."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(os.fspath(path), "rb") as file:
        return file.read()


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    keep: Sequence[str] = ("doc_id",),
    begin_and_end: bool = True,
    outputs: Sequence[str] = ("token_ids",),
    block_bytes: int = BLOCK_BYTES,
    chunks_per_shard: int = 1 << 17,
    max_requests: int = MAX_REQUESTS,
) -> DataFrame:
    """Return each row's ``keep`` columns and the token ids SentencePiece produces for its text, without sampling.

    ``outputs`` selects from ``token_ids`` (an array), ``token_bytes`` (the ids as little-endian 32-bit integers)
    and ``decoded_text``, which is cheaper to compute here than with a later call to ``decode_pieces``.
    Null or empty text yields only the BOS and EOS ids. Models whose pieces span words are rejected.
    """
    require(
        outputs and set(outputs) <= set(_OUTPUT_TYPES),
        f"outputs must be among {', '.join(_OUTPUT_TYPES)}",
    )
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    splits_at_markers = WORD_BOUNDARY_MARKER in pieces and not any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    )
    require(
        splits_at_markers,
        "this model's pieces can cross white space, so its words cannot be encoded apart",
    )
    bos_eos_ids = (processor.bos_id(), processor.eos_id()) if begin_and_end else ()
    require(min(bos_eos_ids, default=0) >= 0, "this model has no begin and end ids")
    id_type = np.min_scalar_type(len(pieces))

    packed_df, row_type = pack_rows(docs, keep)
    block_schema = f"rows array<{row_type}>, starts binary, codes binary, chunks binary, n_chunks long"
    blocks = store_blocks(
        packed_df.mapInArrow(
            partial(_build_chunk_blocks, model, block_bytes), block_schema
        )
    )
    n_blocks, n_chunks = blocks.agg(F.count("*"), F.sum("n_chunks")).first()
    n_shards = math.ceil((n_chunks or 1) / chunks_per_shard)

    def assemble_outputs(block: pa.Table, replies: pa.Table) -> pa.Table:
        converters = {
            "token_ids": lambda ids: ids,
            "token_bytes": _ids_to_bytes,
            "decoded_text": _make_decoder(model),
        }
        return pa.Table.from_batches(
            pa.record_batch(
                {"row": rows} | {name: converters[name](ids) for name in outputs}
            )
            for rows, ids in _assemble_token_ids(block, replies, id_type, bos_eos_ids)
        )

    block_chunks = blocks.where("n_chunks > 0").select("block", "chunks")
    requests = block_chunks.mapInArrow(
        partial(_build_requests, n_shards), "block long, shard int, chunks binary"
    )
    encode_shard = partial(_encode_shard, model, id_type)
    relay_replies = partial(_relay_replies, id_type)
    table = ShardedTable(
        encode_shard,
        _merge_requests,
        relay_replies,
        "block long, shard int, ids binary",
    )
    replies = query_shards(table, requests, n_blocks, max_requests)
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
    output_schema = ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)
    return unpack_rows(
        cogrouped.applyInArrow(assemble_outputs, f"row {row_type}, {output_schema}"),
        keep,
    )


def decode_pieces(token_ids: Column | str, model: bytes) -> Column:
    """Decode each array of token ids to text. Control ids and null ids are skipped; a null array returns null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _make_decoder(model)(lists)

    return decode(token_ids)


def _make_decoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)

    def decode(lists: pa.Array) -> pa.Array:
        ids = (
            row.values.drop_null().to_numpy().tolist() if row.is_valid else None
            for row in lists
        )
        return to_arrow_array(
            (
                None if row is None else processor.decode(row) if row else ""
                for row in ids
            ),
            pa.string(),
        )

    return decode


def _ids_to_bytes(lists: pa.Array) -> pa.Array:
    return to_binary_array(
        lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
    )


def _build_chunk_blocks(
    model: bytes, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block into distinct ``chunks`` and ``codes``, with each document's offset in the codes."""
    normalize = SentencePieceProcessor(model_proto=model).normalize
    for block in split_into_blocks(((None, batch) for batch in batches), block_bytes):
        texts = [
            normalize(text.as_py()).replace(WORD_BOUNDARY_MARKER, " ").encode()
            for text in block["text"]
        ]
        content = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_marker = np.frombuffer(content, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] > is_marker[:-1]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks, codes = dictionary_encode(
            to_binary_array(np.frombuffer(content, np.uint8), chunk_offsets)
        )
        yield pa.record_batch(
            {
                "rows": to_single_list_array(block["row"]),
                "starts": [np.searchsorted(chunk_offsets, text_offsets).tobytes()],
                "codes": [byte_shuffle_codes(codes)],
                "chunks": pc.binary_join(
                    to_single_list_array(chunks), _CHUNK_SEPARATOR
                ),
                "n_chunks": [len(chunks)],
            }
        )


def _build_requests(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's chunks, sorted by hash and partitioned by shard."""
    for batch in batches:
        for block_id, chunk_list in zip(
            batch["block"].to_numpy(), _split_chunks(batch["chunks"]), strict=True
        ):
            hashes = hash64(chunk_list.values)
            order = np.argsort(hashes, kind="stable")
            shards, offsets = partition_hashes(hashes[order], n_shards)
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, chunk_list.values.take(order)),
                _CHUNK_SEPARATOR,
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(shards), block_id),
                    "shard": shards,
                    "chunks": chunks,
                }
            )


def _encode_shard(model: bytes, id_type: np.dtype, requests: pa.Table) -> pa.Table:
    """Encode a shard's distinct chunks. The maximum value of ``id_type`` is reserved as an end-of-chunk sentinel."""
    chunks, chunk_indices = _distinct_chunks(requests)
    processor = SentencePieceProcessor(model_proto=model + _DISABLE_NORMALISER_PROTO)
    encoded = processor.encode(
        chunks.to_numpy(zero_copy_only=False).tolist(), num_threads=1
    )
    sentinel = np.iinfo(id_type).max
    list_type = pa.list_(pa.from_numpy_dtype(id_type))
    return _build_replies(
        requests,
        chunk_indices,
        pa.array([[*ids, sentinel] for ids in encoded], list_type),
    )


def _merge_requests(requests: pa.Table) -> pa.Table:
    return pa.table(
        {
            "chunks": pc.binary_join(
                to_single_list_array(_distinct_chunks(requests)[0]), _CHUNK_SEPARATOR
            )
        }
    )


def _relay_replies(id_type: np.dtype, requests: pa.Table, reply: pa.Table) -> pa.Table:
    ids = from_binary_array(reply["ids"], id_type)
    ids_by_chunk = pa.ListArray.from_arrays(
        np.append(0, np.flatnonzero(ids == np.iinfo(id_type).max) + 1), ids
    )
    return _build_replies(requests, _distinct_chunks(requests)[1], ids_by_chunk)


def _distinct_chunks(requests: pa.Table) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct requested chunks and each request's indices into them.

    The chunks are sorted so that their order does not depend on the order of requests.
    """
    requested = _split_chunks(requests["chunks"].combine_chunks())
    encoded = requested.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    chunk_indices = np.argsort(order)[encoded.indices.to_numpy()]
    return encoded.dictionary.take(order), pa.ListArray.from_arrays(
        requested.offsets, chunk_indices
    )


def _build_replies(
    requests: pa.Table, chunk_indices: pa.ListArray, ids_by_chunk: pa.ListArray
) -> pa.Table:
    """Build one reply per request with the token ids of its chunks, in the order requested."""
    gathered = ids_by_chunk.take(chunk_indices.values)
    ids = to_binary_array(
        gathered.flatten().to_numpy(),
        gathered.offsets.to_numpy()[chunk_indices.offsets.to_numpy()],
    )
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], "ids": ids}
    )


def _assemble_token_ids(
    block: pa.Table, replies: pa.Table, id_type: np.dtype, bos_eos_ids: tuple[int, ...]
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Expand a block's chunk codes to token ids, yielding batches of rows and their id lists."""
    ids_by_code = _build_chunk_lookup(block, replies, id_type)
    codes = byte_unshuffle_codes(block["codes"][0])
    doc_offsets = from_binary_array(block["starts"], np.int64)
    rows = block["rows"][0].values
    for start in range(0, len(rows), _DOCUMENTS_PER_BATCH):
        bounds = doc_offsets[start : start + _DOCUMENTS_PER_BATCH + 1]
        gathered = ids_by_code.take(codes[bounds[0] : bounds[-1]])
        ids = gathered.flatten().to_numpy()
        offsets = gathered.offsets.to_numpy()[bounds - bounds[0]]
        if bos_eos_ids:
            ids = np.insert(
                ids, np.repeat(offsets, 2)[1:-1], np.tile(bos_eos_ids, len(offsets) - 1)
            )
            offsets = offsets + 2 * np.arange(len(offsets))
        yield rows[start : start + _DOCUMENTS_PER_BATCH], pa.ListArray.from_arrays(
            offsets, ids.astype(np.int32)
        )


def _build_chunk_lookup(
    block: pa.Table, replies: pa.Table, id_type: np.dtype
) -> pa.Array:
    """Return the token ids of a block's distinct chunks, indexed by code. The replies are ordered by chunk hash."""
    if not len(replies):
        return pa.array([], pa.list_(pa.int32()))
    ids = from_binary_array(replies.sort_by("shard")["ids"], id_type)
    is_sentinel = ids == np.iinfo(id_type).max
    sizes = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
    hash_order = np.argsort(
        hash64(_split_chunks(block["chunks"])[0].values), kind="stable"
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids[~is_sentinel]).take(
        np.argsort(hash_order)
    )


def _split_chunks(
    packed_chunks: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    return pc.split_pattern(packed_chunks, _CHUNK_SEPARATOR)
