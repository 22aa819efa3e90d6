"""Count word n-grams across a corpus and join the counts back to each token position; see ``blocks``.

N-grams are keyed by a 64-bit hash and are never pruned. Tokens are words, with A-Z lowercased, plus
one end token per document. N-grams that would begin before their document are padded with a start marker.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    hash64,
    mix64,
    sizes_to_offsets,
    run_starts,
)
from cardgauge.llm.blocks import (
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
)
from cardgauge.operators.joins import union_all

# Document roles: excluded from the counts; counted; counted, but also given retained-only counts.
UNCOUNTED, RETAINED, DELETED = range(3)

# Dictionary code of the end token in every block.
END = 0


class CountedCorpus(NamedTuple):
    """Stored ``blocks`` (one ``role`` each), the ``replies`` with their n-gram counts, and counted-token totals."""

    blocks: DataFrame
    replies: DataFrame
    row_type: str
    tokens: int
    retained_tokens: int
    vocabulary: int


def count_ngrams(
    docs: DataFrame,
    role: Column,
    order: int,
    keep: Sequence[str],
    block_bytes: int,
    keys_per_shard: int,
    max_requests: int = MAX_REQUESTS,
) -> CountedCorpus:
    """Count n-grams up to ``order``, processing lengths sequentially so only one shuffle is on disk at a time."""
    packed_df, row_type = pack_rows(docs, keep, role.alias("role"))
    block_schema = f"role long, rows array<{row_type}>, codes binary, words binary, n_tokens long, n_words long"
    blocks = store_blocks(
        packed_df.mapInArrow(partial(_build_token_blocks, block_bytes), block_schema)
    )
    totals = blocks.selectExpr(
        "count(*)",
        "sum(n_words)",
        "sum(n_tokens)",
        f"sum(n_tokens) FILTER (WHERE role != {UNCOUNTED})",
        f"sum(n_tokens) FILTER (WHERE role = {RETAINED})",
    )
    n_blocks, n_words, n_positions, n_tokens, n_retained_tokens = (
        total or 0 for total in totals.first()
    )

    reply_schema = (
        "block long, shard int, counts binary, retained binary, distinct_counted long"
    )
    table = ShardedTable(_count_shard, _merge_requests, _relay_replies, reply_schema)
    replies = []
    for length in range(1, order + 1):
        n_shards = max(
            1, math.ceil((n_words if length == 1 else n_positions) / keys_per_shard)
        )
        requests = blocks.select("block", "role", "codes", "words").mapInArrow(
            partial(_build_requests, length, n_shards),
            "block long, role long, shard int, keys binary, uses binary",
        )
        replies.append(
            query_shards(table, requests, n_blocks, max_requests).withColumn(
                "length", F.lit(length)
            )
        )
    vocab_size = (
        replies[0]
        .select("shard", "distinct_counted")
        .distinct()
        .agg(F.sum("distinct_counted"))
        .first()[0]
    )
    return CountedCorpus(
        blocks,
        union_all(replies),
        row_type,
        n_tokens,
        n_retained_tokens,
        vocab_size or 0,
    )


def counts_by_position(
    block: pa.Table, replies: pa.Table, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's token codes and, per length, the count in ``replies`` of the n-gram ending at each position."""
    codes = byte_unshuffle_codes(block["codes"][0])
    counts_by_length = []
    for length in range(1, order + 1):
        packed_counts = replies.filter(pc.field("length") == length).sort_by("shard")[
            "counts"
        ]
        keys = _hash_ngrams(codes, from_binary_array(block["words"], np.uint64), length)
        counts = from_binary_array(packed_counts, np.int64)[
            np.unique(keys, return_inverse=True)[1]
        ]
        counts_by_length.append(counts[codes] if length == 1 else counts)
    return codes, counts_by_length


def _hash_ngrams(codes: np.ndarray, word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram ending at each position. For unigrams, return one hash per dictionary code instead."""
    if length == 1:
        return word_hashes
    token_hashes = word_hashes[codes]
    is_doc_start = np.roll(codes == END, 1)
    keys = token_hashes
    for _ in range(length - 1):
        keys = mix64(
            np.where(is_doc_start, GOLDEN_RATIO_64, np.roll(keys, 1)) * GOLDEN_RATIO_64
            + token_hashes
        )
    return keys


def _build_token_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with the hashes of its distinct ``words`` (end token first) and its token ``codes``."""
    roles = (UNCOUNTED, RETAINED, DELETED)
    role_batches = (
        (role, batch.filter(pc.equal(batch["role"], role)))
        for batch in batches
        for role in roles
    )
    for block in split_into_blocks(role_batches, block_bytes):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(block["text"].combine_chunks())
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        words, codes = dictionary_encode(tokens.flatten().filter(is_word))
        doc_ends = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()[1:]
        ]
        yield pa.record_batch(
            {
                "role": [block["role"][0].as_py()],
                "rows": to_single_list_array(block["row"]),
                "codes": [byte_shuffle_codes(np.insert(codes + 1, doc_ends, END))],
                "words": [np.append(hash64(pa.array([""])), hash64(words)).tobytes()],
                "n_tokens": [len(codes) + len(doc_ends)],
                "n_words": [len(words) + 1],
            }
        )


def _build_requests(
    length: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's sorted distinct n-gram keys and their local counts (``uses``), partitioned by shard."""
    for batch in batches:
        for block_id, role, packed_codes, word_hashes in zip(
            *batch.columns, strict=True
        ):
            codes = byte_unshuffle_codes(packed_codes)
            keys = _hash_ngrams(
                codes, np.frombuffer(word_hashes.as_buffer(), np.uint64), length
            )
            keys = np.sort(keys[codes] if length == 1 else keys)
            first_indices = run_starts(keys)
            shards, offsets = partition_hashes(keys[first_indices], n_shards)
            yield pa.record_batch(
                {
                    "block": np.full(len(shards), block_id.as_py()),
                    "role": np.full(len(shards), role.as_py()),
                    "shard": shards,
                    "keys": to_binary_array(keys[first_indices], offsets),
                    "uses": to_binary_array(
                        np.diff(first_indices, append=len(keys)).astype(np.int32),
                        offsets,
                    ),
                }
            )


def _count_shard(requests: pa.Table) -> pa.Table:
    _, key_indices = _distinct_ngrams(requests)
    counts, retained_counts = _sum_ngram_counts(requests, key_indices)
    return _build_replies(
        requests, key_indices, counts, retained_counts, np.count_nonzero(counts)
    )


def _merge_requests(requests: pa.Table) -> pa.Table:
    """Pre-aggregate ``requests`` into two rows over all distinct keys: retained counts and deleted counts."""
    keys, key_indices = _distinct_ngrams(requests)
    counts, retained_counts = _sum_ngram_counts(requests, key_indices)
    counts_by_role = [retained_counts.tobytes(), (counts - retained_counts).tobytes()]
    return pa.table(
        {
            "role": [RETAINED, DELETED],
            "keys": [keys.tobytes()] * 2,
            "uses": counts_by_role,
        }
    )


def _relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    reply = replies.filter(pc.is_valid(replies["retained"]))
    counts, retained_counts = (
        from_binary_array(reply[name], np.int64) for name in ("counts", "retained")
    )
    return _build_replies(
        requests,
        _distinct_ngrams(requests)[1],
        counts,
        retained_counts,
        reply["distinct_counted"][0].as_py(),
    )


def _distinct_ngrams(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in ``requests`` and each requested key's index into them."""
    return np.unique(
        from_binary_array(requests["keys"], np.uint64), return_inverse=True
    )


def _sum_ngram_counts(
    requests: pa.Table, key_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each distinct n-gram's counts over all counted documents and over retained documents only.

    Incoming counts are 32-bit from blocks and 64-bit from relays.
    """
    sizes = pc.binary_length(requests["keys"]).to_numpy() // 8
    roles = requests["role"].to_numpy()
    count_bytes = from_binary_array(requests["uses"], np.uint8)
    partial_counts = count_bytes.view(f"<i{len(count_bytes) // len(key_indices)}")
    counts, retained_counts = (
        np.bincount(key_indices, partial_counts * np.repeat(role_mask, sizes)).astype(
            np.int64
        )
        for role_mask in (roles != UNCOUNTED, roles == RETAINED)
    )
    return counts, retained_counts


def _build_replies(
    requests: pa.Table,
    key_indices: np.ndarray,
    counts: np.ndarray,
    retained_counts: np.ndarray,
    n_distinct: int,
) -> pa.Table:
    """Build one reply per request with its n-gram ``counts``; ``DELETED`` requests also get ``retained_counts``."""
    sizes = pc.binary_length(requests["keys"]).to_numpy() // 8
    is_deleted = requests["role"].to_numpy() == DELETED
    packed_retained = to_binary_array(
        retained_counts[key_indices[np.repeat(is_deleted, sizes)]],
        sizes_to_offsets(sizes * is_deleted),
    )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": to_binary_array(counts[key_indices], sizes_to_offsets(sizes)),
            "retained": pc.if_else(is_deleted, packed_retained, None),
            "distinct_counted": np.full(len(sizes), n_distinct),
        }
    )
