"""Look up every word of a corpus in a corpus-wide table without shuffling one row per word.

Documents are grouped into blocks of a few megabytes, and each block is dictionary-encoded as its distinct
values plus one code per position. Only the distinct values are shuffled, hash-partitioned into shards, so even
the most frequent value is sent once per block. Requests to hot shards are pre-aggregated by intermediate
tasks (relays). The responses are joined to the stored blocks, which are bucketed and need no shuffle.

Each request or response between a block and a shard is one row whose binary fields hold raw NumPy arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.functions.expressions import quoted
from cardgauge.llm.arrays import run_starts
from cardgauge.llm.frames import sparing_disk
from cardgauge.operators.joins import lookup
from cardgauge.sources.scratch import restage, scratch_folder, stage

BLOCK_BYTES = 8 << 20

# Approximate limit on the number of requests that a shard or relay holds at once.
MAX_REQUESTS = 1 << 21

# Per-document overhead added to the text size, so that empty texts also count towards the block size.
_ROW_BYTES = 64


class ShardedTable(NamedTuple):
    """Request handlers for a sharded table. Requests and responses have ``block`` and ``shard`` columns.

    ``answer`` handles all requests for one shard. A relay uses ``merge`` to deduplicate the values
    in its requests, and ``pass_on`` to fan the shard's responses back out to the original requests.
    """

    answer: Callable[[pa.Table], pa.Table]
    merge: Callable[[pa.Table], pa.Table]
    pass_on: Callable[[pa.Table, pa.Table], pa.Table]
    reply_layout: str


def pack_rows(
    docs_df: DataFrame, keep_cols: Sequence[str], *extra_cols: Column
) -> tuple[DataFrame, str]:
    """Select ``text`` (null as empty) and a ``row`` struct of ``keep_cols``. Return the result and the struct type."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    row = F.struct(
        *(F.col(quoted(name)).alias(f"column_{i}") for i, name in enumerate(keep_cols))
    )
    packed_df = docs_df.select(text.alias("text"), row.alias("row"), *extra_cols)
    return packed_df, packed_df.schema["row"].dataType.simpleString()


def unpack_rows(results_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Expand the ``row`` struct back into ``keep_cols``, skipping columns that ``results_df`` replaces."""
    new_cols = results_df.drop("row").columns
    row_cols = [
        F.col(f"row.column_{i}").alias(name)
        for i, name in enumerate(keep_cols)
        if name.lower() not in new_cols
    ]
    return results_df.select(*row_cols, *new_cols)


def split_into_blocks(
    keyed_batches: Iterable[tuple[object, pa.RecordBatch]], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup each key's batches into tables with about ``block_bytes`` of ``text``, split at document boundaries."""
    buffers: dict[object, tuple[list[pa.RecordBatch], int]] = {}
    for key, batch in keyed_batches:
        buffered_batches, buffered_bytes = buffers.pop(key, ([], 0))
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        end_offsets = buffered_bytes + np.cumsum(sizes)
        split_points = (
            np.flatnonzero(
                end_offsets // block_bytes > (end_offsets - sizes) // block_bytes
            )
            + 1
        )
        for start, end in pairwise([0, *split_points]):
            yield pa.Table.from_batches([*buffered_batches, batch[start:end]])
            buffered_batches = []
        if remainder := batch[split_points[-1] if len(split_points) else 0 :]:
            buffered_batches = [*buffered_batches, remainder]
            buffered_bytes = end_offsets[-1] % block_bytes
        if buffered_batches:
            buffers[key] = buffered_batches, buffered_bytes
    for buffered_batches, _ in buffers.values():
        yield pa.Table.from_batches(buffered_batches)


def store_blocks(blocks_df: DataFrame) -> DataFrame:
    """Assign each row a ``block`` id and write the rows to scratch space, bucketed by that id."""
    spark = blocks_df.sparkSession
    table_name = f"blocks_{uuid4().hex}"
    bucket_limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = blocks_df.withColumn("block", F.monotonically_increasing_id()).write
    writer = writer.bucketBy(
        min(int(spark.conf.get(key)) for key in bucket_limit_keys), "block"
    )
    with sparing_disk(spark):
        writer.saveAsTable(
            table_name, "parquet", path=f"{scratch_folder(spark)}/blocks"
        )
    bucketed_df = spark.table(table_name)
    # The query plan now holds the files and bucket spec, so the catalog entry is no longer needed.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def query_shards(
    table: ShardedTable, requests_df: DataFrame, n_blocks: int, max_requests: int
) -> DataFrame:
    """Return the staged responses to ``requests_df``. Each of ``n_blocks`` sends at most one request per shard.

    Very frequent words cause skew because every block queries their shards. Above ``max_requests``, a shard's
    requests are salted across relays, so the number of requests per task does not grow with the corpus.
    """

    def handle_requests(requests: pa.Table) -> pa.Table:
        return table.answer(requests)

    def merge_requests(requests: pa.Table) -> pa.Table:
        merged = table.merge(requests)
        relay, shard = (
            pa.repeat(requests[name][0], len(merged)) for name in ("relay", "shard")
        )
        return merged.append_column("block", relay).append_column("shard", shard)

    def fan_out(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return table.pass_on(requests, responses)

    def get_responses(df: DataFrame) -> DataFrame:
        return df.groupBy("shard").applyInArrow(handle_requests, table.reply_layout)

    with sparing_disk(requests_df.sparkSession):
        if n_blocks <= max_requests:
            return stage(get_responses(requests_df))
        requests_df = stage(requests_df)
        relay_counts_df = requests_df.groupBy("shard").agg(
            F.ceil(F.count("*") / max_requests).alias("relays")
        )
        hot_shards_df = stage(relay_counts_df.where("relays > 1"))
        salted_df = lookup(requests_df, hot_shards_df, "shard").withColumn(
            "relay", F.pmod(F.xxhash64("block"), "relays")
        )
        by_relay = salted_df.groupBy("shard", "relay")
        responses_df = stage(
            get_responses(by_relay.applyInArrow(merge_requests, requests_df.schema))
        )
        relayed_df = by_relay.cogroup(
            responses_df.groupBy("shard", "block")
        ).applyInArrow(fan_out, table.reply_layout)
        return restage(
            requests_df,
            get_responses(lookup(requests_df, hot_shards_df, "shard", "anti")).union(
                relayed_df
            ),
        )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ``values``, most frequent first, and each value's index in that dictionary."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    return (
        encoded.dictionary.take(frequency_order),
        np.argsort(frequency_order).astype(np.int32)[codes],
    )


def byte_shuffle_codes(codes: np.ndarray) -> bytes:
    """Byte-shuffle ``codes`` (all first bytes, then all second bytes, and so on) for much better compression."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def byte_unshuffle_codes(shuffled: pa.BinaryScalar) -> np.ndarray:
    return (
        np.stack(np.frombuffer(shuffled.as_buffer(), np.uint8).reshape(4, -1), axis=1)
        .view("<i4")
        .ravel()
    )


def to_single_list_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Wrap all ``values`` in a single-row list array."""
    combined = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return pa.ListArray.from_arrays([0, len(combined)], combined)


def partition_hashes(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition the sorted ``hashes``, returning the non-empty shard ids and their boundary offsets."""
    shards = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    starts = run_starts(shards)
    return shards[starts], np.append(starts, len(hashes))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per slice between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> np.ndarray:
    """Concatenate the elements of ``binary_array`` into a NumPy array of ``dtype``."""
    return np.frombuffer(b"".join(binary_array.to_numpy(zero_copy_only=False)), dtype)
