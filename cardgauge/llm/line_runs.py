"""Deduplication of runs of lines within and across documents, keeping the first occurrence.

Lines are mapped to ids. A repeated run cannot contain a unique line, so only segments of repeated
lines go into the suffix array, and identical segments are deduplicated first.
"""

import struct
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cardgauge.llm.arrays import sizes_to_offsets
from cardgauge.llm.frames import (
    join_lookup,
    document_key,
    apply_text_udf,
    unique_column_name,
    with_struct_fields,
)
from cardgauge.llm.suffix_array import find_longest_repeats
from cardgauge.operators.joins import lookup
from cardgauge.sources.scratch import stage

_SPAN_TYPE = pa.struct({"first_line": pa.int32(), "n_lines": pa.int32()})
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_lines": pa.int32(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)

# Split a document's sorted ``lines`` into segments of consecutive line numbers.
_LINE_SEGMENTS_SQL = """inline(zip_with(
    filter(sequence(0, size(lines) - 1), i -> NOT get(lines, i - 1).number <=> lines[i].number - 1),
    filter(sequence(0, size(lines) - 1), i -> NOT get(lines, i + 1).number <=> lines[i].number + 1),
    (first, last) -> struct(lines[first].number AS start, slice(lines, first + 1, last - first + 1).id AS symbols)
))"""


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_bytes: int = 20
) -> DataFrame:
    """Remove from ``text`` every maximal run of lines that also starts earlier in the corpus.

    Runs shorter than ``min_lines`` lines or ``min_bytes`` bytes are kept, so a short line such as "}" is
    only removed as part of a longer run. Lines are split on line feeds and compared after stripping ASCII
    whitespace. Blank lines are not compared, and are removed when the preceding line is.

    Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then line number. Duplicate rows
    count as one document and are not deduplicated against each other. Null and blank texts are unchanged,
    and a fully duplicated text becomes empty. Adds ``removed_lines`` and ``removed_spans`` (zero-based lines).
    """
    cleaned_docs, cleaned_col = _with_cleaned_text(docs, min_lines, min_bytes)
    return with_struct_fields(cleaned_docs, F.col(cleaned_col)).drop(cleaned_col)


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 1, min_bytes: int = 20
) -> DataFrame:
    """Like ``drop_repeated_lines``, but add no columns and drop documents whose lines are all removed."""
    cleaned_docs, cleaned_col = _with_cleaned_text(docs, min_lines, min_bytes)
    text = F.col(cleaned_col)["text"]
    removed_lines = F.col(cleaned_col)["removed_lines"]
    return (
        cleaned_docs.where((removed_lines == 0) | text.rlike(r"\S"))
        .withColumn("text", text)
        .drop(cleaned_col)
    )


def _with_cleaned_text(
    docs: DataFrame, min_lines: int, min_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of cleaned text and removal details. Return the DataFrame and the column's name."""
    runs_col = unique_column_name(docs, "runs")
    cleaned_col = unique_column_name(docs, "cleaned")
    runs_by_doc = (
        _find_repeated_runs(docs)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "length")).alias(runs_col))
    )

    @F.arrow_udf(from_arrow_type(_CLEANED_TEXT_TYPE))
    def clean_texts(texts: pa.Array, repeated_runs: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_remove_runs, min_lines, min_bytes), texts, repeated_runs),
            _CLEANED_TEXT_TYPE,
            size=len(texts),
        )

    result = clean_texts(F.make_valid_utf8("text").cast("binary"), runs_col).alias(
        cleaned_col
    )
    return (
        with_struct_fields(
            join_lookup(docs, runs_by_doc, {"doc": document_key()}), F.struct(result)
        ).drop(runs_col),
        cleaned_col,
    )


def _find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find runs (``doc``, ``start``, ``length``) of non-blank lines that also occur earlier, including all maximal runs."""
    segments = stage(_find_repeated_segments(docs))
    first_occurrences = (
        segments.groupBy("symbols")
        .agg(F.min(F.struct("doc", "start")).alias("place"))
        .orderBy("place")
    )
    unique_segments = stage(
        first_occurrences.select(
            "place.*", "symbols", F.monotonically_increasing_id().alias("sequence")
        )
    )
    partial_repeats = (
        find_longest_repeats(unique_segments)
        .join(unique_segments, "sequence")
        .selectExpr("doc", "start + offset AS start", "length")
    )
    segment_spans = segments.selectExpr("doc", "start", "size(symbols) AS length")
    return partial_repeats.union(
        segment_spans.join(unique_segments, ["doc", "start"], "anti")
    )


def _find_repeated_segments(docs: DataFrame) -> DataFrame:
    """Return the ``doc``, ``start`` and line ids (``symbols``) of each maximal segment of non-unique lines."""
    hashes = apply_text_udf(_hash_lines, "array<struct<high: long, low: long>>")
    hashed_docs = stage(
        docs.select(document_key().alias("doc"), hashes.alias("hashes"))
    )
    lines = hashed_docs.selectExpr(
        "doc", "posexplode(hashes) AS (number, hash)"
    ).select("doc", "number", "hash.*")
    repeated_hashes = (
        lines.groupBy("high", "low")
        .count()
        .where("count > 1")
        .sortWithinPartitions("high", "low")
    )
    lines_with_ids = lookup(
        lines,
        repeated_hashes.select(
            "high", "low", F.monotonically_increasing_id().alias("id")
        ),
        ["high", "low"],
    )
    lines_by_doc = lines_with_ids.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("number", "id"))).alias("lines")
    )
    return lines_by_doc.selectExpr("doc", _LINE_SEGMENTS_SQL)


def _hash_lines(text: bytes) -> list[tuple[int, int]]:
    lines = filter(None, map(bytes.strip, text.split(b"\n")))
    return [struct.unpack(">qq", xxhash.xxh3_128_digest(line)) for line in lines]


def _remove_runs(
    min_lines: int, min_bytes: int, text: pa.BinaryScalar, runs: pa.ListScalar
) -> tuple:
    if not runs.is_valid:
        return text.as_py(), 0, []
    lines = text.as_py().split(b"\n")
    sizes = np.array([len(line.strip()) for line in lines])
    byte_offsets = sizes_to_offsets(sizes[sizes > 0])
    starts, lengths = (field.to_numpy() for field in runs.values.flatten())
    ends = starts + lengths
    long_enough = (lengths >= min_lines) & (
        byte_offsets[ends] - byte_offsets[starts] >= min_bytes
    )
    end_by_start = np.zeros(len(byte_offsets), int)
    end_by_start[starts[long_enough]] = ends[long_enough]
    in_run = np.maximum.accumulate(end_by_start) > np.arange(len(end_by_start))
    is_removed = np.append(False, in_run)[np.cumsum(sizes > 0)]
    spans = (
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return (
        b"\n".join(compress(lines, ~is_removed)),
        int(is_removed.sum()),
        [(start, end - start) for start, end in spans],
    )
