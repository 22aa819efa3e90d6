"""Test the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from cardgauge.llm.line_runs import drop_repeated_lines, deduplicate_lines
from cardgauge.llm.queries import line_dedup, read_table
from cardgauge.llm.suffix_array import find_longest_repeats, build_suffix_array
from tests.comparing import collect_multiset, collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    random_seqs = [
        rng.choices([-4, 7, 9], [6, 3, 1], k=rng.randint(1, 20)) for _ in range(25)
    ]
    return [
        *random_seqs,
        [7] * 27,
        random_seqs[0],
        random_seqs[1] + random_seqs[2][:9],
        [7] * 16,
        [7] * 19 + [9],
    ]


def make_sequences_df(spark, sequences):
    return spark.createDataFrame(
        list(enumerate(sequences)), "sequence long, symbols array<long>"
    )


def list_suffixes(sequences):
    return [
        (seq[offset:], seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    ]


def reference_remove_repeated_runs(texts, min_lines, min_bytes):
    """Remove repeated runs of lines from ``texts``, which must be sorted and unique by ID."""
    seen_suffixes, cleaned = {}, []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        content, removed_indices = [
            lines[i].encode().strip() for i in nonblank_indices
        ], set()
        for start, line in enumerate(content):
            run = max(
                (
                    commonprefix([content[start:], other])
                    for other in seen_suffixes.get(line, [])
                ),
                key=len,
                default=[],
            )
            if len(run) >= min_lines and sum(map(len, run)) >= min_bytes:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        [*nonblank_indices, len(lines)][start + len(run)],
                    )
                )
            seen_suffixes.setdefault(line, []).append(content[start:])
        cleaned.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return cleaned


def test_suffix_array_is_sorted_with_correct_lcp(spark, sequences):
    suffix_array_df, count = build_suffix_array(make_sequences_df(spark, sequences))
    rows = sorted(suffix_array_df.collect())
    actual = [sequences[row.sequence][row.offset :] for row in rows]
    assert [row["index"] for row in rows] == list(range(count))
    assert actual == sorted(suffix for suffix, _, _ in list_suffixes(sequences))
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in zip([[], *actual], actual, strict=False)
    ]


@pytest.mark.parametrize("block_size", [24, 2048])
def test_longest_repeats_match_brute_force(spark, sequences, block_size):
    suffixes = list_suffixes(sequences)
    expected = Counter()
    for i, (suffix, seq_id, offset) in enumerate(suffixes):
        if length := max(
            (len(commonprefix([suffix, other])) for other, _, _ in suffixes[:i]),
            default=0,
        ):
            expected[seq_id, offset, length] = 1
    assert (
        collect_multiset(
            find_longest_repeats(make_sequences_df(spark, sequences), block_size)
        )
        == expected
    )


def test_random_lines_match_brute_force(spark):
    rng = random.Random(5)
    line_pool = [
        "}",
        "yes",
        "",
        "  ",
        " yes\r",
        "a line of middling size",
        "ünïcödé",
        "one rather longer line of the text",
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, f"only in {n}"], k=rng.randint(1, 16)))
        for n in range(60)
    ]
    texts += texts[:5]
    deduped_df = drop_repeated_lines(
        documents(spark, enumerate(texts)), min_lines=3, min_bytes=30
    )
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        enumerate(reference_remove_repeated_runs(texts, 3, 30))
    )


def test_sample_documents_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    ids, texts = zip(
        *sorted(
            read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
        ),
        strict=True,
    )
    expected = reference_remove_repeated_runs(texts, 1, 20)
    assert expected != list(texts)
    assert collect_multiset(line_dedup(spark, data_dir), "doc_id", "text") == Counter(
        zip(ids, expected, strict=True)
    )


def test_removes_short_lines_only_within_longer_runs(spark):
    footer = "all rights are reserved by nobody\n}"
    rows = [(1, f"first\n{footer}"), (2, f"}}\nsecond\n{footer}\n\nlast"), (3, footer)]
    actual = collect_by_key(drop_repeated_lines(documents(spark, rows)), "doc_id")
    assert [actual[n]["text"] for n in (1, 2, 3)] == [rows[0][1], "}\nsecond\nlast", ""]
    assert (actual[2]["removed_lines"], actual[2]["removed_spans"]) == (
        3,
        [{"first_line": 2, "n_lines": 3}],
    )


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    line = "a line that is long enough to count"
    long_text = "\n".join(f"line number {n} of a very long text" for n in range(30_000))
    unchanged_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text], 10),
        (1, line),
        (1, line),
        (None, None),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*unchanged_rows, (2, f"\n{line}\n"), (None, f"{line}\nits own")]
        )
    )
    deduped_df = deduplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [*unchanged_rows, (None, "its own")]
    )


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
