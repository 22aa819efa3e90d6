"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Count",
    "node",
    "key",
    "label",
    "size",
    "rate",
    "_rate",
    "doc",
    "_runs",
    "row",
    "block",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and  trailing \n\n",
    "ÀÉÎ İstanbul ß ﬁ é no break space \x1c\x85",
    "日本語のテキスト 🙂🙂 ▁marked▁▁words \x00 � <s> </s> <0x41>",
    "12345 !!! ???",
    "x" * 20_000,
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and string-typed ``extra_columns``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string()}
        | dict.fromkeys(extra_columns, pa.string())
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as map columns, which cannot be grouped or sorted."""
    return docs.select(
        "*",
        *(
            F.create_map(F.lit("name"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows covering ``EDGE_CASE_TEXTS``, a very long text, a duplicate row, two texts sharing an ID, and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(random.Random(first_id), 60_000)], first_id
        )
    )
    return [
        *rows,
        rows[4],
        (rows[3][0], "a second text under this id"),
        (None, "a text without an id"),
        (None, None),
    ]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta ne ri so lu ma ke di po wen"
) -> str:
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in an undirected graph."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
