"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first occurrence of each row, as identified by ``keys``. Only the keys are held in the state store.

    On a stream, Spark shuffles all duplicates of a row to one task without partial aggregation. Each Arrow
    batch is therefore deduplicated first, so that a heavily duplicated row does not skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))
