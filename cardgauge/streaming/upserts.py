"""Upserts into plain Parquet, for streaming queries that update existing rows."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardgauge.errors import JobError, MissingInputError
from cardgauge.sources.files import Location
from cardgauge.sources.warehouse import LOAD_TIME, with_load_time

VERSIONS_PER_COMPACTION = 16


class _Commit(NamedTuple):
    """A committed batch ID and each partition's version count at the end of that batch."""

    batch: int
    versions: list[int]


class KeyedTable:
    """A merge-on-read table with one current row per key, partitioned by the ``day`` key column or by key hash.

    Each batch writes only its changed rows, as a new version of each affected partition, and reads
    return the latest row per key. Every sixteen versions, a partition is compacted into a full snapshot.
    Versions rotate through a ring buffer of directories, so a partition holds at most two snapshots and
    writes never overwrite a directory that is still being read. A batch becomes visible once its commit
    file is complete. A batch replayed after a failure starts from the previous commit, so retries are idempotent.

    If ``schema`` is given, the table can be read before its first batch. An existing table retains its
    partition count regardless of ``parts``.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        schema: str | None = None,
        parts: int = 16,
        day: str | None = None,
    ):
        self.folder = folder
        self.key = list(key)
        self.schema = schema
        self.day = day
        self._empty = _Commit(-1, [0] * parts)

    def upsert(self, updates: DataFrame, batch: int) -> None:
        """Upsert ``updates``, which must be unique by key. ``batch`` must be the next ID, or the last one on replay."""
        version_counts = list(self._commit_before(batch).versions)
        written_partitions = self._add_version(updates, batch, version_counts)
        if to_compact := [
            partition
            for partition in written_partitions
            if version_counts[partition] % VERSIONS_PER_COMPACTION == 0
        ]:
            self._add_version(
                self._current(version_counts, to_compact), batch, version_counts
            )
        self._commit_file(batch).write_json(_Commit(batch, version_counts))

    def read(
        self, before_batch: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of ``before_batch``.

        If ``keys`` is given, read only the partitions that contain those keys.
        """
        commit = (
            max(self._commits())
            if before_batch is None
            else self._commit_before(before_batch)
        )
        partitions = range(len(commit.versions))
        if keys is not None:
            partitions = keys.agg(F.collect_set(self._part(len(partitions)))).first()[0]
        return self._current(commit.versions, partitions)

    def _commit_file(self, batch: int) -> Location:
        return self.folder / f"_commit_{batch % 2}.json"

    def _commits(self) -> list[_Commit]:
        """Return the last two commits, treating the empty table as the commit before batch 0."""
        commits = [
            _Commit(*payload)
            for batch in (0, 1)
            if (payload := self._commit_file(batch).read_json())
        ]
        return (
            commits
            if any(commit.batch for commit in commits)
            else [self._empty, *commits]
        )

    def _commit_before(self, batch: int) -> _Commit:
        for commit in self._commits():
            if commit.batch == batch - 1:
                return commit
        raise JobError(
            f"{self.folder.uri} is out of step with the stream's checkpoint; reset them together"
        )

    def _part(self, parts: int) -> Column:
        partition_value = (
            F.coalesce(F.unix_date(F.to_date(self.day)), F.lit(0))
            if self.day
            else F.xxhash64(*self.key)
        )
        return F.pmod(partition_value, F.lit(parts)).cast("int")

    def _add_version(
        self, rows: DataFrame, batch: int, version_counts: list[int]
    ) -> list[int]:
        """Write ``rows`` as the next version of their partitions and return those partition IDs.

        Increments ``version_counts`` in place for each partition written.
        """
        slots = F.lit(np.array([_version_slot(version) for version in version_counts]))
        output_df = rows.withColumns(
            {
                "batch": F.lit(batch).cast("long"),
                "part": self._part(len(version_counts)),
            }
        )
        if not self.day:
            # Write one file per partition. Date-partitioned tables skip this, as batches are skewed towards one date.
            output_df = output_df.repartition("part")
        output_df = with_load_time(output_df).withColumn("slot", slots[F.col("part")])
        observation = Observation()
        output_df.observe(observation, F.collect_set("part").alias("parts")).write.save(
            self.folder.uri,
            "parquet",
            "overwrite",
            ["part", "slot"],
            partitionOverwriteMode="dynamic",
        )
        for partition in (written_partitions := list(observation.get["parts"])):
            version_counts[partition] += 1
        return written_partitions

    def _current(self, version_counts: list[int], parts: Iterable[int]) -> DataFrame:
        spark = self.folder.spark
        active_versions = {
            partition: _live_versions(version_counts[partition]) for partition in parts
        }
        paths = [
            f"{self.folder.uri}/part={partition}/slot={_version_slot(version)}"
            for partition in active_versions
            for version in active_versions[partition]
        ]
        if not paths:
            if not self.schema:
                raise MissingInputError(f"no stream has written to {self.folder.uri}")
            return spark.createDataFrame([], self.schema).limit(0)
        df = spark.read.load(
            paths, "parquet", self.schema and f"{self.schema}, batch bigint"
        ).drop(LOAD_TIME)
        return (
            self._newest(df)
            if max(map(len, active_versions.values())) > 1
            else df.drop("batch")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Key columns pass through unchanged to allow predicate pushdown."""
        columns = [column for column in df.columns if column != "batch"]
        values = F.struct(*(column for column in columns if column not in self.key))
        latest = df.groupBy(*self.key).agg(F.max_by(values, "batch").alias("newest"))
        return latest.select(
            *(
                column if column in self.key else f"newest.{column}"
                for column in columns
            )
        )


def _version_slot(version: int) -> int:
    return version % (2 * VERSIONS_PER_COMPACTION)


def _live_versions(count: int) -> range:
    """Return the latest snapshot version and all later versions for a partition with ``count`` versions."""
    latest_version = max(count - 1, 0)
    return range(latest_version - latest_version % VERSIONS_PER_COMPACTION, count)
