"""Warehouse tables shared between jobs.

A table or partition is committed only once its ``_SUCCESS`` marker exists, so partial output from
an interrupted write is never read. During an overwrite, existing data stays readable until the new
files are complete. Every row is written with a load timestamp.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardgauge.config import WRITE_MODES, require_choice
from cardgauge.errors import JobError, MissingInputError
from cardgauge.functions.expressions import day_literal, to_named_columns
from cardgauge.sources.catalog import (
    PARTITION,
    CatalogTable,
    parse_partition_days,
    partition_name,
)
from cardgauge.sources.files import Location

log = logging.getLogger(__name__)

LOAD_TIME = "load_ts"
AUDIT_COLUMNS = (PARTITION, LOAD_TIME)
SUCCESS_MARKER = "_SUCCESS"
PURGED_MARKER = "_PURGED"

_LINEAGE_FILE = "_made_from.json"
_VERSION, _CURRENT = "stored_version", "current"
_WRITE_OPTIONS = {"partitionOverwriteMode": "dynamic", "compression": "zstd"}


def with_load_time(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_TIME, F.current_timestamp())


def mark_complete(folder: Location) -> None:
    marker = folder / SUCCESS_MARKER
    if not marker.exists():
        marker.write_text("")


def _write_empty_table(
    template_df: DataFrame, folder: Location, file_format: str, mode: str
) -> None:
    template_df.sparkSession.createDataFrame([], template_df.schema).limit(
        0
    ).write.save(folder.uri, file_format, mode)


class _StoredTable:
    def __init__(self, folder: Location, file_format: str):
        self.folder = folder
        self.format = file_format
        self._written_schema: StructType | None = None

    def _may_write(self, mode: str) -> bool:
        require_choice("the write mode", mode, WRITE_MODES)
        if mode in ("overwrite", "append") or not self.folder.has_data():
            return True
        if mode == "error":
            raise JobError(f"{self.folder.uri} already exists")
        log.info("%s already exists and is left as it is", self.folder.uri)
        return False

    def _load(self, folders: Sequence[Location]) -> DataFrame:
        for folder in folders:
            if not (folder / SUCCESS_MARKER).exists():
                raise MissingInputError(f"{folder.uri} has not been stored")
            if (folder / PURGED_MARKER).exists():
                raise MissingInputError(f"{folder.uri} has been purged")
        reader = self.folder.spark.read.format(self.format).option(
            "basePath", self.folder.uri
        )
        return reader.load(
            [folder.uri for folder in folders], schema=self._written_schema
        ).drop(LOAD_TIME)


class SnapshotTable(_StoredTable):
    """A table without date partitions, normally overwritten in full.

    Data is written to a single constant partition because dynamic partition overwrite swaps a partition
    only after its replacement is complete, whereas Spark clears an unpartitioned folder before writing.
    """

    def __init__(self, folder: Location, file_format: str):
        super().__init__(folder, file_format)
        self.files = folder / f"{_VERSION}={_CURRENT}"

    def write(self, df: DataFrame, mode: str = "overwrite") -> int:
        """Write ``df``, which may be derived from this table, and return the number of rows written."""
        if not self._may_write(mode):
            return 0
        observation = Observation()
        output_df = with_load_time(df).withColumn(_VERSION, F.lit(_CURRENT))
        output_df.observe(observation, F.expr("count(*) AS row_count")).write.save(
            self.folder.uri, self.format, mode, partitionBy=_VERSION, **_WRITE_OPTIONS
        )
        if not (row_count := observation.get["row_count"]):
            _write_empty_table(output_df.drop(_VERSION), self.files, self.format, mode)
        mark_complete(self.files)
        self._written_schema = output_df.schema
        log.info("loaded %d rows into %s", row_count, self.folder.uri)
        return row_count

    def is_stored(self) -> bool:
        return (self.files / SUCCESS_MARKER).exists()

    def read(self) -> DataFrame:
        return self._load([self.files]).drop(_VERSION)

    def note(self) -> Location:
        """Return the file where a job can record the table's lineage. Overwriting the table deletes it."""
        return self.files / _LINEAGE_FILE


class DailyTable(_StoredTable):
    """A table partitioned by as_of_date, registered in the catalog if ``catalog_entry`` is given."""

    def __init__(
        self, folder: Location, file_format: str, catalog_entry: CatalogTable | None
    ):
        super().__init__(folder, file_format)
        self.catalog_entry = catalog_entry

    def write(self, df: DataFrame, day: date) -> int:
        """Overwrite the partition for ``day`` with ``df`` and return the number of rows written."""
        return self.write_days(
            df.withColumn(PARTITION, F.expr(day_literal(day))), [day]
        )

    def write_days(
        self, df: DataFrame, days: Sequence[date] = (), mode: str = "overwrite"
    ) -> int:
        """Write ``df`` partitioned by its as_of_date column, leaving all other partitions untouched.

        Existing partitions stay readable until the new files are complete. When overwriting, any
        date in ``days`` that has no rows becomes an empty, readable partition.
        """
        if not self._may_write(mode):
            return 0
        observation = Observation()
        output_df = with_load_time(df)
        metrics = to_named_columns(
            {"row_count": "count(*)", "days": f"collect_set({PARTITION})"}
        )
        output_df.observe(observation, *metrics).write.save(
            self.folder.uri, self.format, mode, partitionBy=PARTITION, **_WRITE_OPTIONS
        )
        row_count = observation.get["row_count"]
        non_empty_days = set(observation.get["days"])
        all_days = sorted(non_empty_days.union(days))
        for day in all_days:
            if day not in non_empty_days:
                _write_empty_table(
                    output_df.drop(PARTITION), self._partition(day), self.format, mode
                )
            mark_complete(self._partition(day))
        self._written_schema = output_df.schema
        if self.catalog_entry:
            # If the table is not in the catalog yet, register its existing partitions too.
            days_to_register = all_days if self.catalog_entry.exists() else self.days()
            self.catalog_entry.register(
                self.folder, self.format, output_df.schema, days_to_register
            )
        log.info(
            "loaded %d rows into %d partitions of %s",
            row_count,
            len(all_days),
            self.folder.uri,
        )
        return row_count

    def days(self) -> list[date]:
        """Return the dates of committed partitions that have not been purged, oldest first."""
        committed_days, purged_days = (
            parse_partition_days(self.folder.glob(f"{PARTITION}=*/{marker}"))
            for marker in (SUCCESS_MARKER, PURGED_MARKER)
        )
        return sorted(set(committed_days) - set(purged_days))

    def latest_day(self) -> date:
        if not (days := self.days()):
            raise MissingInputError(f"{self.folder.uri} has no stored partition")
        return days[-1]

    def read(self, *days: date) -> DataFrame:
        """Read the partitions for ``days``, all of which must be committed, without listing other partitions."""
        if not days:
            raise MissingInputError(
                f"{self.folder.uri} has no stored partition for the days asked for"
            )
        return self._load([self._partition(day) for day in days])

    def read_latest(self) -> DataFrame:
        return self.read(self.latest_day())

    def read_range(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the committed partitions from ``first`` to ``last``, inclusive."""
        return self.read(*(day for day in self.days() if first <= day <= last))

    def note(self, day: date) -> Location:
        """Return the file where a job can record the partition's lineage. Overwriting the partition deletes it."""
        return self._partition(day) / _LINEAGE_FILE

    def _partition(self, day: date) -> Location:
        return self.folder / partition_name(day)


class Warehouse:
    """A root folder of tables, each stored in a subfolder named after the table."""

    def __init__(
        self, spark: SparkSession, root: str, catalog_database: str | None = None
    ):
        self.root = Location(spark, root)
        self.catalog_database = catalog_database
        self._snapshots: dict[str, SnapshotTable] = {}
        self._dailies: dict[str, DailyTable] = {}

    def snapshot(self, name: str, file_format: str = "parquet") -> SnapshotTable:
        if name not in self._snapshots:
            self._snapshots[name] = SnapshotTable(self.root / name, file_format)
        return self._snapshots[name]

    def daily(self, name: str, file_format: str = "parquet") -> DailyTable:
        if name not in self._dailies:
            catalog_entry = (
                CatalogTable(self.root.spark, f"{self.catalog_database}.{name}")
                if self.catalog_database
                else None
            )
            self._dailies[name] = DailyTable(
                self.root / name, file_format, catalog_entry
            )
        return self._dailies[name]
