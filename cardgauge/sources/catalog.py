"""Daily partition management in the Spark catalog."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cardgauge.errors import MissingInputError
from cardgauge.functions.expressions import quoted
from cardgauge.sources.files import Location

PARTITION = "as_of_date"


def partition_name(day: date) -> str:
    return f"{PARTITION}={day.isoformat()}"


def parse_partition_days(names: Iterable[str]) -> list[date]:
    """Return the distinct dates in partition names or paths, oldest first, skipping undated entries."""
    values = (name.rpartition(f"{PARTITION}=")[2].partition("/")[0] for name in names)
    return sorted(
        {date.fromisoformat(value) for value in values if value[:1].isdigit()}
    )


class CatalogTable:
    """A catalog table partitioned by as_of_date."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._parts = [quoted(part) for part in name.split(".")]
        self.name = ".".join(self._parts)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def register(
        self,
        folder: Location,
        file_format: str,
        schema: StructType,
        days: Iterable[date],
    ) -> None:
        """Register the partitions for ``days`` under ``folder``, creating an external table if needed."""
        if not self.exists():
            database_path = folder.absolute().rpartition("/")[0]
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {'.'.join(self._parts[:-1])} LOCATION {database_path!r}"
            )
            columns_ddl = ", ".join(
                f"{quoted(field.name)} {field.dataType.simpleString()}"
                for field in schema
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING {file_format} "
                f"PARTITIONED BY ({PARTITION}) LOCATION {folder.absolute()!r}"
            )
        if specs := _partition_specs(days):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def days(self) -> list[date]:
        """Return the dates of the registered partitions, oldest first."""
        if not self.exists():
            raise MissingInputError(f"the catalog has no table {self.name}")
        return parse_partition_days(
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def is_managed(self) -> bool:
        """Return whether the table is managed, in which case dropping a partition also deletes its files."""
        return self.spark.catalog.getTable(self.name).tableType == "MANAGED"

    def location(self, day: date) -> Location:
        """Return the registered location of the partition for ``day``, which may be outside the table's folder."""
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {_partition_specs([day])[0]}"
        ).collect()
        return Location(
            self.spark,
            next(row.data_type for row in describe_rows if row.col_name == "Location"),
        )

    def drop_partitions(self, days: Iterable[date]) -> None:
        if specs := _partition_specs(days):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")


def _partition_specs(days: Iterable[date]) -> list[str]:
    return [f"PARTITION ({PARTITION} = '{day.isoformat()}')" for day in days]
