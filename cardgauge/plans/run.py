"""The context passed to every job: a Spark session, validated configuration and a run day."""

import copy
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardgauge.config import Config, require
from cardgauge.run_days import parse_run_day, previous_run_day
from cardgauge.sources.catalog import PARTITION
from cardgauge.sources.feeds import read_feed
from cardgauge.sources.schemas import FEED_SCHEMAS
from cardgauge.sources.warehouse import Warehouse


class Run:
    """The job context for one run day. The constructor rejects a missing or invalid configuration or day."""

    def __init__(
        self,
        spark: SparkSession,
        config: Config,
        run_day: date | str | None,
        *,
        dated: bool = True,
    ):
        require(isinstance(config, Config), "a run needs a Config")
        unknown_feeds = sorted(set(config.feeds) - set(FEED_SCHEMAS))
        require(
            not unknown_feeds, f"there are no feeds called {', '.join(unknown_feeds)}"
        )
        self._day = parse_run_day(run_day) if dated else None
        self.spark = spark
        self.config = config
        self.warehouse = Warehouse(spark, config.warehouse, config.catalog_database)

    @classmethod
    def undated(cls, spark: SparkSession, config: Config) -> "Run":
        """Create a context for a job that is not tied to a run day, such as a streaming job."""
        return cls(spark, config, None, dated=False)

    @property
    def day(self) -> date:
        require(self._day, "this job needs a run day")
        return self._day

    def on(self, run_day: date | str) -> "Run":
        """Return a copy for another run day, with the same feeds and warehouse."""
        run_copy = copy.copy(self)
        run_copy._day = parse_run_day(run_day)
        return run_copy

    def with_settings(self, **overrides: object) -> "Run":
        """Return a context for the same run day with the given settings overridden."""
        return Run(
            self.spark,
            replace(self.config, **overrides),
            self._day,
            dated=self._day is not None,
        )

    def feed(self, name: str, months: Sequence[str] | None = None) -> DataFrame:
        """Read a raw feed from its configured source using its declared schema."""
        return read_feed(
            self.spark, self.config.source(name), FEED_SCHEMAS[name], months
        )

    def store(self, table: str, df: DataFrame) -> int:
        """Overwrite the run day's partition of ``table`` and return the number of rows written."""
        return self.warehouse.daily(table).write(df, self.day)

    def stored(self, table: str, dated: bool = False) -> DataFrame:
        """Read the run day's partition of ``table``, keeping the as_of_date column only if ``dated`` is set."""
        df = self.warehouse.daily(table).read(self.day)
        return df if dated else df.drop(PARTITION)


Job = Callable[[Run], object]

_MAX_CONCURRENT_JOBS = 8


def in_sequence(*jobs: Job) -> Job:
    """Return a job that runs ``jobs`` sequentially."""

    def run_all(run: Run) -> None:
        for job in jobs:
            job(run)

    return run_all


def on_previous_run_day(job: Job) -> Job:
    """Wrap ``job`` so that it runs for the previous run day."""
    return lambda run: job(run.on(previous_run_day(run.day)))


def in_parallel(*jobs: Job) -> Callable[[Run], list]:
    """Return a job that runs independent ``jobs`` concurrently, so that straggler tasks do not leave cores idle."""

    def run_all(run: Run) -> list:
        with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
            futures = [
                pool.submit(inheritable_thread_target(run.spark)(job), run)
                for job in jobs
            ]
        return [future.result() for future in futures]

    return run_all
