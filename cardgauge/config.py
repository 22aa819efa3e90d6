"""Job configuration: feed locations, output locations and business parameters.

Settings are validated on construction, so a job never starts with an invalid configuration.
``load_config`` reads them from a TOML file whose keys are the field names below.
"""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any

from cardgauge.errors import ConfigError

WRITE_MODES = ("overwrite", "append", "ignore", "error")
FILE_FORMATS = ("parquet", "orc", "csv")
MALFORMED_MODES = ("keep", "drop")


def require(condition: object, message: str) -> None:
    """Raise ``ConfigError`` with ``message`` unless ``condition`` is truthy."""
    if not condition:
        raise ConfigError(message)


def require_choice(setting: str, value: str, choices: Sequence[str]) -> None:
    require(
        value in choices,
        f"{setting} must be one of {', '.join(choices)}, not {value!r}",
    )


def _require_int_at_least(setting: str, value: object, minimum: int) -> None:
    require(
        type(value) is int and value >= minimum,
        f"{setting} must be a whole number of at least {minimum}",
    )


def _require_names(setting: str, names: Sequence[str]) -> None:
    is_name_list = isinstance(names, (list, tuple)) and all(
        _is_non_blank_string(name) for name in names
    )
    require(is_name_list and names, f"{setting} must be a non-empty list of names")
    require(len(set(names)) == len(names), f"{setting} lists a name twice")


def _is_non_blank_string(value: object) -> bool:
    return isinstance(value, str) and bool(value.strip())


@dataclass(frozen=True)
class SourceConfig:
    """The location of a source table: a ``path``, a catalog ``table``, or one folder per portfolio.

    ``monthly`` indicates that the file or folder names under each path have a yyyy-MM prefix.
    The last four settings apply to delimited files; ``columns`` defaults to the feed's columns.
    """

    path: str | None = None
    table: str | None = None
    portfolios: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    monthly: bool = False
    columns: Sequence[str] | None = None
    delimiter: str = "|"
    header: bool = False
    malformed: str = "keep"

    def __post_init__(self) -> None:
        locations = [
            location
            for location in (self.path, self.table, self.portfolios)
            if location
        ]
        require(
            len(locations) == 1,
            "a source needs exactly one of path, table and portfolios",
        )
        require(
            not (self.table and self.monthly),
            "only folders can be monthly, not a catalog table",
        )
        require(
            isinstance(self.delimiter, str) and self.delimiter,
            "the delimiter must not be empty",
        )
        require_choice("format", self.format, FILE_FORMATS)
        require_choice("malformed", self.malformed, MALFORMED_MODES)
        if self.columns is not None:
            _require_names("columns", self.columns)


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings. ``options`` such as user and password are passed through to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 10

    def __post_init__(self) -> None:
        require(
            _is_non_blank_string(self.url) and self.url.startswith("jdbc:"),
            "a database url must start with jdbc:",
        )
        _require_int_at_least("connections", self.connections, 1)


@dataclass(frozen=True)
class StreamingConfig:
    """Settings for the streaming jobs.

    Decisions are read from Kafka when ``kafka`` contains reader options, and from the decision_messages
    feed files otherwise. ``starting_position`` is earliest, latest (Kafka only) or a starting
    offset per partition. Output and checkpoint locations default to the warehouse.
    Without ``trigger_interval``, a job processes the available data and stops. A new current-state table
    is split into ``table_parts`` partitions, and a micro-batch only touches those with changes.
    """

    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)
    starting_position: str | Mapping[str, int] = "earliest"
    output: str | None = None
    checkpoint: str | None = None
    trigger_interval: str | None = None
    max_bytes_per_batch: int = 64 * 2**30
    table_parts: int = 16

    def __post_init__(self) -> None:
        _require_int_at_least("max_bytes_per_batch", self.max_bytes_per_batch, 1)
        _require_int_at_least("table_parts", self.table_parts, 1)
        if self.kafka:
            required_options = {"kafka.bootstrap.servers", "subscribe"}
            require(
                required_options <= set(self.kafka),
                f"the kafka options must include {sorted(required_options)}",
            )
        if isinstance(self.starting_position, Mapping):
            for partition, offset in self.starting_position.items():
                require(
                    str(partition).isdecimal(),
                    f"{partition!r} is not a partition number",
                )
                _require_int_at_least("a starting offset", offset, 0)
        else:
            choices = ("earliest", "latest") if self.kafka else ("earliest",)
            require_choice("starting_position", self.starting_position, choices)


@dataclass(frozen=True)
class TablePair:
    """Two versions of a table to reconcile.

    Each side may be filtered to one partition, given as column values. Without ``columns``, all
    shared columns except the key and audit columns are compared. ``qa_description`` is a text
    listing of column names and types that overrides the qa side's schema.
    """

    name: str
    qa: SourceConfig
    dev: SourceConfig
    key: Sequence[str]
    columns: Sequence[str] | None = None
    qa_partition: Mapping[str, Any] = field(default_factory=dict)
    dev_partition: Mapping[str, Any] = field(default_factory=dict)
    qa_description: str | None = None

    def __post_init__(self) -> None:
        require(
            _is_non_blank_string(self.name) and self.name.isidentifier(),
            "a table pair needs a plain name",
        )
        _require_names("key", self.key)
        if self.columns is not None:
            _require_names("key and columns", [*self.key, *self.columns])


@dataclass(frozen=True)
class SnapshotImport:
    """A database table to import into the warehouse as ``name``, with reads range-partitioned on ``split_by``."""

    name: str
    database: str
    table: str
    split_by: str
    card_column: str = "current_account_nbr"

    def __post_init__(self) -> None:
        require(
            all(_is_non_blank_string(value) for value in vars(self).values()),
            "a snapshot import has a blank setting",
        )
        require(self.name.isidentifier(), "a snapshot import needs a plain name")


@dataclass(frozen=True)
class Config:
    """Everything the jobs need besides the run day; ``example.toml`` explains each setting."""

    warehouse: str
    feed_folder: str | None = None
    feeds: Mapping[str, SourceConfig] = field(default_factory=dict)
    catalog_database: str | None = None
    write_mode: str = "overwrite"
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    history_start: date | None = None
    watched_merchant: str | None = None
    gibberish_threshold: float = 50
    account_columns: Sequence[str] | None = None

    backfill_days: int = 15
    reload_days: int = 7
    retention_days: int = 90
    purged_tables: Sequence[str] | None = None
    drift_tables: Sequence[str] | None = None
    drift_base_day: date | None = None

    secret: str | None = field(default=None, repr=False)
    databases: Mapping[str, JdbcConfig] = field(default_factory=dict)
    streams: StreamingConfig = field(default_factory=StreamingConfig)
    table_pairs: Sequence[TablePair] = ()
    snapshot_imports: Sequence[SnapshotImport] = ()

    def __post_init__(self) -> None:
        require(_is_non_blank_string(self.warehouse), "warehouse must name a folder")
        require_choice("write_mode", self.write_mode, WRITE_MODES)
        require(
            all(name.startswith("spark.") for name in self.spark),
            "Spark settings need their full, quoted names",
        )
        for setting in ("history_start", "drift_base_day"):
            value = getattr(self, setting)
            require(value is None or type(value) is date, f"{setting} must be a date")
        require(
            type(self.gibberish_threshold) in (int, float)
            and self.gibberish_threshold > 0,
            "gibberish_threshold must be a positive number",
        )
        for setting in (
            "feed_folder",
            "catalog_database",
            "watched_merchant",
            "secret",
        ):
            value = getattr(self, setting)
            require(
                value is None or _is_non_blank_string(value),
                f"{setting} must be text and not blank",
            )
        for setting in ("backfill_days", "reload_days", "retention_days"):
            _require_int_at_least(setting, getattr(self, setting), 1)
        for setting in ("account_columns", "purged_tables", "drift_tables"):
            if getattr(self, setting) is not None:
                _require_names(setting, getattr(self, setting))
        if self.table_pairs:
            _require_names("table_pairs", [pair.name for pair in self.table_pairs])

    def needed(self, setting: str) -> Any:
        """Return an optional setting that the calling job requires, raising ``ConfigError`` if it is unset."""
        value = getattr(self, setting)
        require(value, f"this job needs the setting {setting}")
        return value

    def source(self, feed: str) -> SourceConfig:
        """Return the source config for ``feed``, defaulting to ``<feed_folder>/<feed>.parquet``."""
        if feed in self.feeds:
            return self.feeds[feed]
        require(self.feed_folder, f"neither feeds.{feed} nor feed_folder is set")
        return SourceConfig(path=f"{self.feed_folder}/{feed}.parquet")

    def database(self, name: str) -> JdbcConfig:
        require(name in self.databases, f"this job needs the setting databases.{name}")
        return self.databases[name]


def load_config(path: str | Path) -> Config:
    """Load a TOML config file, resolving ``{ env = "NAME" }`` values from environment variables."""
    try:
        settings = _resolve_env_vars(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
        nested_configs = {
            "feeds": {
                name: SourceConfig(**source)
                for name, source in settings.get("feeds", {}).items()
            },
            "databases": {
                name: JdbcConfig(**entry)
                for name, entry in settings.get("databases", {}).items()
            },
            "streams": StreamingConfig(**settings.get("streams", {})),
            "table_pairs": [
                _parse_table_pair(**pair) for pair in settings.get("table_pairs", ())
            ],
            "snapshot_imports": [
                SnapshotImport(**entry)
                for entry in settings.get("snapshot_imports", ())
            ],
        }
        return Config(**settings | nested_configs)
    except (OSError, tomllib.TOMLDecodeError, TypeError, AttributeError) as error:
        raise ConfigError(f"cannot use {path}: {error}") from error


def _parse_table_pair(
    qa: Mapping[str, Any], dev: Mapping[str, Any], **settings: Any
) -> TablePair:
    return TablePair(qa=SourceConfig(**qa), dev=SourceConfig(**dev), **settings)


def _resolve_env_vars(value: Any) -> Any:
    if isinstance(value, list):
        return [_resolve_env_vars(item) for item in value]
    if not isinstance(value, dict):
        return value
    if set(value) == {"env"}:
        require(
            value["env"] in os.environ,
            f"environment variable {value['env']} is not set",
        )
        return os.environ[value["env"]]
    return {key: _resolve_env_vars(item) for key, item in value.items()}
