"""Read streaming sources and run checkpointed streaming queries."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardgauge.config import StreamingConfig, require
from cardgauge.errors import MissingInputError
from cardgauge.plans.run import Run
from cardgauge.sources.files import Location
from cardgauge.sources.schemas import FEED_SCHEMAS, as_ddl

KAFKA_DEFAULTS = {"failOnDataLoss": "true", "maxOffsetsPerTrigger": "50000000"}


def read_feed_stream(run: Run, feed: str) -> DataFrame:
    """Read a feed's files as a stream with a bounded micro-batch size."""
    source = run.config.source(feed)
    require(
        source.path and source.format != "csv",
        f"streaming {feed} needs a path with Parquet or ORC files",
    )
    location = Location(run.spark, source.path)
    if not location.exists():
        raise MissingInputError(f"there is nothing at {location.uri}")
    parent_dir, _, basename = location.absolute().rpartition("/")
    # The file source requires a directory or glob, so convert a single file to a glob that matches only that file.
    path = f"{parent_dir}/{{{basename}}}" if location.is_file() else location.uri
    return run.spark.readStream.load(
        path,
        source.format,
        as_ddl(FEED_SCHEMAS[feed]),
        maxBytesPerTrigger=run.config.streams.max_bytes_per_batch,
    )


def read_message_stream(run: Run) -> DataFrame:
    """Stream decision messages from Kafka or files, beginning at the configured starting position."""
    settings = run.config.streams
    if settings.kafka:
        return from_kafka_records(
            run.spark.readStream.format("kafka")
            .options(**kafka_options(settings))
            .load()
        )
    messages = read_feed_stream(run, "decision_messages")
    if isinstance(settings.starting_position, Mapping):
        for partition, offset in settings.starting_position.items():
            messages = messages.where(
                f"msg_partition != {int(partition)} OR msg_offset >= {offset}"
            )
    return messages


def kafka_options(settings: StreamingConfig) -> dict[str, str]:
    """Build options for Spark's Kafka source. The defaults fail on data loss and limit the micro-batch size."""
    starting_offsets = settings.starting_position
    if isinstance(starting_offsets, Mapping):
        starting_offsets = json.dumps(
            {settings.kafka["subscribe"]: dict(starting_offsets)}
        )
    return {**KAFKA_DEFAULTS, **settings.kafka, "startingOffsets": starting_offsets}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the decision_messages feed schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ'1970-01-01 00:00:00') AS msg_ts",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )


def output_folder(run: Run, table_name: str) -> Location:
    return (
        Location(run.spark, run.config.streams.output or run.config.warehouse)
        / table_name
    )


def run_stream(run: Run, table_name: str, writer: DataStreamWriter) -> None:
    """Run a table's streaming query from its checkpoint.

    The query runs indefinitely if a trigger interval is set; otherwise it stops after processing all available data.
    """
    settings = run.config.streams
    trigger = (
        {"processingTime": settings.trigger_interval}
        if settings.trigger_interval
        else {"availableNow": True}
    )
    checkpoint = (
        f"{settings.checkpoint or f'{run.config.warehouse}/checkpoints'}/{table_name}"
    )
    query = writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
