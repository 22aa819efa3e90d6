"""Streaming jobs. Each resumes from its checkpoint on restart, with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from cardgauge import tables
from cardgauge.cards.crossref import ACCOUNT, get_active_tokens_from_feeds
from cardgauge.plans.run import Run
from cardgauge.sources.catalog import PARTITION
from cardgauge.sources.schemas import as_ddl
from cardgauge.sources.scratch import stage
from cardgauge.sources.warehouse import with_load_time
from cardgauge.streaming import auths, decisions, screening
from cardgauge.streaming.runner import (
    read_feed_stream,
    read_message_stream,
    output_folder,
    run_stream,
)
from cardgauge.streaming.upserts import KeyedTable

# Each table's key columns, and the key column used for date partitioning, if any.
_TABLE_LAYOUTS = {
    tables.LATEST_DECISIONS: (("tran_id",), None),
    tables.HOURLY_DECISIONS: (decisions.HOUR_KEY, "hour_start"),
    tables.MERCHANT_DAILY_TOTALS: (("merchant_id", "tran_date"), "tran_date"),
    tables.RUNNING_LIFETIME_TOTALS: ((ACCOUNT,), None),
    tables.CUSTOMER_SCREENING: (screening.KEY, "tran_date"),
}


def get_streaming_table(
    run: Run, table_name: str, like: DataFrame | None = None
) -> KeyedTable:
    """Return a table maintained by a stream. Other applications can read it while the stream is running."""
    (key_columns, date_column), schema = _TABLE_LAYOUTS[table_name], (
        None if like is None else as_ddl(dict(like.dtypes))
    )
    return KeyedTable(
        output_folder(run, table_name),
        key_columns,
        schema,
        run.config.streams.table_parts,
        date_column,
    )


def ingest_decisions(run: Run) -> None:
    """Append every decision message to Parquet, partitioned by arrival date."""
    landed_decisions = with_load_time(
        decisions.to_landed_decisions(read_message_stream(run))
    )
    writer = landed_decisions.writeStream.format("parquet").partitionBy(PARTITION)
    run_stream(
        run,
        tables.DECISIONS,
        writer.option("path", output_folder(run, tables.DECISIONS).uri),
    )


def read_decisions(run: Run) -> DataFrame:
    """Read the landed decisions from all committed batches."""
    schema = as_ddl(
        dict.fromkeys(decisions.LANDED_FIELDS, "string") | {PARTITION: "date"}
    )
    return run.spark.read.schema(schema).parquet(
        output_folder(run, tables.DECISIONS).uri
    )


def track_latest_decisions(run: Run) -> KeyedTable:
    """Maintain the latest decision for each transaction."""
    return _upsert_stream_aggregate(
        run,
        tables.LATEST_DECISIONS,
        decisions.latest_decisions(read_message_stream(run)),
    )


def track_hourly_decisions(run: Run) -> KeyedTable:
    """Maintain approval and decline counts per hour and reason."""
    return _upsert_stream_aggregate(
        run,
        tables.HOURLY_DECISIONS,
        decisions.hourly_decisions(read_message_stream(run)),
    )


def track_merchant_totals(run: Run) -> KeyedTable:
    """Maintain each merchant's daily authorisation and decline totals."""
    totals = auths.merchant_daily_totals(read_feed_stream(run, "card_auths"))
    return _upsert_stream_aggregate(run, tables.MERCHANT_DAILY_TOTALS, totals)


def track_lifetime_totals(run: Run) -> KeyedTable:
    """Maintain lifetime totals for the accounts that are active when the stream starts."""
    active_tokens = stage(
        get_active_tokens_from_feeds(run.feed("card_accounts"), run.feed("card_tokens"))
    )
    auth_stream = auths.card_auths(read_feed_stream(run, "card_auths"))
    schema_template = auths.aggregate_account_totals(
        auths.account_additions(auth_stream, active_tokens)
    )
    compute_increments = partial(auths.account_additions, live_tokens=active_tokens)
    return _accumulate_stream(
        run,
        tables.RUNNING_LIFETIME_TOTALS,
        auth_stream,
        schema_template,
        compute_increments,
        auths.updated_accounts,
    )


def screen_customers(run: Run) -> KeyedTable:
    """Maintain daily anomaly scores for each customer against the stored profile effective on that date.

    Each batch uses the profiles available when it runs. A day is scored against the latest profile
    used by any of its batches.
    """
    profiles = run.warehouse.daily(tables.CUSTOMER_PROFILES)
    auth_stream = screening.select_auths_to_screen(read_feed_stream(run, "card_auths"))

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        profile_days = screening.get_effective_profile_days(batch_df, profiles.days())
        return screening.compute_customer_increments(
            batch_df, profiles.read(*profile_days), profile_days
        )

    schema_template = screening.with_scores(
        compute_increments(run.spark.createDataFrame([], auth_stream.schema).limit(0))
    )
    return _accumulate_stream(
        run,
        tables.CUSTOMER_SCREENING,
        auth_stream,
        schema_template,
        compute_increments,
        screening.updated_scores,
    )


def _accumulate_stream(
    run: Run,
    table_name: str,
    stream: DataFrame,
    schema_template: DataFrame,
    compute_increments: Callable[[DataFrame], DataFrame],
    merge_increments: Callable[[DataFrame, DataFrame], DataFrame],
) -> KeyedTable:
    """Merge each micro-batch's increments into the table, reading only the affected partitions."""
    table = get_streaming_table(run, table_name, like=schema_template)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df):
            # count() materialises the whole batch, which commits its deduplication state.
            batch_df.count()
            with _cached(compute_increments(batch_df)) as increments:
                table.upsert(
                    merge_increments(table.read(batch_id, keys=increments), increments),
                    batch_id,
                )

    run_stream(run, table_name, stream.writeStream.foreachBatch(upsert_batch))
    return table


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _upsert_stream_aggregate(
    run: Run, table_name: str, aggregate: DataFrame
) -> KeyedTable:
    table = get_streaming_table(run, table_name, like=aggregate)
    run_stream(
        run,
        table_name,
        aggregate.writeStream.outputMode("update").foreachBatch(table.upsert),
    )
    return table
