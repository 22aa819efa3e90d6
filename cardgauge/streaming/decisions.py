"""Parse and aggregate JSON authorisation decision messages. All functions support batch and streaming input."""

from pyspark.sql import DataFrame

from cardgauge.functions.expressions import to_named_columns, sum_columns
from cardgauge.functions.text import DATE_PATTERN, TIME_PATTERN, full_match
from cardgauge.operators.json_fields import with_json_fields
from cardgauge.operators.repeats import deduplicate_by_key

# Message fields, all parsed as strings.
LANDED_FIELDS = "tran_id auth_decline_rsn_cd auth_decision_response transaction_date status engine_status".split()
MESSAGE_FIELDS = ("eventName", "eventTimestamp", "requestMetadata", *LANDED_FIELDS)

HOUR_KEY = ("hour_start", "auth_decision_response", "auth_decline_rsn_cd")

_DECISION_COLUMNS = (
    "auth_decision_response",
    "auth_decline_rsn_cd",
    "status",
    "engine_status",
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the message fields and ``event_ts``; all are null unless the value is a single complete JSON object."""
    is_well_formed = full_match("eventTimestamp", f"{DATE_PATTERN}T{TIME_PATTERN}Z")
    event_ts = f"if({is_well_formed}, try_cast(left(eventTimestamp, 19) AS TIMESTAMP_NTZ), NULL) AS event_ts"
    return with_json_fields(messages, "msg_value", MESSAGE_FIELDS).selectExpr(
        "*", event_ts
    )


def to_landed_decisions(messages: DataFrame) -> DataFrame:
    """Return one row per message, including malformed ones, with the arrival date as ``as_of_date``."""
    return parse_messages(messages).selectExpr(
        *LANDED_FIELDS, "date(msg_ts) AS as_of_date"
    )


def latest_decisions(messages: DataFrame) -> DataFrame:
    """Return each transaction's latest decision by event time, so late-arriving older messages cannot overwrite it."""
    latest_expr = f"max(struct(event_ts, msg_ts, msg_partition, msg_offset, {', '.join(_DECISION_COLUMNS)}))"
    return (
        parse_messages(messages)
        .dropna(subset="tran_id")
        .groupBy("tran_id")
        .agg(*to_named_columns({"newest": latest_expr, "message_cnt": "count(*)"}))
        .select(
            "tran_id",
            *(f"newest.{field}" for field in ("event_ts", *_DECISION_COLUMNS)),
            "message_cnt",
        )
    )


def hourly_decisions(messages: DataFrame) -> DataFrame:
    """Compute message counts and exact distinct transaction counts by event hour, response and decline reason.

    No watermark is set, because a message must count towards its event hour however late it arrives.
    """
    hourly_events = (
        parse_messages(messages)
        .dropna(subset=["tran_id", "event_ts"])
        .selectExpr(
            "*",
            "CAST(concat(left(eventTimestamp, 13), ':00:00') AS TIMESTAMP_NTZ) AS hour_start",
        )
        .select(*HOUR_KEY, "tran_id")
    )
    # Structured Streaming does not support distinct counts, so deduplicate and sum instead.
    message_counts = hourly_events.selectExpr(
        *HOUR_KEY, "1 AS message_cnt", "0 AS tran_cnt"
    )
    tran_counts = deduplicate_by_key(hourly_events, hourly_events.columns).selectExpr(
        *HOUR_KEY, "0 AS message_cnt", "1 AS tran_cnt"
    )
    return (
        message_counts.unionByName(tran_counts)
        .groupBy(*HOUR_KEY)
        .agg(*sum_columns(["message_cnt", "tran_cnt"]))
    )
