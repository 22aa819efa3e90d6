"""Tests that streaming output is consistent across micro-batch boundaries, restarts and replays."""

import json
import random
from collections import Counter
from datetime import UTC

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardgauge import MissingInputError, Run, tables
from cardgauge.config import StreamingConfig
from cardgauge.errors import JobError
from cardgauge.operators.repeats import deduplicate_by_key
from cardgauge.sources.files import Location
from cardgauge.streaming import jobs, upserts
from cardgauge.streaming.runner import from_kafka_records, kafka_options
from cardgauge.streaming.upserts import KeyedTable
from tests.building import days_ago_date, auth, make_df, days_ago_noon
from tests.comparing import collect_multiset


def read_landed_decisions(run):
    jobs.ingest_decisions(run)
    return jobs.read_decisions(run)


def test_ingest_uses_configured_starting_offsets_and_paths(make_run, tmp_path):
    messages = [
        {
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_ts": days_ago_noon(1),
            "msg_value": f'{{"tran_id": {offset}}}',
        }
        for partition, offset in ((0, 4), (0, 5), (1, 0))
    ]
    config = StreamingConfig(
        starting_position={"0": 5},
        output=str(tmp_path / "out"),
        checkpoint=str(tmp_path / "state"),
    )
    assert collect_multiset(
        read_landed_decisions(
            make_run({"decision_messages": messages}, streams=config)
        ),
        "tran_id",
    ) == {("5",): 1, ("0",): 1}
    assert (tmp_path / "state/decisions/commits/0").exists()
    assert (
        "load_ts"
        in pq.read_table(tmp_path / "out/decisions/as_of_date=2024-07-15").column_names
    )


def test_another_application_can_read_streaming_table(make_run):
    run = make_run({"card_auths": [auth(1, 5), auth(1, 5), auth(1, 2, trancode="MD")]})
    with pytest.raises(MissingInputError):
        jobs.get_streaming_table(run, tables.MERCHANT_DAILY_TOTALS).read()
    jobs.track_merchant_totals(Run.undated(run.spark, run.config))
    assert collect_multiset(
        jobs.get_streaming_table(run, tables.MERCHANT_DAILY_TOTALS).read()
    ) == {("M1", days_ago_date(1), 2, 1, 7.0, 2.0): 1}


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(90_000).selectExpr("if(id % 3 = 0, NULL, id) AS key").write.parquet(
        str(tmp_path / "rows")
    )
    deduplicated_df = deduplicate_by_key(
        spark.readStream.schema("key bigint").parquet(str(tmp_path / "rows")), ["key"]
    )
    query = deduplicated_df.writeStream.trigger(availableNow=True).start(
        format="noop", checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    [state] = query.recentProgress[0].stateOperators
    assert (
        state.numRowsUpdated == 60_001
        and state.customMetrics["numDroppedDuplicateRows"] < 300
    )


def test_upsert_keeps_latest_rows_and_compaction_bounds_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "VERSIONS_PER_COMPACTION", 2)
    schema = "key string, value int"
    table = KeyedTable(Location(spark, str(tmp_path)), ["key"], schema, parts=1)
    assert table.read().count() == 0
    for batch_id, keys in [
        (0, ["a", "b", None]),
        (1, ["b"]),
        (2, ["d"]),
        (2, ["c"]),
        (3, [None]),
        (4, []),
        (5, ["a"]),
    ]:
        table.upsert(
            make_df(spark, schema, [(key, batch_id) for key in keys]), batch_id
        )
    assert dict(table.read().collect()) == {"a": 5, "b": 1, "c": 2, None: 3}
    assert dict(table.read(before_batch=5).collect())["a"] == 0
    assert len(list(tmp_path.glob("part=*/slot=*"))) == 4
    for restart_batch_id in (0, 4, 7):
        with pytest.raises(JobError, match="out of step with the stream's checkpoint"):
            KeyedTable(table.folder, ["key"], schema).upsert(
                make_df(spark, schema, []), restart_batch_id
            )


@pytest.mark.parametrize("day", [None, "key"])
def test_single_key_upsert_reads_and_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch, day
):
    monkeypatch.setattr(upserts, "VERSIONS_PER_COMPACTION", 2)
    schema = "key date, value int"
    location = Location(spark, str(tmp_path))
    KeyedTable(location, ["key"], schema, 8, day).upsert(
        make_df(spark, schema, [(days_ago_date(n), 0) for n in range(80)]), 0
    )
    table = KeyedTable(location, ["key"], schema, 3, day)
    update_df = make_df(spark, schema, [(days_ago_date(7), 1)])
    files_before = set(tmp_path.rglob("*.parquet"))
    partitions_read = {
        path.split("/")[-3] for path in table.read(1, update_df).inputFiles()
    }
    table.upsert(update_df, 1)
    assert (
        len(partitions_read) == 1
        and {path.parts[-3] for path in set(tmp_path.rglob("*.parquet")) ^ files_before}
        == partitions_read
    )
    assert dict(table.read().collect()) == {
        days_ago_date(n): int(n == 7) for n in range(80)
    }


# Synthetic messages mapped to their expected tran_id. Most are intentionally malformed.
MESSAGES = {
    '{@"tran_id":"a"},"x":1': None,
    '{@"tran_id":"c"},"whole":true} junk': None,
    '{@"tran_id":"b1"},"message":{@"tran_id":"b2"}': None,
    '{@"tran_id":"d"},{"_seal":"#"}]} junk': None,
    '{@"tran_id":"e"},{@"tran_id":"f"}': None,
    '{}],"items":[{},{@"tran_id":"f"}': None,
    '[{@"tran_id":"g"}]': None,
    '{@"tran_id":"h",1:2}': None,
    '{@"tran_id":01}': None,
    '{@"tran_id":1.}': None,
    '{@"tran_id":"i","x":[': None,
    '{@"tran_id":1.50}': "1.50",
    '{@"tran_id":20240709.0}': "20240709.0",
    '{@"tran_id" : 12345678901234567890.12 }': "12345678901234567890.12",
    '{@"x":"\\" 1, \\\\","tran_id":-0E+3,"broken":1}': "-0E+3",
    '{@"tran_id":{"a": [1.0, "2.0", true]}}': '{"a":[1.0,"2.0",true]}',
    '\n{@"x":"' + "\\n" * 100_000 + '","tran_id":"7, \\u0038]"} ': "7, 8]",
}


def test_parses_only_valid_json_objects_and_preserves_number_formatting(make_run):
    payloads = [
        text.replace("@", '"eventTimestamp":"2024-07-15T12:30:00Z",')
        for text in MESSAGES
    ]
    metadata = {"msg_partition": 0, "msg_ts": days_ago_noon(1)}
    rows = [
        metadata | {"msg_offset": offset, "msg_value": text}
        for offset, text in enumerate(payloads)
    ]
    run = make_run({"decision_messages": rows})
    valid_ids = [(tran_id,) for tran_id in MESSAGES.values() if tran_id]
    assert collect_multiset(read_landed_decisions(run), "tran_id") == Counter(
        (tran_id,) for tran_id in MESSAGES.values()
    )
    assert collect_multiset(
        jobs.track_latest_decisions(run).read(), "tran_id"
    ) == Counter(valid_ids)
    assert collect_multiset(jobs.track_hourly_decisions(run).read()) == {
        (days_ago_noon(1), None, None, len(valid_ids), len(valid_ids)): 1
    }


def test_customers_are_screened_against_point_in_time_profile(spark, make_run):
    duplicate_auth = auth(2, 30, "T2", as_of_date=days_ago_date(0))
    excluded_auths = [
        auth(4),
        auth(2, None),
        auth(2, 99, trancode="AP"),
        auth(2, 99, date_mm="13"),
        auth(1, 99, "T2"),
    ]
    run = make_run(
        {
            "card_auths": [
                auth(2, 5),
                auth(2, 30, "T2"),
                duplicate_auth,
                auth(-400, 7),
                *excluded_auths,
            ]
        }
    )
    with pytest.raises(MissingInputError):
        jobs.screen_customers(run)
    metrics_schema = "amt_mean_30d int, amt_std_30d int, daily_cnt_mean_30d int, daily_cnt_std_30d int"
    schema = f"as_of_date date, customer_id bigint, card_token string, {metrics_schema}"
    older_profiles = [
        (days_ago_date(3), 1, token, 10, 8, 1, 2) for token in ("T1", "T1", "T2")
    ] + [(days_ago_date(3), 2, "T2", 40, 5, 1, 0)]
    latest_profiles = [(days_ago_date(1), 1, "T1", 7, 0, 3, 4)]
    run.warehouse.daily(tables.CUSTOMER_PROFILES).write_days(
        make_df(spark, schema, older_profiles + latest_profiles)
    )
    assert set(collect_multiset(jobs.screen_customers(run).read().drop("profile"))) == {
        (1, days_ago_date(2), days_ago_date(3), 2, 30, 2.5, 0.5),
        (2, days_ago_date(2), days_ago_date(3), 1, 30, -2.0, None),
        (1, days_ago_date(-400), days_ago_date(1), 1, 7, None, -0.5),
    }


def test_builds_kafka_options_and_decodes_records(spark):
    base_options = {
        "kafka.bootstrap.servers": "broker.example.com:9093",
        "subscribe": "decisions",
    }
    options = kafka_options(StreamingConfig(base_options, starting_position={"0": 7}))
    assert json.loads(options.pop("startingOffsets")) == {"decisions": {"0": 7}}
    assert int(options.pop("maxOffsetsPerTrigger")) > 0 and options == base_options | {
        "failOnDataLoss": "true"
    }
    assert (
        kafka_options(StreamingConfig(base_options | {"failOnDataLoss": "false"}))[
            "failOnDataLoss"
        ]
        == "false"
    )
    record = {
        "offset": 7,
        "partition": 0,
        "timestamp": days_ago_noon(1).replace(tzinfo=UTC),
        "key": b"k",
        "value": b"{}",
    }
    kafka_df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in record.items()}
    )
    assert collect_multiset(from_kafka_records(kafka_df)) == {
        (7, 0, days_ago_noon(1), "k", "{}"): 1
    }
