"""Tests for feed readers, warehouse tables, databases and scratch storage."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cardgauge import ConfigError, MissingInputError
from cardgauge.config import SourceConfig
from cardgauge.errors import JobError
from cardgauge.plans.trial import embedded_database, unique_database_name
from cardgauge.sources.feeds import read_feed, read_folders
from cardgauge.sources.files import Location
from cardgauge.sources.schemas import schema_from_names
from cardgauge.sources.scratch import restage, scratch_folder, stage
from cardgauge.sources.warehouse import Warehouse
from tests.building import days_ago_date, make_df
from tests.comparing import collect_multiset


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_column_types_are_resolved_by_exact_name():
    assert schema_from_names(["load_ts", "ts"], {"load_ts": "timestamp"}) == {
        "load_ts": "timestamp",
        "ts": "string",
    }
    with pytest.raises(ConfigError):
        schema_from_names([], {})


def test_malformed_lines_are_kept_or_dropped(spark, tmp_path):
    # The last three lines are intentionally malformed.
    write(
        tmp_path / "part.txt",
        '" a|""b"| 2024-07-01 |3\nblank|  |\nshort|2024-07-01\nbad|July|4\nlong||5|6\n',
    )
    schema = {"name": "string", "opened": "date", "cards": "int"}
    source = SourceConfig(path=str(tmp_path), format="csv")
    valid_rows = [(' a|"b', date(2024, 7, 1), 3, False), ("blank", None, None, False)]
    malformed_rows = [
        ("short", date(2024, 7, 1), None, True),
        ("bad", None, 4, True),
        ("long", None, 5, True),
    ]
    assert collect_multiset(read_folders(spark, source, schema)) == Counter(
        valid_rows + malformed_rows
    )
    valid_df = read_folders(spark, replace(source, malformed="drop"), schema)
    assert collect_multiset(valid_df) == Counter(valid_rows)
    assert valid_df.count() == len(valid_rows)


def test_reads_monthly_paths_per_portfolio_and_logs_missing_months(
    spark, tmp_path, caplog
):
    for path in (
        "p3/2024-05/part",
        "p3/2024-06-30/part",
        "p3/2024-07.txt",
        "p4/2024-06/part",
    ):
        write(tmp_path / path, f"name\n{path}\n")
    portfolios = {"P3": str(tmp_path / "p3"), "P4": str(tmp_path / "p4")}
    source = SourceConfig(
        portfolios=portfolios, monthly=True, format="csv", header=True
    )
    schema = dict.fromkeys(["portfolio", "file_month", "name"], "string")
    df = read_feed(spark, source, schema, ["2024-07", "2024-06"])
    assert collect_multiset(df, "portfolio", "file_month") == Counter(
        [("P3", "2024-06"), ("P3", "2024-07"), ("P4", "2024-06")]
    )
    assert "p4 has no files for 2024-07" in caplog.text
    assert read_feed(spark, source, schema, ["2030-01"]).count() == 0


def test_catalog_table_is_projected_and_cast_to_declared_schema(spark):
    view_name = unique_database_name()
    make_df(spark, "extra string, amount int", [("x", 1)]).createTempView(view_name)
    assert read_feed(
        spark, SourceConfig(table=view_name), {"amount": "bigint"}
    ).dtypes == [("amount", "bigint")]
    with pytest.raises(ConfigError):
        read_feed(spark, SourceConfig(table=view_name), {"absent": "string"})


def test_missing_input_fails_instead_of_reading_as_empty(spark, tmp_path):
    write(tmp_path / "_SUCCESS", "")
    for source in (
        SourceConfig(path=str(tmp_path)),
        SourceConfig(path=str(tmp_path / "absent")),
        SourceConfig(table="absent"),
    ):
        with pytest.raises(MissingInputError):
            read_feed(spark, source, {"name": "string"})


def test_snapshot_write_modes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).snapshot("numbers")
    assert table.write(spark.range(5), "error") == 5
    assert [
        table.write(spark.range(2), mode) for mode in ("overwrite", "append", "ignore")
    ] == [2, 2, 0]
    with pytest.raises(JobError, match="already exists"):
        table.write(spark.range(9), "error")
    with pytest.raises(ConfigError):
        table.write(spark.range(9), "merge")
    assert collect_multiset(table.read()) == {(0,): 2, (1,): 2}
    assert spark.read.parquet(table.files.uri).columns == ["id", "load_ts"]


def test_failed_snapshot_write_preserves_existing_data(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).snapshot("numbers")
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert Warehouse(spark, str(tmp_path)).snapshot("numbers").read().count() == 3


def test_snapshot_can_be_overwritten_with_own_subset_or_empty_df(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).snapshot("numbers")
    table.write(spark.range(3))
    for min_id, expected in ((1, {(1,): 1, (2,): 1}), (9, {})):
        table.write(table.read().where(f"id >= {min_id}"))
        assert (
            collect_multiset(Warehouse(spark, str(tmp_path)).snapshot("numbers").read())
            == expected
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_rerun_overwrites_only_target_partition_even_with_empty_df(
    spark, tmp_path, file_format
):
    database = unique_database_name()
    registered_table = Warehouse(spark, str(tmp_path), database).daily(
        "numbers", file_format
    )
    assert [
        registered_table.write(spark.range(num_rows), days_ago_date(age))
        for age, num_rows in ((3, 3), (2, 9), (1, 9), (2, 2), (1, 0))
    ]
    table = Warehouse(spark, str(tmp_path)).daily("numbers", file_format)
    assert (
        table.days()
        == registered_table.catalog_entry.days()
        == [days_ago_date(3), days_ago_date(2), days_ago_date(1)]
    )
    assert collect_multiset(spark.table(f"{database}.numbers"), "as_of_date") == {
        (days_ago_date(3),): 3,
        (days_ago_date(2),): 2,
    }
    assert collect_multiset(table.read_range(days_ago_date(2), days_ago_date(1))) == {
        (0, days_ago_date(2)): 1,
        (1, days_ago_date(2)): 1,
    }
    assert (
        table.read_latest().columns == ["id", "as_of_date"]
        and table.read_latest().count() == 0
    )
    with pytest.raises(MissingInputError):
        table.read(days_ago_date(4))


def test_registers_partitions_written_before_catalog_was_configured(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).daily("numbers").write(
        spark.range(1), days_ago_date(2)
    )
    table = Warehouse(spark, str(tmp_path), unique_database_name()).daily("numbers")
    table.write(spark.range(1), days_ago_date(1))
    assert table.catalog_entry.days() == [days_ago_date(2), days_ago_date(1)]


def test_failed_write_does_not_modify_or_create_partitions(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).daily("numbers")
    table.write(spark.range(3), days_ago_date(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    for day in (days_ago_date(2), days_ago_date(1)):
        with pytest.raises(PySparkException):
            table.write(failing_df, day)
    assert table.days() == [days_ago_date(2)] and table.read_latest().count() == 3


def test_stage_writes_to_shared_checkpoint_dir(spark):
    staged_df = stage(spark.range(4))
    assert staged_df.count() == 4
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_restage_deletes_only_previously_staged_files(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    staged_df = restage(source_df, source_df.where("id > 0"))
    assert (
        restage(staged_df, staged_df.where("id > 1")).count() == 2
        and source_df.count() == 4
    )
    assert not any(Location(spark, path).exists() for path in staged_df.inputFiles())


def test_local_storage_is_rejected_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    for factory in (scratch_folder, embedded_database):
        with pytest.raises(ConfigError):
            factory(SimpleNamespace(sparkContext=context, conf={}))
