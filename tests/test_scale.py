"""Tests for physical plan properties that only matter at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cardgauge import tables
from cardgauge.auths.feed import AuthFeed
from cardgauge.cards.crossref import build_xref
from cardgauge.merchants import jobs as merchant_jobs
from cardgauge.merchants.gibberish import score_card_names
from cardgauge.operators.joins import attach_all, lookup
from cardgauge.operators.latest import latest_versions
from tests.building import auth, make_card, feed, vault_pair


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final adaptive query execution (AQE) plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate large inputs by disabling auto-broadcast joins and lowering the skewed partition threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    "plan",
    [
        lambda skewed_df, keys_df: lookup(
            skewed_df, keys_df.groupBy("key").count(), "key", "left"
        )
        .groupBy("key")
        .max("value", "count"),
        lambda skewed_df, keys_df: attach_all(keys_df, skewed_df, "key"),
        lambda skewed_df, keys_df: latest_versions(
            skewed_df.selectExpr("*", "1 AS version"), ["key"], "version"
        ),
    ],
    ids=["lookup", "attach_all", "latest_versions"],
)
def test_hot_key_triggers_skew_join(spark, plan):
    df = spark.range(300_000, numPartitions=8)
    skewed_df = df.selectExpr(
        "if(id % 3 = 0, 0, id % 9000) AS key", "xxhash64(id) AS value"
    )
    assert "skew=true" in executed_plan(
        plan(skewed_df, spark.range(10_000).toDF("key"))
    )


def test_card_with_many_holders_triggers_skew_join(spark):
    identities_df = spark.range(400_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'C1', string(id)) AS current_account_nbr",
        "xxhash64(id) AS customer_id",
        "90 AS match_score",
    )
    cards_df = feed(spark, "card_accounts", [make_card()])
    tokens_df = feed(spark, "card_tokens", [vault_pair()])
    assert (
        executed_plan(build_xref(cards_df, tokens_df, identities_df)).count("skew=true")
        == 2
    )


def test_gibberish_scoring_scans_auths_once(make_run):
    run = make_run({"card_auths": [auth(1)]})
    scores_df = score_card_names(
        AuthFeed.of(run).copies(), merchant_jobs.get_or_train_gibberish_model(run), 50
    )
    assert "card_auths" not in executed_plan(scores_df)
