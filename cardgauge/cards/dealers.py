"""Dealer reference data: the current client, dealer name, product and country for each sales hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardgauge.cards.credit import APPLICATION, IS_APPROVED_APPLICATION
from cardgauge.functions.expressions import is_in
from cardgauge.operators.cleaning import clean_strings
from cardgauge.operators.joins import attach_all, lookup
from cardgauge.operators.latest import latest_versions

DEALER_PORTFOLIOS = ("P3", "P4")

_HIERARCHY_COLUMNS = ("sys", "prin", "agent", "iso", "dealer", "cost_center")
_DESCRIPTIVE_COLUMNS = (
    "dealer_name",
    "app_client_id",
    "dw_client_id",
    "country_code",
    "prod_code",
)


def dealer_reference(accounts: DataFrame, applications: DataFrame) -> DataFrame:
    """Derive each hierarchy's attributes from the most recently loaded approved applications for its cards.

    Ties are retained, except that a row with a null product or country is dropped in favour of a populated duplicate.
    """
    is_dealer_portfolio = is_in("portfolio", DEALER_PORTFOLIOS)
    approved = (
        clean_strings(applications)
        .where(f"{is_dealer_portfolio} AND {IS_APPROVED_APPLICATION}")
        .selectExpr(
            APPLICATION,
            "load_ts",
            "client_id AS app_client_id",
            "dealer_name",
            "country_code",
            "prod_code",
        )
    )
    sales = (
        clean_strings(accounts)
        .where(is_dealer_portfolio)
        .dropna(subset=[APPLICATION, "sys", "prin", "agent"])
        .withColumnsRenamed(
            {"bin": "iso", "branch": "cost_center", "client_id": "dw_client_id"}
        )
        .select(*_HIERARCHY_COLUMNS, "dw_client_id", APPLICATION)
    )
    # Ranking depends only on load time, so tied application versions are joined after selecting the latest sales.
    load_times = approved.groupBy(APPLICATION).agg(F.max("load_ts").alias("load_ts"))
    latest_sales = latest_versions(
        lookup(sales, load_times, APPLICATION, "left"), _HIERARCHY_COLUMNS, "load_ts"
    )
    latest_approved = latest_versions(approved, [APPLICATION], "load_ts").drop(
        "load_ts"
    )
    enriched = (
        attach_all(latest_sales, latest_approved, APPLICATION)
        .select(*_HIERARCHY_COLUMNS, *_DESCRIPTIVE_COLUMNS)
        .distinct()
    )
    deduplicated = _drop_incomplete_duplicates(
        enriched, lacking="prod_code", ignoring=("prod_code", "country_code")
    )
    return _drop_incomplete_duplicates(
        deduplicated, lacking="country_code", ignoring=("country_code",)
    )


def _drop_incomplete_duplicates(
    df: DataFrame, lacking: str, ignoring: Sequence[str]
) -> DataFrame:
    """Drop application rows with a null ``lacking`` column that match another row on all columns except ``ignoring``.

    The input is distinct, so each window partition has at most one row per (product, country code) pair.
    """
    duplicate_window = Window.partitionBy(
        *(column for column in df.columns if column not in ignoring)
    )
    return (
        df.withColumn("look_alikes", F.count("*").over(duplicate_window))
        .where(f"look_alikes = 1 OR {lacking} IS NOT NULL OR app_client_id IS NULL")
        .drop("look_alikes")
    )
