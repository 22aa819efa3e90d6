"""Builders for small test feeds. All card numbers, tokens and names are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardgauge.plans.trial import RUN_DAY
from cardgauge.sources.schemas import FEED_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(19,4)": pa.decimal128(19, 4),
    "array<string>": pa.list_(pa.string()),
}


def days_ago_date(days: int) -> date:
    return RUN_DAY - timedelta(days=days)


def days_ago_noon(days_ago: int) -> datetime:
    return datetime.combine(days_ago_date(days_ago), time(12))


def auth(
    days_ago: int = 1,
    amount: str | int | None = 10,
    token: str | None = "T1",
    **fields: object,
) -> dict:
    """Build an approved authorisation at noon, ``days_ago`` days before the run date and loaded the same day."""
    timestamp_columns = (
        "date_yy",
        "date_mm",
        "date_dd",
        "time_hh",
        "time_mm",
        "time_ss",
    )
    return {
        "card_token": token,
        "tran_amount": None if amount is None else Decimal(amount),
        "trancode": "MA",
        "merchant_id": "M1",
        "as_of_date": days_ago_date(days_ago),
        **dict(
            zip(
                timestamp_columns,
                f"{days_ago_noon(days_ago):%y %m %d %H %M %S}".split(),
                strict=True,
            )
        ),
        **fields,
    }


def make_card(
    card_number: str | None = "C1", account: str | None = "A1", **fields: object
) -> dict:
    return {
        "current_account_nbr": card_number,
        "orig_account_nbr": account,
        "portfolio": "P3",
        **fields,
    }


def vault_pair(card_number: str | None = "C1", token: str | None = "T1") -> dict:
    return {"current_account_nbr": card_number, "card_token": token}


def make_cardholder(
    card_number: str | None = "C1",
    customer_id: int | None = 1,
    match_score: int | None = 90,
) -> dict:
    return {
        "current_account_nbr": card_number,
        "customer_id": customer_id,
        "match_score": match_score,
    }


def make_account_feeds(n_accounts: int) -> dict[str, list[dict]]:
    """Build feeds for open accounts A1, A2 and so on, where account An has card Cn, token Tn and customer n."""
    ids = range(1, n_accounts + 1)
    return {
        "card_accounts": [make_card(f"C{n}", f"A{n}") for n in ids],
        "card_tokens": [vault_pair(f"C{n}", f"T{n}") for n in ids],
        "card_identities": [make_cardholder(f"C{n}", n) for n in ids],
    }


def claims(*cases: tuple[str, str, int, str | None, int]) -> dict[str, list[dict]]:
    """Build the claim feeds from (case_id, token, days since reported, loss type, amount) tuples."""
    return {
        "claim_accounts": [
            {"case_id": case[0], "card_token": case[1], "possible_fraud_cd": "Y"}
            for case in cases
        ],
        "claim_summaries": [
            {
                "case_id": case_id,
                "loss_type_cd": loss_type,
                "reported_dt": days_ago_noon(days_ago),
                "gross_fraud_amt": Decimal(amount),
                "net_fraud_amt": Decimal(amount),
                "queue_group_ids": ["01", "02"],
            }
            for case_id, _, days_ago, loss_type, amount in cases
        ],
    }


def make_feed_table(feed_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the feed's schema. Missing columns are filled with null."""
    assert all(
        row.keys() <= FEED_SCHEMAS[feed_name].keys() for row in rows
    ), f"a row has a column that {feed_name} lacks"
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in FEED_SCHEMAS[feed_name].items()
            }
        ),
    )


def feed(spark: SparkSession, feed_name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_feed_table(feed_name, rows))


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples and a schema like ``"key string, amount int"``, without starting Python workers."""
    column_types = dict(column.split() for column in schema.split(", "))
    columns = [
        pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
        for index, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, list(column_types)))


def write_feeds(feed_dir: Path, rows_by_feed: Mapping[str, Sequence[Mapping]]) -> None:
    """Write the given feeds as Parquet, plus an empty table for each feed still missing from ``feed_dir``."""
    feed_dir.mkdir(exist_ok=True)
    for feed_name in FEED_SCHEMAS:
        path = feed_dir / f"{feed_name}.parquet"
        if feed_name in rows_by_feed or not path.exists():
            pq.write_table(
                make_feed_table(feed_name, rows_by_feed.get(feed_name, [])), path
            )
