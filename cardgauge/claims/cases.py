"""Fraud claim cases and their disputed charges, joined to cards, accounts and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.cards.crossref import ACCOUNT, CARD, CUSTOMER, TOKEN
from cardgauge.functions.codes import NON_FRAUD_QUEUES
from cardgauge.functions.expressions import is_in
from cardgauge.functions.text import cleaned
from cardgauge.operators.cleaning import clean_strings
from cardgauge.operators.joins import lookup
from cardgauge.operators.latest import latest_versions

CASE = "case_id"

_OWNER_COLUMNS = (CUSTOMER, ACCOUNT, CARD, TOKEN)
_CASE_DETAIL_COLUMNS = (
    "reported_date",
    "open_date",
    "close_date",
    "reopen_date",
    "gross_fraud_amt",
    "net_fraud_amt",
)


def claim_cases(
    claim_accounts: DataFrame, summaries: DataFrame, xref: DataFrame
) -> DataFrame:
    """Return one row per case, card, cardholder and fraud queue, with the case summary repeated on each row.

    A card is included if any version of its link to the case is flagged as possible fraud; the latest
    flagged version is used. Cases without a summary, a fraud queue or a known card are excluded.
    """
    suspected_fraud = clean_strings(claim_accounts).where("possible_fraud_cd != 'N'")
    latest_links = latest_versions(
        suspected_fraud, [CASE, TOKEN], "record_modification_ts"
    )
    fraud_summaries = (
        summaries.withColumn("queue", F.explode("queue_group_ids"))
        .selectExpr(
            CASE,
            f"{cleaned('loss_type_cd')} AS loss_type_cd",
            f"{cleaned('queue')} AS group_id",
            "date(reported_dt) AS reported_date",
            "date(open_ts) AS open_date",
            "date(close_ts) AS close_date",
            "date(reopen_ts) AS reopen_date",
            "double(gross_fraud_amt) AS gross_fraud_amt",
            "double(net_fraud_amt) AS net_fraud_amt",
        )
        .where(f"NOT {is_in('group_id', NON_FRAUD_QUEUES)}")
        .distinct()
    )
    links_with_owners = lookup(
        latest_links, xref.select(*_OWNER_COLUMNS).distinct(), TOKEN
    )
    return lookup(links_with_owners, fraud_summaries, CASE).selectExpr(
        *_OWNER_COLUMNS,
        CASE,
        "loss_type_cd",
        "possible_fraud_cd",
        "group_id",
        *_CASE_DETAIL_COLUMNS,
    )


def claim_charges(claim_transactions: DataFrame, cases: DataFrame) -> DataFrame:
    """Join each distinct fraudulent charge to every card and cardholder on its case."""
    charges = (
        clean_strings(claim_transactions)
        .where("fraud_type_cd = 'F'")
        .selectExpr(
            CASE,
            "auth_trace_nr",
            "currency_cd",
            "transaction_dt",
            "CAST(transaction_amt AS DECIMAL(19, 2)) AS transaction_amt",
            "merchant_name",
            "merchant_id",
            "sic_cd AS mcc",
        )
    )
    return lookup(
        cases.select(*_OWNER_COLUMNS, CASE, "loss_type_cd").distinct(),
        charges.distinct(),
        CASE,
    )
