"""Fraud ring detection: many losses among accounts linked by shared cardholders indicate organised fraud."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.cards.crossref import ACCOUNT, CUSTOMER, IS_REAL_ACCOUNT, IS_WRITTEN_OFF
from cardgauge.functions.expressions import to_named_columns
from cardgauge.operators.components import connected_components
from cardgauge.operators.joins import lookup, union_all
from cardgauge.sources.scratch import stage


def find_linked_account_groups(xref: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each account with its group's ID (the minimum account number), size and loss counts.

    Each cardholder's accounts are linked only to their minimum account number. This gives the same connected
    components as linking every pair, with one edge per account even for a highly skewed customer ID.
    """
    cards = xref.where(IS_REAL_ACCOUNT)
    customer_accounts = cards.select(CUSTOMER, ACCOUNT).dropna()
    first_accounts = customer_accounts.groupBy(CUSTOMER).agg(
        F.min(ACCOUNT).alias("first_account")
    )
    edges = lookup(customer_accounts, first_accounts, CUSTOMER).selectExpr(
        f"{ACCOUNT} AS a", "first_account AS b"
    )

    account_attributes = union_all(
        [
            cards.selectExpr(
                ACCOUNT, "true AS listed", f"{IS_WRITTEN_OFF} AS written_off"
            ),
            cases.selectExpr(ACCOUNT, "true AS claimed"),
            # A cardholder's accounts are all in one group, so count the cardholder once, on their first account.
            first_accounts.selectExpr(f"first_account AS {ACCOUNT}", CUSTOMER),
        ]
    )
    flag_aggs = {flag: f"any({flag})" for flag in ("listed", "written_off", "claimed")}
    accounts = (
        account_attributes.groupBy(ACCOUNT)
        .agg(*to_named_columns(flag_aggs | {"customers": f"count({CUSTOMER})"}))
        .where("listed")
    )
    components = connected_components(edges).withColumnRenamed("node", ACCOUNT)
    members = stage(
        accounts.join(components, ACCOUNT, "left").selectExpr(
            "*", f"coalesce(root, {ACCOUNT}) AS group_id"
        )
    )

    group_aggs = {
        "group_accounts": "count(*)",
        "group_customers": "sum(customers)",
        "group_written_off": "count_if(written_off)",
        "group_claimed": "count_if(claimed)",
    }
    return lookup(
        members.select(ACCOUNT, "group_id"),
        members.groupBy("group_id").agg(*to_named_columns(group_aggs)),
        "group_id",
    )
