"""Tests for claims and the derived risk and loss tables, using datasets small enough to verify by hand."""

import pytest

from cardgauge import tables
from cardgauge.cards.jobs import load_statements
from cardgauge.claims.jobs import load_claim_cases, load_claim_charges
from cardgauge.claims.queries import store_cases_and_charges
from cardgauge.claims.totals import compute_claim_totals, filter_by_reported_date
from tests.building import (
    days_ago_date,
    auth,
    make_card,
    claims,
    make_cardholder,
    vault_pair,
)


@pytest.fixture
def run(make_run):
    """One written-off account with two cards and two cardholders. Case K1 is linked to both cards and two queues."""
    charges = [
        ("K1", "M1", "1"),
        ("K1", "M1", "2"),
        ("K1", "M2", "3"),
        ("K2", "M2", "4"),
    ]
    written_off = {"external_status": "Z", "external_status_reason_code": "88"}
    statement = {
        "current_account_nbr": "C1",
        "file_month": "2024-07",
        "external_status": "Z",
        "writeoff_amt": "70.5",
    }
    feeds = claims(
        ("K1", "T1", 1, "03", 100),
        ("K1", "T2", 1, "03", 100),
        ("K2", "T1", 30, "06", 7),
    ) | {
        "card_accounts": [
            make_card("C1", **written_off),
            make_card("C2", **written_off),
        ],
        "card_tokens": [vault_pair("C1", "T1"), vault_pair("C2", "T2")],
        "card_identities": [
            make_cardholder("C1", 1),
            make_cardholder("C2", 1),
            make_cardholder("C1", 2),
        ],
        "card_statements": [statement, statement | {"credit_limit_amt": "5"}],
        "card_auths": [
            auth(3, 5),
            auth(40, 6, as_of_date=days_ago_date(1)),
            auth(91, 7),
            auth(91, 7, as_of_date=days_ago_date(1)),
        ],
        "claim_transactions": [
            {
                "case_id": case_id,
                "merchant_id": merchant_id,
                "auth_trace_nr": trace_number,
                "fraud_type_cd": "F",
            }
            for case_id, merchant_id, trace_number in charges
        ],
    }
    run = make_run(feeds, backfill_days=2)
    store_cases_and_charges(run)
    return run


def test_charges_use_latest_cases_partition(run, make_run):
    next_day_run = make_run(claims(("K2", "T2", 30, "06", 7))).on(days_ago_date(-1))
    load_claim_cases(next_day_run)
    assert load_claim_charges(next_day_run) == 1
    assert run.stored(tables.CLAIM_CHARGES).count() == 11
