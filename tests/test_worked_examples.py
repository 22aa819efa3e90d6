"""Tests for query window boundaries and business rule edge cases, with hand-calculated expected results."""

from collections import Counter
from itertools import product

import pytest

from cardgauge.accounts import queries as accounts
from cardgauge.cards.queries import dealer_reference_load
from cardgauge.claims import queries as claim_queries
from cardgauge.quality import queries as quality
from tests.building import (
    days_ago_date,
    auth,
    make_card,
    claims,
    days_ago_noon,
    make_account_feeds,
    vault_pair,
)
from tests.comparing import collect_multiset, collect_by_key

WINDOWS = (1, 7, 30, 60, 90)

# Ages in days on and just past each window boundary. The windows contain 1, 3, 5, 7 and 9 of these.
BOUNDARY_AGES = [age for days in WINDOWS for age in (days, days + 1)]


@pytest.fixture
def answer(spark, make_run):
    return lambda query, feeds: query(spark, make_run(feeds).config.feed_folder)


def get_window_values(row: dict, metric: str, windows=WINDOWS) -> list:
    return [row[f"{metric}_{days}d"] for days in windows]


def change(
    age: int | None, code: str | None, token: str = "T1", load_age: int = 1, **fields
) -> dict:
    transaction_date = None if age is None else days_ago_date(age)
    return {
        "card_token": token,
        "transaction_code": code,
        "tran_dt": transaction_date,
        "as_of_date": days_ago_date(load_age),
        **fields,
    }


def statement(account_number: str | None, month: str = "2024-07", **fields) -> dict:
    return {
        "current_account_nbr": account_number,
        "file_month": month,
        "portfolio": "P3",
        **fields,
    }


def application(key: str, **fields) -> dict:
    return {
        "logical_application_key": key,
        "portfolio": "P3",
        "final_decision_code": "A",
        **fields,
    }


def test_dealer_reference(answer):
    def make_dealer_card(agent: str | None, key: str, **fields) -> dict:
        return make_card(
            sys="1", prin="2", agent=agent, logical_application_key=key, **fields
        )

    def make_version(
        key: str,
        age: int | None,
        name: str,
        product=None,
        country=None,
        client="X",
        **fields,
    ) -> dict:
        dealer_fields = {
            "dealer_name": name,
            "prod_code": product,
            "country_code": country,
            "client_id": client,
        }
        return application(
            key, load_ts=age and days_ago_noon(age), **dealer_fields, **fields
        )

    cards = [
        make_dealer_card("new", "K1"),
        make_dealer_card("new", "K2"),
        make_dealer_card("thinned", "K3"),
        make_dealer_card("nameless", "K4"),
        make_dealer_card("none", "K5"),
    ]
    applications = [
        *(
            make_version("K1", 2, "latest"),
            make_version("K1", 3, "older"),
            make_version("K2", None, "untimed"),
        ),
        *(
            make_version("K1", 1, "refused", final_decision_code="D"),
            make_version("K1", 1, "elsewhere", portfolio="P5"),
        ),
        *(
            make_version("K3", 1, "tied", *codes)
            for codes in (("P", "US"), ("P", None), (None, "CA"), ("Q", None))
        ),
        *(
            make_version("K4", 1, "tied", product, client=" ")
            for product in ("P", None)
        ),
    ]
    excluded_cards = [
        make_dealer_card(None, "K1"),
        make_dealer_card("P5", "K1", portfolio="P5"),
    ]
    feeds = {"card_accounts": cards + excluded_cards, "card_applications": applications}
    assert collect_multiset(
        answer(dealer_reference_load, feeds),
        "agent",
        "dealer_name",
        "prod_code",
        "country_code",
    ) == Counter(
        [
            ("new", "latest", None, None),
            ("thinned", "tied", "P", "US"),
            ("thinned", "tied", "Q", None),
            ("nameless", "tied", "P", None),
            ("nameless", "tied", None, None),
            ("none", None, None, None),
        ]
    )


def test_high_risk_activity(answer):
    crypto_auths = [
        auth(age, 2**i, special_cond="7", as_of_date=days_ago_date(1))
        for i, age in enumerate((-1, 1, 2, 7, 8))
    ]
    special_cond_auths = [
        auth(1, None, special_cond=" 7", trancode="AS"),
        auth(1, special_cond="77"),
        auth(1, special_cond=" "),
    ]
    aav_attempts = [auth(1, 1, aav_ctrl="kc9"), auth(1, 2, aav_ctrl="h")]
    domestic_auths = [
        auth(1, 4, ecom_ind="06", country_cd="840"),
        auth(1, 8, ucaf_cd="212", country_cd="840"),
    ]
    excluded_auths = [
        auth(1, aav_ctrl="xH"),
        auth(2, aav_ctrl="KE"),
        auth(1, ecom_ind="05"),
    ]
    feeds = make_account_feeds(1) | {
        "card_auths": crypto_auths
        + special_cond_auths
        + aav_attempts
        + domestic_auths
        + excluded_auths
    }
    assert collect_multiset(answer(accounts.account_high_risk_activity, feeds)) == {
        ("A1", 3, 5, 4, 6, 3, 15, 3, 2, 7, 12): 1
    }


def test_watched_merchant(answer):
    name = "Hanthera PLUS "
    watched_auths = [auth(age, age, merchant_name=name) for age in BOUNDARY_AGES] + [
        auth(2, None, merchant_name=name, trancode="MD")
    ]
    excluded_auths = [
        watched_auths[0] | overrides
        for overrides in (
            {"merchant_name": f"{name}2"},
            {"trancode": "AS"},
            {"date_dd": ""},
        )
    ]
    row = answer(
        accounts.account_watched_merchant,
        make_account_feeds(1) | {"card_auths": watched_auths + excluded_auths},
    ).first()
    assert get_window_values(row, "watched_cnt") == [1, 4, 6, 8, 10]
    assert get_window_values(row, "watched_amt") == [1, 10, 48, 139, 290]


def test_bin6_claim_windows(answer):
    card_numbers = {"T1": "1111110", "T2": "1111119", "T3": "2222220"}
    cases = [
        (f"K{age}", token, age, "03", age)
        for age in (0, *BOUNDARY_AGES)
        for token in ("T1", "T2")
    ]
    feeds = claims(
        *cases,
        ("other", "T1", 7, "99", 5),
        ("untyped", "T1", 1, None, 9),
        ("old", "T3", 200, "06", 9),
    ) | {
        "card_accounts": [
            make_card(number, token) for token, number in card_numbers.items()
        ],
        "card_tokens": [
            vault_pair("9999990", "T1"),
            *(vault_pair(number, token) for token, number in card_numbers.items()),
        ],
    }
    actual = collect_by_key(answer(claim_queries.bin6_claim_windows, feeds), "bin6")
    assert actual.keys() == {"111111", "222222"} and set(actual["222222"].values()) == {
        "222222",
        0,
    }
    assert get_window_values(actual["111111"], "bin6_tnf_claims") == [1, 3, 5, 7, 9]
    assert get_window_values(actual["111111"], "bin6_tnf_gross_amt") == [
        1,
        10,
        48,
        139,
        290,
    ]
    assert get_window_values(actual["111111"], "bin6_non_tnf_gross_amt") == [
        0,
        5,
        5,
        5,
        5,
    ]


def test_column_changes(answer):
    statuses = {
        "same": ("A", "A"),
        "padded": ("A", "A "),
        "lost": ("A", None),
        "won": (None, ""),
        None: ("A", "B"),
    }
    months = ("2024-03", "2024-05")
    rows = [
        statement(key, months[i], external_status=pair[i])
        for key, pair in statuses.items()
        for i in (0, 1)
    ]
    conflicting_rows = [
        statement("torn", month, external_status=status)
        for month in months
        for status in "AB"
    ]
    result_df = answer(
        quality.recon_column_changes,
        {"card_statements": [*rows, rows[0], *conflicting_rows, statement("new")]},
    )
    by_column = {
        (row.qa_month, row.dev_month, row.column_name): row[3:]
        for row in result_df.collect()
    }
    assert len(by_column) == 12 and by_column[*months, "external_status"] == (
        4,
        3,
        1,
        1,
    )
    assert by_column[*months, "writeoff_amt"] == (4, 0, 0, 0)
    assert by_column["2024-05", "2024-07", "portfolio"] == (0, 0, 0, 0)


def test_key_integrity(answer):
    feeds = {
        "card_accounts": [make_card("C1 ")],
        "card_tokens": [
            vault_pair(" C1", " T1"),
            vault_pair("C1", "T1"),
            vault_pair("C2", " "),
        ],
        "card_auths": [
            auth(token=token)
            for token in (None, "", "  ", "T1 ", "T1", "t1", " t1", "T2")
        ],
    }
    actual = {
        row[0]: row[1:] for row in answer(quality.key_integrity_audit, feeds).collect()
    }
    assert (actual.pop("card_auths"), actual.pop("card_tokens")) == (
        (8, 1, 2, 2, 3, 2),
        (3, 0, 0, 2, 1, 1),
    )
    assert list(actual.values()) == [(0,) * 6] * 4
