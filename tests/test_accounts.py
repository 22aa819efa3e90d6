"""Tests for account attributes, using datasets small enough to verify by hand."""

import statistics

import pytest

from cardgauge import tables
from cardgauge.accounts import activity
from cardgauge.accounts.queries import compute_window_attributes
from cardgauge.cards.crossref import ACCOUNT
from cardgauge.cards.jobs import load_cross_reference
from tests.building import (
    days_ago_date,
    auth,
    make_card,
    claims,
    make_account_feeds,
    vault_pair,
)
from tests.comparing import assert_row_contains, collect_by_key

MAX_AMOUNT = "9999999999999999.99"


@pytest.fixture
def attributes(make_run):
    return lambda auths, *families: collect_by_key(
        compute_window_attributes(
            make_run(make_account_feeds(4) | {"card_auths": auths}), *families
        ),
        ACCOUNT,
    )


def test_windows_include_boundary_and_future_dates_and_exclude_undated_rows(attributes):
    declines = [auth(age, trancode="MD") for age in (0, 1, 2, 7, 8, 90, 91)]
    edge_cases = [
        auth(-5, trancode="MD", as_of_date=days_ago_date(1)),
        auth(1, trancode="MD", date_mm="13"),
        auth(400, token="T2"),
    ]
    actual = attributes(
        [*declines, *edge_cases, auth(3, 28), auth(4, -7), auth(5, None)],
        activity.VELOCITY,
    )
    assert actual.keys() == {"A1", "A2"}
    assert_row_contains(
        actual["A1"],
        declined_cnt_1d=2,
        declined_cnt_2d=3,
        declined_cnt_7d=4,
        declined_cnt_90d=6,
    )
    assert_row_contains(
        actual["A1"],
        sale_per_day_1d=0.0,
        sale_per_day_7d=3 / 7,
        sale_amt_per_day_7d=3.0,
    )
    assert_row_contains(actual["A2"], declined_cnt_90d=0, sale_amt_per_day_90d=0.0)


def test_computes_means_standard_deviations_and_trends(attributes):
    families = (activity.TICKET_STATS, activity.DAILY_VOLATILITY, activity.SPEND_TRENDS)
    constant_spend = [auth(age, "0.10", "T2") for age in range(1, 31)]
    actual = attributes(
        [
            auth(2, 10),
            auth(2, 30),
            auth(14, 50),
            auth(3, None),
            *constant_spend,
            auth(1, None, "T3"),
        ],
        *families,
    )
    assert_row_contains(
        actual["A1"],
        ticket_mean_1d=None,
        ticket_mean_7d=20.0,
        ticket_std_7d=10.0,
        ticket_change_1d=0.0,
    )
    assert_row_contains(
        actual["A1"],
        ticket_change_7d=2 / 3,
        ticket_acceleration_7d=-30.0,
        ticket_acceleration_30d=30.0,
    )
    assert_row_contains(
        actual["A1"], sale_amt_per_day_std_30d=statistics.pstdev([40, 50] + [0] * 28)
    )
    assert_row_contains(
        actual["A1"], sale_per_day_std_60d=statistics.pstdev([2, 1] + [0] * 58)
    )
    for column in (
        "ticket_std_30d",
        "sale_amt_per_day_std_30d",
        "ticket_acceleration_7d",
    ):
        assert actual["A2"][column] == 0
    assert set(actual["A3"].values()) == {"A3", None}


def test_shares_are_null_when_denominator_is_zero(attributes):
    rows = [
        auth(1, 10, country_cd="826"),
        auth(1, -10),
        auth(2, 5, country_cd="840"),
        auth(1, trancode="AS"),
    ]
    actual = attributes(rows, activity.SHARE_RATIOS)["A1"]
    assert_row_contains(
        actual,
        cross_border_cnt_share_1d=0.5,
        cross_border_amt_share_1d=None,
        cross_border_amt_share_7d=2.0,
    )


def make_incremental_feeds(day_index: int) -> dict[str, list[dict]]:
    """Build the feeds as delivered on one of three successive run days."""
    accounts = [
        make_card("C1", "A1", external_status="C" if day_index == 1 else "A"),
        make_card("C2", "A2" if day_index == 0 else "A3"),
        *(make_card(f"C{n}", f"A{n}") for n in range(3, 9)),
    ]
    auths = [auth(age, n + age, f"T{n}") for n in range(1, 9) for age in (9, 1)]
    late_auths = [auth(6, 50, "T6"), auth(2, 60, "T6")]
    deleted_auths = [auth(3, 70, "T7")]
    return make_account_feeds(8) | {
        "card_accounts": accounts,
        "card_tokens": [
            vault_pair(f"C{n}", f"T{n}")
            for n in range(1, 9)
            if n != 4 or day_index == 2
        ],
        "card_auths": auths + (late_auths if day_index == 2 else deleted_auths),
        **claims(
            ("K1", "T2", 30, "03", 5), *[("K2", "T5", 2, "06", 7)][: day_index // 2]
        ),
    }
