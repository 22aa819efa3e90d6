"""Tests for cleaning, deduplicating and ingesting the authorisation feed."""

import pytest

from cardgauge import tables
from cardgauge.auths.feed import AuthFeed
from tests.building import days_ago_date, auth, feed, days_ago_noon
from tests.comparing import collect_multiset


def test_deduplication_keeps_earliest_load_date(spark):
    duplicates = [
        auth(5, entry_mode="5", mcc=""),
        auth(5, token=" T1 ", entry_mode="05", as_of_date=days_ago_date(1)),
    ]
    distinct_rows = [
        auth(5, 11),
        auth(5, time_ss="01"),
        auth(5, r3_score=1),
        auth(5, strategy="55"),
    ]
    invalid_date_rows = [auth(5, date_mm="13"), auth(5, date_mm="14")]
    auth_feed = AuthFeed(
        feed(spark, "card_auths", duplicates + distinct_rows + invalid_date_rows)
    )
    assert collect_multiset(auth_feed.authorisations(["card_token"])) == {
        ("T1", days_ago_date(5)): 7
    }
    assert (
        auth_feed.authorisations().count()
        == auth_feed.copies().select("auth_id").distinct().count()
        == 7
    )
    assert auth_feed.authorisations(loaded_from=days_ago_date(4)).count() == 0


def test_invalid_dates_and_times_become_null(spark):
    invalid_dates = [
        {"date_mm": "02", "date_dd": "30"},
        {"date_dd": "1"},
        {"date_dd": "1T"},
        {"date_yy": None},
    ]
    invalid_times = [
        {"time_hh": "24"},
        {"time_mm": "60"},
        {"time_ss": "60"},
        {"time_ss": "5"},
        {"time_ss": "0Z"},
    ]
    rows = [
        auth(1, **fields)
        for fields in [{"date_dd": " 15 "}, *invalid_dates, *invalid_times]
    ]
    cleaned_df = AuthFeed(feed(spark, "card_auths", rows)).authorisations()
    assert collect_multiset(cleaned_df, "tran_date", "tran_ts") == {
        (days_ago_date(1), days_ago_noon(1)): 1,
        (None, None): 4,
        (days_ago_date(1), None): 5,
    }


def test_detects_duplicates_regardless_of_original_load_date(spark):
    originals = [auth(400, 1), auth(400, 2, date_mm="13")]
    raw_df = feed(
        spark,
        "card_auths",
        [
            *originals,
            *(row | {"as_of_date": days_ago_date(1)} for row in originals),
            auth(1, 3),
        ],
    )
    assert collect_multiset(
        AuthFeed(raw_df).authorisations(["tran_amount"], loaded_from=days_ago_date(1))
    ) == {(3, days_ago_date(1)): 1}


def test_same_value_in_different_columns_is_not_a_duplicate(spark):
    rows = [auth(1, **{column: 1}) for column in ("vaa_score", "r3_score")] + [
        auth(1, mcc="1"),
        auth(1, strategy="1"),
    ]
    assert (
        AuthFeed(feed(spark, "card_auths", rows)).authorisations(["card_token"]).count()
        == 4
    )
