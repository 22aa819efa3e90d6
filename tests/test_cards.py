"""Tests for the card cross-reference, statements, token vault and snapshot imports."""

from collections import Counter
from datetime import date

from cardgauge import tables
from cardgauge.cards import jobs, queries
from cardgauge.cards.crossref import get_active_tokens, get_active_tokens_from_feeds
from cardgauge.config import SnapshotImport
from cardgauge.functions.codes import PLACEHOLDER_ACCOUNT
from cardgauge.plans.trial import embedded_database
from tests.building import make_card, make_cardholder, vault_pair
from tests.comparing import collect_multiset


def test_cross_reference_does_not_drop_or_duplicate_cards(make_run):
    feeds = {
        "card_accounts": [
            make_card("C1"),
            make_card(" C1 "),
            make_card("no token"),
            make_card("blank token"),
            make_card(None),
        ],
        "card_tokens": [
            vault_pair(),
            vault_pair(),
            vault_pair("blank token", " "),
            vault_pair(None, "T9"),
        ],
        "card_identities": [
            *(
                make_cardholder("C1", 1, 80),
                make_cardholder("C1", 1, 99),
                make_cardholder("C1", 2, 79),
            ),
            *(
                make_cardholder("no token", 3),
                make_cardholder("blank token", 4),
                make_cardholder(None, 5),
            ),
        ],
    }
    actual = collect_multiset(
        jobs.build_cross_reference(make_run(feeds)),
        "current_account_nbr",
        "card_token",
        "customer_id",
    )
    assert actual == Counter(
        [
            ("C1", "T1", 1),
            ("no token", None, None),
            ("blank token", None, 4),
            (None, None, None),
        ]
    )


def test_active_tokens_include_closed_cards_when_account_has_an_open_card(make_run):
    cards = [
        ("A1", "A"),
        ("A1", "C"),
        ("A2", "Z"),
        ("A3", " "),
        (PLACEHOLDER_ACCOUNT, "A"),
        (None, "A"),
    ]
    accounts = [
        make_card(f"C{n}", account, external_status=status)
        for n, (account, status) in enumerate(cards)
    ]
    run = make_run(
        {
            "card_accounts": accounts,
            "card_tokens": [vault_pair(f"C{n}", f"T{n}") for n in range(6)],
        }
    )
    expected = Counter([("A1", "T0"), ("A1", "T1"), ("A3", "T3")])
    assert (
        collect_multiset(get_active_tokens(jobs.build_cross_reference(run))) == expected
    )
    assert (
        collect_multiset(
            get_active_tokens_from_feeds(
                run.feed("card_accounts"), run.feed("card_tokens")
            )
        )
        == expected
    )


def test_statements_use_last_two_months_and_log_missing_month(make_run, caplog):
    billing_cycles = [
        ("2024-06", "2024-06-09", "1"),
        ("2024-06", "2024-06-09", "1,2"),
        ("2024-06", "2024-05-09", "3"),
    ]
    statements = [
        {
            "current_account_nbr": "C1",
            "file_month": month,
            "billing_cycle_date": cycle_date,
            "credit_limit_amt": limit,
        }
        for month, cycle_date, limit in [
            *billing_cycles,
            ("2024-05", "2024-07-09", "4"),
        ]
    ]
    latest_df = jobs.build_statements(
        make_run({"card_statements": statements, "card_accounts": [make_card()]})
    )
    assert collect_multiset(latest_df, "orig_account_nbr", "credit_limit_amt") == {
        ("A1", 1.0): 1,
        ("A1", None): 1,
    }
    assert "no rows for 2024-07" in caplog.text


def test_late_and_corrected_statements_split_and_merge_history_periods(make_run):
    def make_statement(
        card_number: str,
        file_month: int,
        billing_month: int,
        limit: str | None,
        status: str | None = None,
    ) -> dict:
        dates = {
            "file_month": f"2024-0{file_month}",
            "billing_cycle_date": f"2024-0{billing_month}-09",
        }
        return {
            "current_account_nbr": card_number,
            "credit_limit_amt": limit,
            "external_status": status,
            **dates,
        }

    initial_rows = [make_statement("split", month, month, "5") for month in (1, 3)] + [
        make_statement("idle", 1, 1, "x", "Z")
    ]
    initial_rows += [
        make_statement("joined", month, month, limit)
        for month, limit in ((1, "5"), (2, "9"), (3, "5"))
    ]
    late_rows = [
        make_statement("split", 7, 2, "5", "C"),
        make_statement("joined", 7, 2, "5", "A"),
        make_statement("joined", 7, 2, None),
    ]
    assert (
        jobs.load_status_history(
            make_run(
                {
                    "card_statements": [
                        *initial_rows,
                        make_statement("withdrawn", 7, 7, "1"),
                    ]
                }
            )
        )
        == 6
    )
    run = make_run({"card_statements": initial_rows + late_rows})
    assert [jobs.load_status_history(run), jobs.load_status_history(run)] == [5, 5]
    january, february, march = (date(2024, month, 9) for month in (1, 2, 3))
    assert set(collect_multiset(jobs.read_status_history(run))) == {
        ("split", january, february, "open", 5),
        ("split", february, march, "closed", 5),
        ("split", march, None, "open", 5),
        ("joined", january, None, "open", 5),
        ("idle", january, None, "written_off", None),
    }
    assert set(collect_multiset(jobs.read_status_history(run, february), "status")) == {
        ("closed",),
        ("open",),
        ("written_off",),
    }
    assert jobs.read_status_history(run, february).count() == 3
    assert jobs.read_status_history(run, date(2024, 1, 8)).isEmpty()


def test_snapshot_import_keeps_all_rows_and_tokenises_card_numbers(spark, make_run):
    source_db = embedded_database(spark)
    run = make_run(
        {
            "card_identities": [
                make_cardholder(" C1"),
                make_cardholder(),
                make_cardholder("unknown", None),
            ],
            "card_tokens": [vault_pair()] * 2,
        },
        databases={"source": source_db},
        snapshot_imports=[
            SnapshotImport("copy", "source", "identities", "customer_id")
        ],
    )
    run.feed("card_identities").write.jdbc(source_db.url, "identities")
    assert [jobs.import_snapshots(run), jobs.import_snapshots(run)] == [3, 3]
    assert collect_multiset(run.warehouse.snapshot("copy", "orc").read()) == {
        ("T1", 1, 90): 2,
        (None, None, 90): 1,
    }
