"""Edge-case test feeds. All values are synthetic, and the malformed ones are intentional.

Keys are sampled from small pools so that tokens, cards, accounts, cardholders and cases overlap in every
way. Dates fall on both sides of each window boundary, amounts tie, and any value may be padded or missing.
"""

import json
import random
from datetime import UTC, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import days_ago_date, auth, days_ago_noon, write_feeds

CARDS = [
    f"{prefix}{n % 3:06d}{n:04d}"
    for n, prefix in enumerate(["990001", "990002", "990003"] * 10)
] + ["9904"]
TOKENS = [f"odd{n}" for n in range(len(CARDS))]
CASES = [f"K{n}" for n in range(60)] + ["0", "007"]
MERCHANTS = [f"OM{n}" for n in range(6)]
NAMES = [
    "Hanthera Plus",
    "HANTHERA PLUS",
    "hanthera plus ltd",
    "xqzj kvwq",
    "Zzqx",
    "é",
    "12 34",
    "店",
    "a\tb",
    "Café",
]
AGES_IN_DAYS = [
    -3,
    0,
    1,
    1,
    1,
    1,
    2,
    3,
    4,
    5,
    7,
    8,
    14,
    15,
    30,
    31,
    32,
    46,
    47,
    60,
    61,
    90,
    91,
    92,
    120,
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "0.10",
        "0.20",
        "0.30",
        "10",
        "10",
        "-10",
        "25.55",
        "98765432.10",
    )
]
AMOUNT_TEXTS = [
    "0",
    "20.50",
    "20.5",
    "1000",
    "-3.25",
    "1,250.00",
    "1e3",
    "NaN",
    "+5",
    "0.125",
]
DATE_TEXTS = [
    "2019-05-06",
    "2024-06-30",
    "2024-07-01",
    "2024-07-01",
    "2024-02-30",
    "2024-7-1",
    "07/01/2024",
]

_NON_NULLABLE_COLUMNS = {"as_of_date", "portfolio", "file_month", "case_id", "feed"}


def write_edge_case_feeds(
    output_dir: Path, beside: Path | None = None, seed: int = 1
) -> None:
    """Write edge-case rows for every feed, preceded by the existing feed rows in ``beside`` if given."""
    feeds = _EdgeCaseFeedGenerator(seed).build()
    if beside:
        for name, rows in feeds.items():
            rows[:0] = pq.read_table(
                beside / f"{name}.parquet", columns=list(rows[0])
            ).to_pylist()
    write_feeds(output_dir, feeds)


class _EdgeCaseFeedGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        auths = [self.auth() for _ in range(1500)]
        links = [self.link() for _ in range(150)]
        base_feeds = {
            "card_auths": auths,
            "card_accounts": [self.account(index % len(CARDS)) for index in range(50)],
            "card_tokens": [self.vault_pair(index) for index in range(2, 40)],
            "card_identities": [self.identity() for _ in range(60)],
            "card_statements": [self.statement() for _ in range(250)],
            "card_applications": [self.application() for _ in range(120)],
            "claim_accounts": links,
            "claim_transactions": [self.charge(links, auths) for _ in range(150)],
            "call_events": [self.call_event() for _ in range(400)],
            "maintenance_events": [self.change() for _ in range(500)],
        }
        summaries = [self.spoil(self.summary(case_id)) for case_id in CASES[2:]]
        return {
            name: self.with_repeats([self.spoil(row) for row in rows])
            for name, rows in base_feeds.items()
        } | {
            "claim_summaries": summaries + summaries[:5],
            "decision_messages": [self.message(offset) for offset in range(300)],
            "documents": [
                {"text": text, "lang": lang}
                for text in (
                    None,
                    "",
                    "a",
                    "Ünïcode  KELVIN K İs\r\nnext\tline\n\n end ",
                )
                for lang in ("en", "en", "EN", " en", None)
            ],
        }

    def draw(self, **choices: list | range) -> dict:
        return {
            column: self.random.choice(values) for column, values in choices.items()
        }

    def spoil(self, row: dict) -> dict:
        """Randomly replace a few values with nulls or blanks and pad some strings with whitespace."""
        missing_columns = [
            column
            for column in row
            if column not in _NON_NULLABLE_COLUMNS and self.random.random() < 0.04
        ]
        missing_values = {
            column: [None, "", "  "] if isinstance(row[column], str) else [None]
            for column in missing_columns
        }
        return self.pad(row | self.draw(**missing_values))

    def pad(self, row: dict) -> dict:
        string_columns = [
            column
            for column, value in row.items()
            if isinstance(value, str) and column != "file_month"
        ]
        return row | {
            column: f" {row[column]}  "
            for column in string_columns
            if self.random.random() < 0.05
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Append duplicates of some rows, either exact or with different padding and a later load date."""
        duplicates = [
            self.pad(row) for row in self.random.choices(rows, k=len(rows) // 5)
        ]
        for row in duplicates:
            if "as_of_date" in row:
                row["as_of_date"] = max(
                    row["as_of_date"],
                    days_ago_date(self.random.choice([0, 1, 2, 3, 31, 90, 200])),
                )
        return rows + duplicates + self.random.choices(rows, k=len(rows) // 10)

    def auth(self) -> dict:
        age = self.random.choice(AGES_IN_DAYS)
        invalid_fields = [
            {"date_mm": "13"},
            {"date_dd": "1"},
            {"date_dd": "1T"},
            {"date_yy": "99"},
            {"date_yy": "２４"},
        ]
        invalid_fields += [
            {"time_hh": "24"},
            {"time_ss": "60"},
            {"time_mm": "5"},
            {"date_mm": "02", "date_dd": "30"},
        ]
        return (
            auth(
                age,
                as_of_date=days_ago_date(
                    age - self.random.choice([0, 0, 0, 0, 0, 1, 6, 30, -2, -5])
                ),
            )
            | self.draw(
                card_token=TOKENS[:24] + TOKENS[:3] * 5 + ["unknown"],
                tran_amount=AMOUNTS,
                total_pay_amt=AMOUNTS,
                trancode="MA MA MA CA AP MD CD DP AS MS CS ma XX".split(),
                time_hh=["00", "12", "12", "23"],
                merchant_id=[*MERCHANTS, f"rare{self.random.randrange(99)}"],
                merchant_name=NAMES,
                mcc=["5411", "5812", "742", "0742", None],
                country_cd=["840", "840", "124", "826", "036", None],
                entry_mode=["05", "5", "01", "1", "10", "91", "81", "812"],
                special_cond=["7", "07", "8", None, None],
                ecom_ind=["05", "06", "6", None],
                ucaf_cd=["211", "212", "210", None],
                aav_ctrl=["hAB", "KC1", "ke2", "KX", "xH", None],
                card_tier=["WRLD", "wrld"] + ["STND"] * 30,
                cvv2_outcome=["1", "01", "001", "0", "M", "10", "011", "1.0"],
                avs_outcome=["1", "01", "2", "+1", "Y"],
                vaa_score=[1, 2, None],
                r3_score=[1, 2, None],
                ems_score=[1, 2, None],
                strategy=["55", "10"],
            )
            | (
                self.random.choice(invalid_fields)
                if self.random.random() < 0.08
                else {}
            )
        )

    def account(self, index: int) -> dict:
        account_number = CARDS[index - index % 2]
        return {
            "current_account_nbr": CARDS[index],
            "bin": CARDS[index][:6],
        } | self.draw(
            orig_account_nbr=[account_number] * 10 + [CARDS[0], "0" * 16],
            portfolio=["P3", "P4", "P5"],
            sys=["6362", "1136", "3179", "12", "11360"],
            prin=["1"],
            agent=["1"],
            dealer=["D1"],
            branch=["B1"],
            client_id=["c1", "c2"],
            open_date=DATE_TEXTS,
            last_plastic_date=DATE_TEXTS,
            nbr_of_cards_current=["1", "02", "-1", "2.0", "two", "99999999999"],
            external_status=["A", "A", None, "Z", "Z", "C", "a"],
            external_status_reason_code=["88", "33", "16", "01"],
            card_activation_flag=["Y", "N"],
            logical_application_key=[account_number],
        )

    def vault_pair(self, index: int) -> dict:
        if index < len(CARDS):
            return {"current_account_nbr": CARDS[index], "card_token": TOKENS[index]}
        return self.draw(current_account_nbr=CARDS[1:], card_token=TOKENS[:12])

    def identity(self) -> dict:
        return self.draw(
            current_account_nbr=CARDS,
            customer_id=range(-25, 0),
            match_score=[79, 80, 100],
        )

    def statement(self) -> dict:
        return self.draw(
            current_account_nbr=[*CARDS, "unknown"],
            portfolio=["P3", "P3", "P4"],
            file_month=["2024-04", "2024-05", "2024-06", "2024-07"],
            billing_cycle_date=DATE_TEXTS,
            external_status=["A", None, "Z", "Z", "C"],
            credit_limit_amt=AMOUNT_TEXTS[:5],
            curr_mnth_balance_amt=AMOUNT_TEXTS,
            writeoff_amt=AMOUNT_TEXTS,
        )

    def application(self) -> dict:
        return self.draw(
            logical_application_key=CARDS[:24:2],
            portfolio=["P3", "P4", "P5"],
            entered_date=[days_ago_date(400), days_ago_date(300)],
            final_decision_code=["A", "A", "A", "A", "a", "D"],
            credit_limit_amt=AMOUNTS,
            client_id=["a1", "a1", "a1", None],
            dealer_name=["Dealer"],
            prod_code=["p1", None],
            country_code=["US", None],
            load_ts=[days_ago_noon(9), days_ago_noon(8), days_ago_noon(8)],
        )

    def link(self) -> dict:
        return self.draw(
            case_id=CASES,
            card_token=TOKENS + TOKENS[2:4] * 6,
            possible_fraud_cd=["Y", "Y", "P", "N", "n"],
            record_modification_ts=[days_ago_noon(3), days_ago_noon(2)],
        )

    def summary(self, case_id: str) -> dict:
        timestamps = [
            days_ago_noon(age) + timedelta(hours=hours)
            for age in AGES_IN_DAYS
            for hours in (-12, 11.999)
        ]
        return {"case_id": case_id} | self.draw(
            loss_type_cd=["00", "01", "02", "03", "03", "06", "3", "99"],
            reported_dt=timestamps,
            open_ts=timestamps,
            close_ts=timestamps,
            reopen_ts=[None, days_ago_noon(1)],
            gross_fraud_amt=AMOUNTS,
            net_fraud_amt=AMOUNTS,
            queue_group_ids=[
                ["01"],
                ["01"],
                ["01", " 01", "02"],
                [None, "", "03"],
                ["*4", "04"],
                ["*4", " 15"],
                [],
            ],
        )

    def charge(self, links: list[dict], auths: list[dict]) -> dict:
        link = self.random.choice(links)
        source_auth = self.random.choice(
            [row for row in auths if row["card_token"] == link["card_token"]] or auths
        )
        load_ts = days_ago_noon((days_ago_date(0) - source_auth["as_of_date"]).days)
        return {
            "case_id": link["case_id"],
            "merchant_id": source_auth["merchant_id"],
        } | self.draw(
            auth_trace_nr=["1", "2"],
            fraud_type_cd=["F", "F", "F", "F", "f", "N"],
            currency_cd=["840"],
            transaction_dt=[
                load_ts + timedelta(hours=hours)
                for hours in (0, -6, 12, 72, -72, 72.0001, -72.0001)
            ],
            transaction_amt=[
                source_auth["tran_amount"] + Decimal(delta)
                for delta in ("0", "0", "0.0049", "0.005")
            ],
            merchant_name=NAMES[:5],
            sic_cd=["5411", "742", "9999"],
        )

    def call_event(self) -> dict:
        midnight = int(
            days_ago_noon(self.random.choice(AGES_IN_DAYS[:18]))
            .replace(hour=0, tzinfo=UTC)
            .timestamp()
        )
        result_codes = ["2.0", "2.0", "2", "1.0", None]
        return self.draw(
            interaction_id=[f"call{n}" for n in range(60)],
            feed=["call", "call", "979", "979", "323", "257", "999"],
            card_token=TOKENS,
            call_date=[days_ago_date(1), days_ago_date(200)],
            call_time=["120000"],
            event_ms=[
                midnight * 1000,
                midnight * 1000,
                midnight * 1000 - 1,
                midnight,
                -1,
                2**63 - 1,
            ],
            passive_result=result_codes,
            phone_result=result_codes,
            token_level=result_codes,
            as_of_date=[days_ago_date(0), days_ago_date(1), days_ago_date(100)],
        )

    def change(self) -> dict:
        return self.draw(
            card_token=TOKENS,
            transaction_code="7 007 793 37 56 200 200 200 110 42 136 9 36 189 31 33 35 220 1".split(),
            old_field_value=["old", "memo " * 900],
            new_field_value=["new", "other"],
            tran_dt=[days_ago_date(age) for age in AGES_IN_DAYS],
            tran_tm=["1200"],
            as_of_date=[days_ago_date(age) for age in (0, 1, 1, 5, 90, 91)],
        )

    def message(self, offset: int) -> dict:
        timestamps = [
            "2024-07-09T08:15:00Z",
            "2024-07-09T08:59:59Z",
            "2024-03-10T02:30:00Z",
            "2024-07-09T09:00:00Z",
        ]
        fields = self.draw(
            eventTimestamp=[
                *timestamps,
                *timestamps,
                "2024-07-09T24:00:00Z",
                "2024-02-30T08:00:00Z",
                "2024-07-09 08:15:00",
                7,
            ],
            requestMetadata=["text", {"tran_id": "nested"}, [1, 2]],
            tran_id=[*(f"odd{n}" for n in range(20)), " odd1", "ODD1", "", 17, None],
            auth_decline_rsn_cd=["05", 51, None],
            auth_decision_response=["APPROVE", "DECLINE", "approve"],
            status=['é\n"quoted"', True, [1, "a"], {"a": 1}],
            Engine_Status=["wrongly cased"],
        )
        payload = json.dumps(fields, indent=self.random.choice([None, 1]))
        malformed = [
            None,
            "",
            " ",
            "null",
            "17",
            "not json",
            payload[:-1],
            payload[:40],
            f"[{payload}]",
            f"{payload} x",
            payload * 2,
        ]
        return {
            "msg_offset": 10**9 + offset // 2,
            "msg_partition": offset % 2,
        } | self.draw(
            msg_ts=[days_ago_noon(1), days_ago_noon(2), days_ago_noon(2)],
            msg_key=["key", None],
            msg_value=[payload, f" {payload}\n"] * 20
            + ["{}", "{'tran_id': 'odd1'}", *malformed],
        )
