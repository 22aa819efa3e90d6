"""Explicit schemas for all feeds, which avoid a schema inference pass on read."""

from collections.abc import Mapping, Sequence

from cardgauge.config import require
from cardgauge.functions.expressions import quoted

Schema = Mapping[str, str]

_AMOUNT_TYPE = "decimal(18,2)"
_TIMESTAMP_TYPE = "timestamp_ntz"


def schema_from_names(names: Sequence[str], types: Schema) -> dict[str, str]:
    """Build a schema by looking up each exact column name in ``types``, defaulting to string."""
    require(names, "the column list is empty")
    return {name: types.get(name, "string") for name in names}


def as_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def _feed(names: str, **types: str) -> dict[str, str]:
    return schema_from_names(names.split(), types)


FEED_SCHEMAS = {
    "card_auths": _feed(
        """card_token tran_amount total_pay_amt trancode date_yy date_mm date_dd time_hh time_mm time_ss
        merchant_id merchant_name mcc country_cd entry_mode special_cond ecom_ind ucaf_cd aav_ctrl card_tier
        cvv2_outcome avs_outcome vaa_score r3_score ems_score strategy as_of_date""",
        tran_amount=_AMOUNT_TYPE,
        total_pay_amt=_AMOUNT_TYPE,
        vaa_score="int",
        r3_score="int",
        ems_score="int",
        as_of_date="date",
    ),
    "card_accounts": _feed(
        """current_account_nbr orig_account_nbr portfolio bin sys prin agent dealer branch client_id open_date
        last_plastic_date nbr_of_cards_current external_status external_status_reason_code
        card_activation_flag logical_application_key"""
    ),
    "card_tokens": _feed("current_account_nbr card_token"),
    "card_identities": _feed(
        "current_account_nbr customer_id match_score",
        customer_id="bigint",
        match_score="int",
    ),
    "card_statements": _feed(
        """current_account_nbr portfolio file_month billing_cycle_date external_status credit_limit_amt
        curr_mnth_balance_amt writeoff_amt"""
    ),
    "card_applications": _feed(
        """logical_application_key portfolio entered_date final_decision_code credit_limit_amt client_id
        dealer_name prod_code country_code load_ts""",
        entered_date="date",
        credit_limit_amt=_AMOUNT_TYPE,
        load_ts=_TIMESTAMP_TYPE,
    ),
    "claim_accounts": _feed(
        "case_id card_token possible_fraud_cd record_modification_ts",
        record_modification_ts=_TIMESTAMP_TYPE,
    ),
    "claim_summaries": _feed(
        "case_id loss_type_cd reported_dt open_ts close_ts reopen_ts gross_fraud_amt net_fraud_amt queue_group_ids",
        reported_dt=_TIMESTAMP_TYPE,
        open_ts=_TIMESTAMP_TYPE,
        close_ts=_TIMESTAMP_TYPE,
        reopen_ts=_TIMESTAMP_TYPE,
        gross_fraud_amt=_AMOUNT_TYPE,
        net_fraud_amt=_AMOUNT_TYPE,
        queue_group_ids="array<string>",
    ),
    "claim_transactions": _feed(
        """case_id auth_trace_nr fraud_type_cd currency_cd transaction_dt transaction_amt merchant_id
        merchant_name sic_cd""",
        transaction_dt=_TIMESTAMP_TYPE,
        transaction_amt="decimal(19,4)",
    ),
    "call_events": _feed(
        """interaction_id feed card_token call_date call_time event_ms passive_result phone_result token_level
        as_of_date""",
        call_date="date",
        event_ms="bigint",
        as_of_date="date",
    ),
    "maintenance_events": _feed(
        "card_token transaction_code old_field_value new_field_value tran_dt tran_tm as_of_date",
        tran_dt="date",
        as_of_date="date",
    ),
    "decision_messages": _feed(
        "msg_offset msg_partition msg_ts msg_key msg_value",
        msg_offset="bigint",
        msg_partition="int",
        msg_ts=_TIMESTAMP_TYPE,
    ),
    "documents": _feed("text lang"),
    "profile_files": _feed(
        """customer_id current_account_nbr orig_account_nbr card_token amt_mean_30d amt_std_30d
        daily_cnt_mean_30d daily_cnt_std_30d tran_cnt_30d tran_cnt_prev_day foreign_prev_day""",
        customer_id="bigint",
        amt_mean_30d=_AMOUNT_TYPE,
        amt_std_30d=_AMOUNT_TYPE,
        daily_cnt_mean_30d=_AMOUNT_TYPE,
        daily_cnt_std_30d=_AMOUNT_TYPE,
        tran_cnt_30d="bigint",
        tran_cnt_prev_day="bigint",
    ),
}

# Account dimension schema that parses the dates and card count on read, so bad values flag the line as malformed.
TYPED_ACCOUNTS_SCHEMA = FEED_SCHEMAS["card_accounts"] | {
    "open_date": "date",
    "last_plastic_date": "date",
    "nbr_of_cards_current": "int",
}
