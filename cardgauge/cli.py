"""Run one job: python -m cardgauge <job> --config <file> --run-day <yyyy-MM-dd>."""

import argparse
import logging
from collections.abc import Sequence

from cardgauge.accounts import jobs as accounts
from cardgauge.accounts.state import ACCOUNT_STATE, LIFETIME_TOTALS
from cardgauge.auths import jobs as auths
from cardgauge.cards import jobs as cards
from cardgauge.claims import jobs as claims
from cardgauge.config import load_config
from cardgauge.customers import jobs as customers
from cardgauge.errors import ConfigError, JobError
from cardgauge.housekeeping.retention import purge_partitions
from cardgauge.merchants import jobs as merchants
from cardgauge.models import jobs as models
from cardgauge.plans.daily import run_daily
from cardgauge.plans.run import Job, Run
from cardgauge.quality import jobs as quality
from cardgauge.risk import jobs as risk
from cardgauge.run_days import parse_run_day
from cardgauge.serving import jobs as serving
from cardgauge.session import build_session
from cardgauge.streaming import jobs as streaming

log = logging.getLogger("cardgauge")

DATED_JOBS: dict[str, Job] = {
    "daily_run": run_daily,
    "account_xref_load": cards.load_cross_reference,
    "latest_statement_load": cards.load_statements,
    "latest_application_load": cards.load_applications,
    "card_status_history": cards.load_status_history,
    "auth_partition_reload": auths.reload_auths,
    "auth_ledger_load": auths.load_auth_ledger,
    "claim_case_load": claims.load_claim_cases,
    "claim_transaction_load": claims.load_claim_charges,
    "customer_loss_load": customers.load_customer_losses,
    "customer_profile_load": customers.load_customer_profiles,
    "profile_file_load": customers.load_profile_files,
    "merchant_gibberish_load": merchants.load_gibberish_scores,
    "merchant_card_sketch_load": merchants.load_card_sketches,
    "risk_by_merchant": risk.load_merchant_risk,
    "risk_by_merchant_name": risk.load_merchant_name_risk,
    "risk_by_mcc": risk.load_mcc_risk,
    "risk_by_bin12": risk.load_bin12_risk,
    "risk_by_bin6_merchant": risk.load_bin6_merchant_risk,
    "bin6_auth_velocity": risk.load_bin6_velocity,
    "merchant_risk_backfill": risk.backfill_merchant_risk,
    "account_history_load": accounts.load_history,
    "account_timeboxed_load": accounts.load_timeboxed,
    "account_state_seed": ACCOUNT_STATE.seed,
    "account_delta_load": ACCOUNT_STATE.advance,
    "account_state_catch_up": ACCOUNT_STATE.catch_up,
    "account_state_restatement": accounts.restate_accounts,
    "lifetime_totals_seed": LIFETIME_TOTALS.seed,
    "lifetime_totals_catch_up": LIFETIME_TOTALS.catch_up,
    "account_first_load": accounts.load_first_accounts,
    "account_daily_load": accounts.load_daily_accounts,
    "claim_propensity_model": models.load_claim_propensity,
    "auth_fraud_classifier": models.load_auth_fraud_scores,
    "rule_score_backtest": models.report_score_backtest,
    "customer_same_day_claims": claims.report_same_day_claims,
    "claim_auth_match": claims.report_matched_charges,
    "common_point_of_purchase": claims.report_common_points,
    "takeover_sequences": claims.report_takeovers,
    "linked_account_groups": claims.report_linked_groups,
    "gibberish_threshold_sweep": merchants.report_threshold_sweep,
    "merchant_distinct_cards_approx": merchants.report_distinct_cards,
    "mcc_amount_percentiles_approx": merchants.report_amount_percentiles,
    "auth_feed_audit": auths.report_feed_audit,
    "key_integrity_audit": quality.report_key_integrity,
    "account_attribute_drift": quality.report_attribute_drift,
    "reconciliation_summary": quality.summarise_reconciliations,
    "flagged_cards_publish_tokenized": serving.publish_tokenized_flags,
    "flagged_cards_publish_encrypted": serving.publish_encrypted_flags,
    "partition_retention_purge": purge_partitions,
}

# These jobs do not require a run day, so they can also run on Sundays.
UNDATED_JOBS: dict[str, Job] = {
    "dealer_reference_load": cards.load_dealer_reference,
    "token_vault_upsert": cards.upsert_token_vault,
    "database_snapshot_import": cards.import_snapshots,
    "auth_landing": auths.land_auths,
    "table_reconciliation": quality.reconcile_tables,
    "reconciliation_statistics": quality.store_statistics,
    "profile_publish_tokenized": serving.publish_tokenized_profiles,
    "profile_publish_encrypted": serving.publish_encrypted_profiles,
    "published_profile_diff": serving.diff_published_profiles,
    "decision_stream_ingest": streaming.ingest_decisions,
    "decision_stream_latest": streaming.track_latest_decisions,
    "decision_stream_hourly": streaming.track_hourly_decisions,
    "auth_stream_merchant_daily": streaming.track_merchant_totals,
    "auth_stream_lifetime_totals": streaming.track_lifetime_totals,
    "customer_stream_screening": streaming.screen_customers,
}

JOBS = DATED_JOBS | UNDATED_JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return 0 on success, 1 on job failure, or 2 for invalid arguments or configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        config = load_config(args.config)
        run_day = (
            parse_run_day(args.run_day)
            if args.run_day or args.job in DATED_JOBS
            else None
        )
        spark = build_session(f"cardgauge {args.job}", settings=config.spark)
        JOBS[args.job](
            Run(spark, config, run_day) if run_day else Run.undated(spark, config)
        )
    except JobError as error:
        log.error("%s: %s", args.job, error)
        return 2 if isinstance(error, ConfigError) else 1
    log.info("%s finished", args.job)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardgauge",
        epilog=f"jobs that need a run day:\n{_format_job_summaries(DATED_JOBS)}\n\nother jobs:\n{_format_job_summaries(UNDATED_JOBS)}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--config", required=True, help="a TOML file of settings")
    parser.add_argument("--run-day", help="yyyy-MM-dd, any day but a Sunday")
    return parser


def _format_job_summaries(jobs: dict[str, Job]) -> str:
    return "\n".join(
        f"  {name:32} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
