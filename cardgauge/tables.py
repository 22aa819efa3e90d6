"""Warehouse table names."""

# Fully overwritten on each load.
CROSS_REFERENCE = "account_xref"
STATEMENTS = "latest_statements"
APPLICATIONS = "latest_applications"
DEALERS = "dealer_reference"
GIBBERISH_SCORES = "merchant_gibberish"
GIBBERISH_MODEL = "gibberish_model"
CARD_HISTORY = "card_status_history"
CARD_CYCLES = "card_statement_cycles"
TOKEN_VAULT = "token_vault"

# Partitioned by run date.
AUTH_LEDGER = "auth_ledger"
LEDGER_TOKENS = "auth_ledger_tokens"
CLAIM_CASES = "claim_cases"
CLAIM_CHARGES = "claim_transactions"
CUSTOMER_LOSSES = "customer_losses"
CUSTOMER_PROFILES = "customer_profiles"
MERCHANT_RISK = "risk_by_merchant"
MERCHANT_NAME_RISK = "risk_by_merchant_name"
MCC_RISK = "risk_by_mcc"
BIN12_RISK = "risk_by_bin12"
BIN6_MERCHANT_RISK = "risk_by_bin6_merchant"
BIN6_VELOCITY = "bin6_auth_velocity"
CARD_SKETCHES = "merchant_card_sketches"
ACCOUNT_HISTORY = "account_history"
ACCOUNT_TIMEBOXED = "account_timeboxed"
ACCOUNT_STATE = "account_state"
LIFETIME_TOTALS = "account_lifetime_totals"
ACCOUNTS = "accounts"
CLAIM_PROPENSITY = "claim_propensity"
AUTH_FRAUD_SCORES = "auth_fraud_scores"
RECONCILIATION_SUMMARY = "reconciliation_summary"

# Reports, also partitioned by run date.
AUTH_FEED_AUDIT = "auth_feed_audit"
KEY_INTEGRITY = "key_integrity_audit"
SAME_DAY_CLAIMS = "customer_same_day_claims"
MATCHED_CHARGES = "claim_auth_match"
COMMON_POINTS = "common_point_of_purchase"
TAKEOVERS = "takeover_sequences"
LINKED_GROUPS = "linked_account_groups"
THRESHOLD_SWEEP = "gibberish_threshold_sweep"
DISTINCT_CARDS = "merchant_distinct_cards"
AMOUNT_PERCENTILES = "mcc_amount_percentiles"
SCORE_BACKTEST = "rule_score_backtest"
RESTATEMENTS = "account_state_restatement"

# Partitioned by load date.
LANDED_AUTHS = "landed_auths"

# Maintained by streaming jobs.
DECISIONS = "decisions"
LATEST_DECISIONS = "latest_decisions"
HOURLY_DECISIONS = "hourly_decisions"
MERCHANT_DAILY_TOTALS = "merchant_daily_totals"
RUNNING_LIFETIME_TOTALS = "running_lifetime_totals"
CUSTOMER_SCREENING = "customer_screening"
