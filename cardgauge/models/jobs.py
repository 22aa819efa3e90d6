"""Jobs that train the models on the stored claims and store their scores."""

from pyspark.sql import DataFrame

from cardgauge import tables
from cardgauge.auths.ledger import resolve_auth_source
from cardgauge.cards.crossref import ACCOUNT, get_active_tokens
from cardgauge.cards.jobs import read_cross_reference
from cardgauge.claims.jobs import read_latest_claim_cases
from cardgauge.models.auth_fraud import score_approvals
from cardgauge.models.propensity import backtest, claim_propensity
from cardgauge.plans.run import Run


def build_claim_propensity(run: Run) -> DataFrame:
    active_tokens = get_active_tokens(read_cross_reference(run))
    return claim_propensity(
        resolve_auth_source(run), active_tokens, run.stored(tables.CLAIM_CASES), run.day
    )


def build_auth_fraud_scores(run: Run) -> DataFrame:
    cases = run.stored(tables.CLAIM_CASES)
    charges = run.stored(tables.CLAIM_CHARGES)
    return score_approvals(
        resolve_auth_source(run), read_cross_reference(run), cases, charges, run.day
    )


def load_claim_propensity(run: Run) -> int:
    """Store each active account's probability of a fraud claim within 30 days."""
    return run.store(tables.CLAIM_PROPENSITY, build_claim_propensity(run))


def load_auth_fraud_scores(run: Run) -> int:
    """Store each approval's fraud probability."""
    return run.store(tables.AUTH_FRAUD_SCORES, build_auth_fraud_scores(run))


def report_score_backtest(run: Run) -> int:
    """Backtest a past run day's stored rule scores against the next 30 days of claims and store the result."""
    scores = run.stored(tables.ACCOUNTS).select(ACCOUNT, "rule_score")
    return run.store(
        tables.SCORE_BACKTEST, backtest(scores, read_latest_claim_cases(run), run.day)
    )
