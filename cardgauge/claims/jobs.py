"""Jobs that write the claim tables and the investigation reports derived from them."""

from pyspark.sql import DataFrame

from cardgauge import tables
from cardgauge.auths.ledger import resolve_auth_source
from cardgauge.cards.jobs import read_cross_reference
from cardgauge.claims import investigations
from cardgauge.claims.cases import claim_cases, claim_charges
from cardgauge.claims.rings import find_linked_account_groups
from cardgauge.claims.totals import find_same_day_claims
from cardgauge.plans.run import Run


def build_claim_cases(run: Run, xref: DataFrame) -> DataFrame:
    return claim_cases(run.feed("claim_accounts"), run.feed("claim_summaries"), xref)


def load_claim_cases(run: Run) -> int:
    """Write the fraud claim cases with their cards, accounts and customers."""
    return run.store(
        tables.CLAIM_CASES, build_claim_cases(run, read_cross_reference(run))
    )


def read_latest_claim_cases(run: Run) -> DataFrame:
    """Read the latest partition of claim cases. Each partition is a full snapshot as of its day."""
    return run.warehouse.daily(tables.CLAIM_CASES).read_latest()


def load_claim_charges(run: Run) -> int:
    """Write the fraudulent charges for the latest partition of claim cases."""
    return run.store(
        tables.CLAIM_CHARGES,
        claim_charges(run.feed("claim_transactions"), read_latest_claim_cases(run)),
    )


def report_same_day_claims(run: Run) -> int:
    """Write the customers who reported fraud on multiple accounts on the same day."""
    return run.store(
        tables.SAME_DAY_CLAIMS,
        find_same_day_claims(run.stored(tables.CLAIM_CASES), run.day),
    )


def report_matched_charges(run: Run) -> int:
    """Write each fraudulent charge with the authorisation that most likely approved it."""
    matched_charges = investigations.match_charges(
        run.stored(tables.CLAIM_CHARGES), resolve_auth_source(run)
    )
    return run.store(tables.MATCHED_CHARGES, matched_charges)


def report_common_points(run: Run) -> int:
    """Write common points of purchase: merchants whose customers have unusually high fraud rates elsewhere."""
    cases = run.stored(tables.CLAIM_CASES)
    charges = run.stored(tables.CLAIM_CHARGES)
    merchants = investigations.common_points_of_purchase(
        resolve_auth_source(run), cases, charges, run.day
    )
    return run.store(tables.COMMON_POINTS, merchants)


def report_takeovers(run: Run) -> int:
    """Write possible account takeovers: rush-card requests shortly after a change of contact details."""
    xref = read_cross_reference(run)
    cases = run.stored(tables.CLAIM_CASES)
    attempts = investigations.takeover_attempts(
        run.feed("maintenance_events"), xref, cases, run.day
    )
    return run.store(tables.TAKEOVERS, attempts)


def report_linked_groups(run: Run) -> int:
    """Write each account's group of accounts linked by shared cardholders."""
    return run.store(
        tables.LINKED_GROUPS,
        find_linked_account_groups(
            read_cross_reference(run), run.stored(tables.CLAIM_CASES)
        ),
    )
