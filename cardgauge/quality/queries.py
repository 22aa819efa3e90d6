"""Data quality checks on a feed directory, using monthly statement files as the versions to compare."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cardgauge import tables
from cardgauge.cards.crossref import CARD
from cardgauge.cards.jobs import load_cross_reference
from cardgauge.claims.jobs import load_claim_cases
from cardgauge.config import SourceConfig, TablePair
from cardgauge.merchants.jobs import load_gibberish_scores
from cardgauge.plans.run import Run, in_parallel
from cardgauge.plans.trial import RUN_DAY, create_trial_run
from cardgauge.quality.duplicates import summarize_duplicate_keys
from cardgauge.quality.keys import check_key_integrity
from cardgauge.quality.value_diff import count_column_changes

_COMPARED_COLUMNS = ("external_status", "credit_limit_amt", "writeoff_amt")


def recon_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards that changed in each column between consecutive statement months."""
    run = create_trial_run(spark, data_dir)
    statements_df = run.feed("card_statements")
    columns = [
        column for column in statements_df.columns if column not in (CARD, "file_month")
    ]
    changes_df = count_column_changes(
        statements_df, "file_month", _list_statement_months(run), [CARD], columns
    )
    return changes_df.withColumnsRenamed(
        {"qa_version": "qa_month", "dev_version": "dev_month"}
    )


def recon_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate card numbers in the account dimension and where their rows conflict."""
    return summarize_duplicate_keys(
        create_trial_run(spark, data_dir).feed("card_accounts"), [CARD]
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank and unknown card keys in each feed."""
    return check_key_integrity(create_trial_run(spark, data_dir).feed)


def _statement_pair(
    data_dir: str, name: str, qa_month: str, dev_month: str
) -> TablePair:
    source = SourceConfig(path=f"{data_dir}/card_statements.parquet")
    partitions = {
        "qa_partition": {"file_month": qa_month},
        "dev_partition": {"file_month": dev_month},
    }
    return TablePair(name, source, source, [CARD], _COMPARED_COLUMNS, **partitions)


def _list_statement_months(run: Run) -> list[str]:
    """Return the distinct statement months, oldest first."""
    return sorted(
        row.file_month
        for row in run.feed("card_statements").select("file_month").distinct().collect()
    )
