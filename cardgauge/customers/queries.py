"""Queries that compute the customer tables from a feed folder in a single call."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardgauge import tables
from cardgauge.cards.jobs import load_cross_reference, load_statements
from cardgauge.claims.queries import store_cases
from cardgauge.plans.run import in_sequence, in_parallel
from cardgauge.plans.trial import RUN_DAY, create_trial_run
