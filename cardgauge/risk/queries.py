"""Queries that compute the risk tables from a feed directory in a single call."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardgauge import tables
from cardgauge.claims.queries import store_cases, store_cases_and_charges
from cardgauge.plans.trial import RUN_DAY, create_trial_run
