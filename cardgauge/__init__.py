"""Account attributes and fraud-risk tables for a card issuer, computed with Spark."""

from cardgauge.config import Config, load_config
from cardgauge.errors import ConfigError, MissingInputError
from cardgauge.plans.run import Run
from cardgauge.session import build_session

__all__ = [
    "Config",
    "ConfigError",
    "MissingInputError",
    "Run",
    "build_session",
    "load_config",
]
