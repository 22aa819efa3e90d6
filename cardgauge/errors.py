"""Exceptions for job failures that an operator can act on."""


class JobError(Exception):
    """Base class for all exceptions raised by the library itself."""


class ConfigError(JobError, ValueError):
    """A setting or the run day is missing or invalid."""


class MissingInputError(JobError):
    """A feed, or a table that an upstream job should have written, is missing."""
