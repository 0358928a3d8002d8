"""Exceptions raised by Riskloom jobs."""


class RiskloomError(Exception):
    """A job cannot run with the given inputs or configuration."""


class SchemaError(RiskloomError):
    """A table's columns do not match the expected schema."""


class SourceNotFoundError(RiskloomError):
    """An input, or the persisted output of an upstream step, does not exist."""


class ModelUnavailableError(RiskloomError):
    """The requested model is missing or cannot be used for scoring."""
