"""Exceptions that abort a job."""


class MissingInputError(LookupError):
    """Raised when a required table, column, split or model is missing."""


class IntegrityError(ValueError):
    """Raised when data violates a constraint that downstream steps depend on."""
