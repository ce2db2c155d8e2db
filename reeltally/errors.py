"""Validation errors that abort a run before it can publish bad data."""


class InputError(ValueError):
    """Raised when a run is given an invalid source, target or range."""


class SchemaError(InputError):
    """Raised when a required source column is missing or has an incompatible type."""


class AuditError(InputError):
    """Raised to block the release of a report whose metrics suggest bad source data."""
