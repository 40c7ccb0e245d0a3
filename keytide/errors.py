"""Exceptions raised by jobs."""


class InvalidRecordError(ValueError):
    """Raised in strict mode for a record that would otherwise be quarantined."""


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class QueryStoppedError(Exception):
    """Raised when a streaming query is stopped while another in its application is awaiting it."""
