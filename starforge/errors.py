"""Exceptions that callers may want to handle separately."""


class SchemaMismatchError(ValueError):
    """Raised when rows do not match the target table's schema."""


class QualityCheckError(ValueError):
    """Raised when a table fails its data quality checks. The table is left unchanged."""
