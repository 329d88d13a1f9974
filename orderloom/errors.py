"""Exceptions for expected job failures. A rejected operation never modifies stored data."""

from __future__ import annotations

from typing import Any


class OrderloomError(Exception):
    """Base class for all expected failures. ``details`` holds counts that are safe to log."""

    def __init__(self, message: str, **details: Any) -> None:
        super().__init__(message)
        self.details = details


class InvalidArgument(OrderloomError, ValueError):
    """An argument or setting is missing, malformed or out of range."""


class SchemaMismatch(OrderloomError):
    """The input's column names or column order do not match the declared schema."""


class QualityError(OrderloomError):
    """Rows violate a data quality rule. Retries will fail until the data is corrected."""


class IntegrityError(OrderloomError):
    """Stored files or records differ from what was written."""


class AccessDenied(OrderloomError):
    """The role may not perform the action."""


class CommitConflict(OrderloomError):
    """A concurrent writer committed first. The operation can be retried against the latest state."""
