"""Exceptions raised by the library."""

from __future__ import annotations


class TwinsiteError(Exception):
    """Base class for all library errors, so that a scheduler can catch them together."""


class InvalidSetting(TwinsiteError, ValueError):
    """A setting is missing or its value is invalid for the job."""


class WriteRefused(TwinsiteError):
    """A job was aborted before it modified any file. ``cause`` is a short reason code."""

    def __init__(self, cause: str, detail: str) -> None:
        super().__init__(f"{cause}: {detail}")
        self.cause = cause


class NotReady(TwinsiteError):
    """An upstream dependency is not ready yet. This is not a failure; retry the job later."""


class UnreadableDataset(TwinsiteError):
    """A dataset cannot be read in full: it is missing, incomplete, expired or has an inconsistent layout."""


class ValidationFailed(TwinsiteError):
    """Stored data does not match the expected schema or rows."""


class ConcurrentChange(TwinsiteError):
    """A concurrent writer modified data that a job depends on."""
