"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert these values through the session time zone
and shift those that fall into a daylight-saving gap, so these helpers use intervals instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from twinsite.errors import InvalidSetting
from twinsite.functions.values import as_column

EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise InvalidSetting(
                f"the period ends on {self.last}, before its start on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period from two ISO dates separated by a slash."""
        first, _, last = text.partition("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as the start of that day."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end``, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def add_seconds(start: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``start``."""
    return as_column(start) + expr("INTERVAL '1' SECOND") * seconds
