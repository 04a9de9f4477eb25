"""Column definitions, parsing expressions and validation rules for bank transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when

from twinsite.functions.times import Period

TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_number",
    "transaction_type",
    "amount",
    "transaction_timestamp",
)

# Allowed types, amount range and booking period for a valid transaction.
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")
MIN_AMOUNT = 10_000
MAX_AMOUNT = 500_000
BOOKING_PERIOD = Period(date(2025, 6, 1), date(2025, 6, 13))

UNDATED = "undated"
NO_SERIAL = -1

# Amounts above this magnitude are treated as corrupt, since they would dominate any total.
_MAX_PLAUSIBLE_AMOUNT = 1e12
_CENT_TOLERANCE = 0.00001

# Patterns end in \z because $ also matches before a trailing line break. Year 0000 is not a valid year.
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ID_PATTERN = r"\ATXN[0-9]{4,}\z"
_SERIAL_PATTERN = r"\ATXN[0-9]{4,18}\z"
_ACCOUNT_PATTERN = r"\AACCT[0-9]{5,}\z"


def booked_at() -> Column:
    """Parse the booking timestamp; return null unless it is a valid ``yyyy-MM-dd HH:mm:ss`` value."""
    matches_format = f"transaction_timestamp RLIKE r'{_TIME_PATTERN}'"
    return expr(
        f"if({matches_format}, try_cast(transaction_timestamp AS timestamp_ntz), NULL)"
    )


def booking_day() -> Column:
    """Return the booking date as a string, or ``undated`` if the timestamp cannot be parsed."""
    return when(booked_at().isNull(), UNDATED).otherwise(
        expr("left(transaction_timestamp, 10)")
    )


def booking_hour() -> Column:
    """Return the booking timestamp truncated to the hour, or null if it cannot be parsed."""
    hour = expr(
        "try_cast(left(transaction_timestamp, 13) || ':00:00' AS timestamp_ntz)"
    )
    return when(booked_at().isNotNull(), hour)


def type_group() -> Column:
    """Return the transaction type if it is recognized, otherwise ``other``."""
    return expr(
        f"if(transaction_type IN {TRANSACTION_TYPES}, transaction_type, 'other')"
    )


def amount_in_cents() -> Column:
    """Return the amount in cents, rounded half away from zero; 0 if it is null, NaN or implausibly large."""
    # trunc(2x) - trunc(x) rounds half away from zero exactly, without allocating a BigDecimal per row.
    rounded_cents = "bigint(amount * 200) - bigint(amount * 100)"
    return expr(f"if(abs(amount) <= {_MAX_PLAUSIBLE_AMOUNT}D, {rounded_cents}, 0L)")


def transaction_serial() -> Column:
    """Return the numeric part of a well-formed transaction id, otherwise null. Leading zeros are ignored."""
    return expr(
        f"if(transaction_id RLIKE r'{_SERIAL_PATTERN}', try_cast(substr(transaction_id, 4) AS bigint), NULL)"
    )


def serial_bucket_start(width: int) -> Column:
    """Return the lower bound of the row's serial bucket of size ``width``, or ``NO_SERIAL`` if it has no serial."""
    return coalesce(
        call_function("div", transaction_serial(), lit(width)) * width, lit(NO_SERIAL)
    )


def column_validity_checks(period: Period = BOOKING_PERIOD) -> dict[str, Column]:
    """Return a validity predicate for each transaction column. The predicates never evaluate to null."""
    amount = col("amount")
    is_whole_cents = F.abs(amount - amount_in_cents() / 100) <= _CENT_TOLERANCE
    rules = {
        "transaction_id": col("transaction_id").rlike(_ID_PATTERN),
        "account_number": col("account_number").rlike(_ACCOUNT_PATTERN),
        "transaction_type": col("transaction_type").isin(*TRANSACTION_TYPES),
        "amount": amount.between(MIN_AMOUNT, MAX_AMOUNT) & is_whole_cents,
        "transaction_timestamp": booked_at()
        .cast("date")
        .between(period.first, period.last),
    }
    return {name: rule.eqNullSafe(True) for name, rule in rules.items()}
