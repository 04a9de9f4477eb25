from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import NAN, frame
from twinsite.errors import InvalidSetting
from twinsite.functions import paths
from twinsite.functions.times import (
    Period,
    timestamp_literal,
    add_seconds,
    seconds_between,
)
from twinsite.functions.transactions import (
    booked_at,
    booking_day,
    booking_hour,
    amount_in_cents,
    transaction_serial,
)


def evaluate(spark, schema, values, *expressions):
    rows = (
        frame(spark, schema, [(value,) for value in values])
        .select(*expressions)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    # Nonexistent and deliberately malformed timestamps.
    malformed = [
        "2025-02-29 00:00:00",
        "2025-06-01 24:00:00",
        "2025-06-01T00:00:00",
        "2025-06-01 00:00:00\n",
    ]
    malformed += [
        "2025-6-1 00:00:00",
        "２０２５-06-01 00:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    results = evaluate(
        spark,
        "transaction_timestamp string",
        malformed,
        booked_at(),
        booking_hour(),
        booking_day(),
    )
    assert set(results) == {(None, None, "undated")}


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    seconds_since_midnight = seconds_between(
        timestamp_literal(date(2025, 3, 9)), booked_at()
    )
    expressions = booking_hour(), add_seconds(booked_at(), 60), seconds_since_midnight
    (result,) = evaluate(
        spark, "transaction_timestamp string", ["2025-03-09 02:30:00"], *expressions
    )
    assert result == (
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 2, 31),
        Decimal(9000),
    )


def test_amount_in_cents_rounds_half_away_from_zero_and_zeroes_invalid_amounts(spark):
    expected = {0.125: 13, -0.125: -13, 0.124: 12, 19.99: 1999, 1e12: 10**14}
    expected |= dict.fromkeys([1.1e12, float("-inf"), NAN, None], 0)
    assert evaluate(spark, "amount double", expected, amount_in_cents()) == list(
        expected.values()
    )


def test_transaction_serial_requires_four_to_eighteen_ascii_digits(spark):
    expected = {"TXN0001": 1, "TXN000010000": 10_000, "TXN" + "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(
        ["TXN001", "TXN" + "9" * 19, "txn0001", "TXN0001\n", "TXN０００１"]
    )
    assert evaluate(
        spark, "transaction_id string", expected, transaction_serial()
    ) == list(expected.values())


def test_path_functions_operate_on_normalized_segments(spark):
    normalized = paths.normalize_path("path")
    expressions = (
        normalized,
        paths.path_depth(normalized),
        paths.parent_path(normalized),
        paths.is_strict_subpath(normalized, lit("/a/b")),
    )
    assert evaluate(
        spark,
        "path string",
        ["a//b/ é/", "/a/b_copy", "/a/b", "//", None],
        *expressions,
    ) == [
        ("/a/b/ é", 3, "/a/b", True),
        ("/a/b_copy", 2, "/a", False),
        ("/a/b", 2, "/a", False),
        ("", 0, "", False),
        (None, None, None, None),
    ]


def test_period_is_inclusive_and_rejects_end_before_start():
    assert Period.parse("2025-06-01/2025-06-13").days == 13
    with pytest.raises(InvalidSetting):
        Period(date(2025, 6, 2), date(2025, 6, 1))
