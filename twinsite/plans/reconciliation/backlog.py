"""Replication backlog over time: the changes that a failover at any given minute would have lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from twinsite.functions.times import (
    EPOCH,
    timestamp_literal,
    add_seconds,
    seconds_between,
)
from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.operators.timelines import earliest_per_key
from twinsite.workspace import materialize

_MINUTES_PER_DAY = 1440


def compute_backlog_by_minute(change_feed: DataFrame) -> DataFrame:
    """Return the pending change count and oldest pending commit time for each whole minute with a backlog.

    A change is pending from commit until first receipt. Instead of exploding it into one row per minute,
    emit +1 at the start of that interval and -1 at the end, then take a running sum of the deltas. The oldest
    pending commit is the minimum over all intervals that end later, as those yet to start cannot be older.
    """
    change_times = change_feed.select("change_id", "received_at", "committed_at")
    first_deliveries = earliest_per_key(change_times, ["change_id"], ["received_at"])
    pending_intervals = first_deliveries.select(
        _ceil_to_minute("committed_at").alias("opens"),
        _ceil_to_minute("received_at").alias("closes"),
        "committed_at",
    ).filter("opens < closes")
    deltas = (
        pending_intervals.selectExpr(
            "stack(2, opens, 1, NULL, closes, -1, committed_at) AS (minute, step, closing_commit)"
        )
        .groupBy("minute")
        .agg(
            F.sum("step").alias("step"), F.min("closing_commit").alias("closing_commit")
        )
    )
    backlog_intervals = ordered_scan(
        materialize(deltas, "backlog-turns"),
        [],
        ["minute"],
        pending_changes=Measure("sum", "step"),
        oldest_committed_at=Measure("min", "closing_commit", Span.AFTER),
        next_turn=Measure("min", "minute", Span.AFTER),
    ).filter("pending_changes > 0")
    # Explode by day first, so that a change that is years late does not produce one huge array of minutes.
    days = backlog_intervals.selectExpr(
        "*",
        f"explode(sequence(minute, next_turn - 1, {_MINUTES_PER_DAY}L)) AS day_start",
    )
    day_end = f"least(day_start + {_MINUTES_PER_DAY}, next_turn) - 1"
    minutes = days.selectExpr("*", f"explode(sequence(day_start, {day_end})) AS at")
    return minutes.select(
        add_seconds(timestamp_literal(EPOCH), col("at") * 60).alias("moment"),
        "pending_changes",
        "oldest_committed_at",
    )


def _ceil_to_minute(timestamp_col: str) -> Column:
    """Round a timestamp up to a whole minute, expressed as minutes since the epoch."""
    return ceil(seconds_between(timestamp_literal(EPOCH), timestamp_col) / 60).cast(
        "bigint"
    )
