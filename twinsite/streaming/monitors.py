"""Streaming jobs that monitor replication: ingest totals, lag and unmatched ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, lit, window
from pyspark.sql.streaming import DataStreamWriter

from twinsite.functions.times import seconds_between
from twinsite.functions.transactions import (
    booked_at,
    booking_hour,
    amount_in_cents,
    type_group,
)
from twinsite.operators.changes import REMOVED
from twinsite.operators.compare import union_sides, side_counts
from twinsite.operators.skew import get_shuffle_partitions
from twinsite.sources.tables import CHANGES_SCHEMA, TRANSACTIONS_SCHEMA
from twinsite.streaming.feeds import StreamingJob, append_to_dataset, read_file_stream
from twinsite.streaming.tables import StreamTable

_READERS_PER_STATE_STORE = 4


class _WindowedAggregationJob(StreamingJob):
    """Base class for jobs whose state is a few aggregates per time window, regardless of input volume.

    This state fits on the heap, and rows are partially aggregated before they reach it. Every state store
    writes its own files in every micro-batch, so several read tasks share one store.
    """

    def state_settings(self) -> dict[str, str]:
        num_state_stores = math.ceil(
            get_shuffle_partitions(self.spark) / _READERS_PER_STATE_STORE
        )
        return {"spark.sql.shuffle.partitions": str(num_state_stores)}


class IngestTotals(_WindowedAggregationJob):
    """Aggregates hourly transaction counts and cents by type. Rows with unparseable timestamps go to ``quarantine``."""

    def __init__(self, spark: SparkSession, inbox: str, root: str) -> None:
        super().__init__(spark, root, inbox)
        self.quarantine = f"{root}/quarantine"
        self._transactions = read_file_stream(spark, inbox, TRANSACTIONS_SCHEMA)
        self._table = StreamTable(
            spark, f"{root}/totals", ["booking_hour", "type_group"]
        )

    def writers(self) -> list[DataStreamWriter]:
        has_valid_time = booked_at().isNotNull()
        totals = (
            self._transactions.filter(has_valid_time)
            .groupBy(
                booking_hour().alias("booking_hour"), type_group().alias("type_group")
            )
            .agg(
                count("*").alias("row_count"),
                F.sum(amount_in_cents()).alias("total_cents"),
            )
        )
        rejects = self._transactions.filter(~has_valid_time)
        return [
            self._table.follow(totals),
            append_to_dataset(rejects, self.quarantine, f"{self.quarantine}-progress"),
        ]

    def result(self) -> DataFrame:
        return self._table.read()


class ReplicationLag(_WindowedAggregationJob):
    """Measures lag from commit at the primary site to receipt at the secondary, over sliding windows of commit time."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        window_duration: str = "10 minutes",
        slide_duration: str = "5 minutes",
        lag_threshold_seconds: int = 600,
    ) -> None:
        super().__init__(spark, root, inbox)
        self._feed = read_file_stream(spark, inbox, CHANGES_SCHEMA)
        self._table = StreamTable(spark, root, ["window_start"])
        self._window = window_duration
        self._slide = slide_duration
        self._slow_seconds = lag_threshold_seconds

    def writers(self) -> list[DataStreamWriter]:
        # Clamp to zero, as clock skew can put a receipt before its commit. Decimal sums are exact in any order.
        lag = greatest(seconds_between("committed_at", "received_at"), lit(0))
        lag_stats = self._feed.groupBy(
            window("committed_at", self._window, self._slide)
        ).agg(
            count("*").alias("deliveries"),
            (F.sum(lag).cast("double") / count("*")).alias("mean_lag_seconds"),
            F.max(lag).cast("double").alias("max_lag_seconds"),
            count_if(lag > self._slow_seconds).alias("slow_deliveries"),
        )
        return [
            self._table.follow(
                lag_stats.selectExpr(
                    "window.start AS window_start", "* EXCEPT (window)"
                )
            )
        ]

    def result(self) -> DataFrame:
        return self._table.read()


class UnmatchedIds(StreamingJob):
    """Tracks the transaction ids seen at only one site so far.

    Uses two counts per id instead of a stream-stream join, which would buffer every row in state and
    need a watermark to emit unmatched rows. A matched id stays in state, so it is never reported again.
    """

    def __init__(
        self, spark: SparkSession, primary_inbox: str, replica_inbox: str, root: str
    ) -> None:
        super().__init__(spark, root, primary_inbox, replica_inbox)
        self._sites = [
            read_file_stream(spark, inbox, TRANSACTIONS_SCHEMA)
            for inbox in (primary_inbox, replica_inbox)
        ]
        self._table = StreamTable(spark, root, ["transaction_id"])

    def writers(self) -> list[DataStreamWriter]:
        counts = union_sides(*self._sites).groupBy("transaction_id").agg(*side_counts())
        updates = counts.selectExpr(
            "transaction_id",
            "if(source_rows > 0, 'primary', 'replica') AS only_in",
            "source_rows + target_rows AS row_count",
            f"source_rows > 0 AND target_rows > 0 AS {REMOVED}",
        )
        return [self._table.follow(updates)]

    def result(self) -> DataFrame:
        return self._table.read()
