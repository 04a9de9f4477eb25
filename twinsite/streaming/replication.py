"""Streaming jobs that replicate data to the secondary site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from twinsite.operators.changes import net_changes
from twinsite.operators.fingerprints import compute_fingerprint
from twinsite.operators.timelines import earliest_per_key
from twinsite.sources.datasets import read_dataset, verify_dataset
from twinsite.sources.tables import CHANGES_SCHEMA, TRANSACTIONS_SCHEMA
from twinsite.streaming.feeds import StreamingJob, append_to_dataset, read_file_stream
from twinsite.streaming.tables import COMPACTION_INTERVAL, StreamTable


class ContinuousSync(StreamingJob):
    """Appends each incoming transaction file to the replica exactly once, even across restarts."""

    def __init__(self, spark: SparkSession, inbox: str, root: str) -> None:
        super().__init__(spark, root, inbox)
        self.replica = f"{root}/replica"
        self._transactions = read_file_stream(spark, inbox, TRANSACTIONS_SCHEMA)
        self._checkpoint = f"{root}/progress"

    def writers(self) -> list[DataStreamWriter]:
        return [append_to_dataset(self._transactions, self.replica, self._checkpoint)]

    def result(self) -> DataFrame:
        return read_dataset(self.spark, self.replica)

    def validate(self, source_df: DataFrame) -> None:
        """Raise unless the replica's schema and rows match the source exactly. Call after the stream is drained."""
        verify_dataset(
            self.spark, self.replica, source_df.schema, compute_fingerprint(source_df)
        )


class ChangeMerge(StreamingJob):
    """Merges the change feed into a replica without letting late or duplicate changes overwrite newer ones.

    Streaming state holds the latest change per id, including tombstones. Each micro-batch therefore emits
    only the latest changes, and a stale update arriving after a delete cannot restore the row. While the stream
    runs, a batch's cost depends only on its own size. When it stops, the batches are compacted into one dataset.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        replica: str,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(spark, root, inbox, replica)
        self._feed = read_file_stream(spark, inbox, CHANGES_SCHEMA)
        self._table = StreamTable(spark, root, ["transaction_id"], replica, fold_every)

    def writers(self) -> list[DataStreamWriter]:
        return [self._table.follow(net_changes(self._feed, "change_id"))]

    def settle(self) -> None:
        self._table.settle()

    def result(self) -> DataFrame:
        return self._table.read()


class ChangeLog(StreamingJob):
    """Deduplicates an at-least-once change feed, keeping the earliest delivery of each change.

    ``dropDuplicates`` would keep whichever delivery is read first, which depends on file order.
    """

    def __init__(self, spark: SparkSession, inbox: str, root: str) -> None:
        super().__init__(spark, root, inbox)
        self._feed = read_file_stream(spark, inbox, CHANGES_SCHEMA)
        self._table = StreamTable(spark, root, ["change_id"])

    def writers(self) -> list[DataStreamWriter]:
        return [
            self._table.follow(
                earliest_per_key(self._feed, ["change_id"], ["received_at"])
            )
        ]

    def result(self) -> DataFrame:
        return self._table.read()
