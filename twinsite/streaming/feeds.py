"""File stream sources, sinks and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from twinsite.jobs.guard import check_no_overlap
from twinsite.operators.skew import get_shuffle_partitions
from twinsite.storage import run_scope

# How often a long-running job polls its input directories.
POLL_INTERVAL = "30 seconds"

_BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Held while a job overrides the session config, so jobs started from other threads do not inherit its settings.
_STREAM_START_LOCK = Lock()


class StreamingJob(ABC):
    """Base class for jobs that store output and checkpoints under ``root``, which must not overlap ``inputs``."""

    def __init__(self, spark: SparkSession, root: str, *inputs: str) -> None:
        check_no_overlap(spark, root, *inputs)
        self.spark = spark

    @abstractmethod
    def writers(self) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not started."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output the job has written so far."""

    def settle(self) -> None:
        """Finalize the output after the queries have stopped. No-op by default."""

    def state_settings(self) -> dict[str, str]:
        """Return the Spark settings for the job's state store.

        Defaults to RocksDB, because per-id state that never expires belongs on disk rather than on the
        heap. Settings already configured in the session take precedence.
        """
        return {
            name: value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }

    @contextmanager
    def running(self, **trigger: Any) -> Iterator[list[StreamingQuery]]:
        """Start the queries with the given trigger, resuming from any checkpoints, and stop them on exit."""
        with ExitStack() as stack:
            queries = []
            with _STREAM_START_LOCK, _session_settings(
                self.spark, self.state_settings()
            ):
                for writer in self.writers():
                    queries.append(writer.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            yield queries

    def catch_up(self) -> None:
        """Process all currently available input files, then stop."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def keep_up(self) -> None:
        """Process files as they arrive, until one of the job's queries fails or is stopped."""
        with self.running(processingTime=POLL_INTERVAL) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                pass


def run_job(job: StreamingJob, once: bool = False) -> DataFrame:
    """Run a job until it is stopped and return its result. With ``once``, stop after the available input."""
    if once:
        job.catch_up()
    else:
        job.keep_up()
    job.settle()
    return job.result()


def read_file_stream(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``inbox`` recursively with an explicit schema, reading each file once.

    A large backlog is split into micro-batches sized to fit the session's shuffle partitions.
    """
    batch_bytes = _BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(inbox)


def append_to_dataset(
    stream_df: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append a stream to a Parquet dataset. The sink's commit log guarantees exactly-once writes."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )


def for_each_batch(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch's new or updated rows. A batch may be replayed after a crash."""
    writer = stream_df.writeStream.foreachBatch(run_scope()(handler))
    return writer.outputMode("update").option("checkpointLocation", checkpoint)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in this context keeps its own copy of them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
