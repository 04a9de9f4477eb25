"""Replay stored tables through a streaming job to test it, including checkpoint recovery, before deployment."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod
from pyspark.sql.streaming import StreamingQuery

from twinsite.concurrency import run_concurrently
from twinsite.errors import InvalidSetting
from twinsite.functions.values import content_hash
from twinsite.storage import StoragePath
from twinsite.streaming.feeds import StreamingJob
from twinsite.workspace import scratch_folder


def replay(
    job: StreamingJob, tables_by_inbox: Mapping[str, DataFrame], batches: int = 3
) -> None:
    """Deliver each table, unchanged, to its input directory in several batches.

    Rows are hash-partitioned into batches, so they arrive out of order, which is the worst case for
    a stream. The job is stopped after the first batch and must resume from its checkpoint.
    """
    if batches < 2:
        raise InvalidSetting(f"a restart needs at least two batches, not {batches}")
    staging_dirs = run_concurrently(
        job.spark,
        (partial(_stage_batches, df, batches) for df in tables_by_inbox.values()),
    )

    def deliver_batch(batch_index: int) -> None:
        for staging_dir, inbox in zip(staging_dirs, tables_by_inbox):
            (staging_dir / f"batch={batch_index}").move_to(
                StoragePath(job.spark, inbox) / f"delivery-{batch_index}"
            )

    deliver_batch(0)
    job.catch_up()
    deliver_batch(1)
    with job.running(processingTime="0 seconds") as queries:
        _drain(queries)
        for batch_index in range(2, batches):
            deliver_batch(batch_index)
            _drain(queries)
    job.settle()


def _drain(queries: list[StreamingQuery]) -> None:
    """Block until the queries have processed every input file that existed before the call."""
    for query in queries:
        # The first call can return early if a directory listing began before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def _stage_batches(rows: DataFrame, batches: int) -> StoragePath:
    """Write all batches to a staging directory in one pass, so that delivering one is a single rename."""
    spark = rows.sparkSession
    staging_dir = StoragePath(spark, scratch_folder(spark, "undelivered")) / "batches"
    batched_rows = rows.withColumn("batch", pmod(content_hash(rows.schema), batches))
    batched_rows.write.parquet(str(staging_dir), partitionBy="batch")
    for batch_index in range(batches):
        if not (partition_dir := staging_dir / f"batch={batch_index}").exists():
            rows.limit(0).write.parquet(str(partition_dir))
    return staging_dir
