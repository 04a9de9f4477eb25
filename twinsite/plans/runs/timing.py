"""Task duration statistics and detection of overlapping writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from twinsite.functions.times import seconds_between
from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.operators.timelines import overlap_join
from twinsite.plans.runs.ledger import (
    RUN_KEYS,
    get_sync_jobs,
    summarize_task_attempts,
    get_timed_writes,
)
from twinsite.workspace import materialize


def compute_duration_percentiles(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum duration of successful tasks, per site, kind and task.

    Spark's exact ``percentile`` collects a whole group in one task. To avoid that, this builds a frequency
    table of durations and picks the first duration whose cumulative count reaches the percentile's rank.
    """
    group_keys = ["target_site_id", "kind", "task"]
    frequencies = (
        summarize_task_attempts(ledger)
        .filter("started_at <= succeeded_at")
        .join(jobs.filter("target_site_id IS NOT NULL"), "job_id")
        .groupBy(
            *group_keys, seconds_between("started_at", "succeeded_at").alias("seconds")
        )
        .count()
    )
    cumulative_counts = ordered_scan(
        materialize(frequencies, "durations"),
        group_keys,
        ["seconds"],
        place=Measure("sum", "count"),
        places=Measure("sum", "count", Span.WHOLE),
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"double(min(if(place * 100 >= places * {percent}, seconds, NULL))) AS p{percent}_seconds"
        )

    return cumulative_counts.groupBy(*group_keys).agg(
        expr("sum(count) AS attempts"),
        percentile(50),
        percentile(95),
        expr("double(max(seconds)) AS max_seconds"),
    )


def find_dirty_reads(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find sync writes that overlapped a write by their upstream job and so may have read partial data."""
    writes = materialize(get_timed_writes(ledger), "writes")
    downstream_jobs = (
        get_sync_jobs(jobs)
        .filter("upstream_job_id != job_id")
        .select("job_id", "upstream_job_id")
    )
    upstream_writes = writes.toDF(
        "upstream_job_id",
        "upstream_date",
        "upstream_attempt",
        "upstream_start",
        "upstream_end",
    )
    overlaps = overlap_join(
        writes.join(downstream_jobs, "job_id"),
        upstream_writes,
        ["upstream_job_id"],
        ("started_at", "ended_at"),
        ("upstream_start", "upstream_end"),
    )
    return overlaps.select(
        *RUN_KEYS,
        "attempt",
        "upstream_job_id",
        "upstream_date",
        "upstream_attempt",
        "overlap_seconds",
    )
