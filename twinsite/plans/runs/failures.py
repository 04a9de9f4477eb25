"""Task failure causes and sync recovery times."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from twinsite.functions.times import seconds_between
from twinsite.operators.timelines import aggregate_episodes
from twinsite.plans.runs.ledger import EVENT_ORDER, VALIDATION_SUCCEEDED, get_sync_jobs


def normalize_message(message: Column | str) -> Column:
    """Return a message's first line, lowercased and with numbers masked as ``#``, to group similar failures."""
    first_line = trim(substring_index(message, "\n", 1))
    pattern = regexp_replace(
        translate(first_line, ascii_uppercase, ascii_lowercase), "[0-9]+", "#"
    )
    return when(first_line != "", pattern).otherwise("unknown")


def group_by_cause(ledger: DataFrame) -> DataFrame:
    """Return failure and job counts, time range and share of the task's failures per task and message pattern."""
    failures = ledger.filter("state = 'failed'").select(
        "event_id", "job_id", "task", "ts", normalize_message("message").alias("cause")
    )
    causes = (
        failures.distinct()
        .groupBy("task", "cause")
        .agg(
            expr("count(*) AS failures"),
            expr("count(DISTINCT job_id) AS jobs"),
            expr("min(ts) AS first_at"),
            expr("max(ts) AS last_at"),
        )
    )
    task_totals = failures.groupBy("task").agg(
        expr("count(DISTINCT event_id) AS task_failures")
    )
    return causes.join(task_totals, "task").selectExpr(
        *causes.columns, "failures / task_failures AS task_share"
    )


def find_outage_episodes(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Group each sync job's consecutive failures into outages, with the time until the next successful validation."""
    events = (
        ledger.filter(f"state = 'failed' OR ({VALIDATION_SUCCEEDED})")
        .select("job_id", *EVENT_ORDER, "task", "state")
        .distinct()
        .join(get_sync_jobs(jobs).select("job_id"), "job_id")
    )
    first_failure = F.min(struct(*EVENT_ORDER, "task")).alias("opening")
    outages = aggregate_episodes(
        events,
        ["job_id"],
        EVENT_ORDER,
        "state = 'failed'",
        first_failure,
        count("*").alias("failures"),
    )
    return outages.selectExpr(
        "opening.event_id AS first_event_id",
        "job_id",
        "opening.ts AS started_at",
        "opening.task AS first_task",
        "failures",
        "ended_by.ts AS recovered_at",
    ).withColumn(
        "recovery_seconds",
        floor(seconds_between("started_at", "recovered_at")).cast("bigint"),
    )
