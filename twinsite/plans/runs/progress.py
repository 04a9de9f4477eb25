"""Reports on incomplete runs, missed runs, record count mismatches and replica staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    unix_date,
)

from twinsite.functions.states import SYNC_TASKS
from twinsite.functions.times import Period, seconds_between
from twinsite.operators.skew import salted_join
from twinsite.plans.runs.ledger import (
    RUN_KEYS,
    VALIDATION_SUCCEEDED,
    get_logged_counts,
    get_sync_jobs,
)
from twinsite.workspace import materialize

SYNC_INTERVAL_SECONDS = 86_400


def find_resume_points(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each incomplete run with the first required task whose latest state is not success."""
    latest_state_exprs = (
        f"max(if(task = '{task}', struct(ts, event_id, state), NULL)).state AS {task}"
        for task in SYNC_TASKS
    )
    runs = ledger.groupBy(*RUN_KEYS).agg(
        *map(expr, latest_state_exprs),
        expr("max(attempt) + 1 AS next_attempt"),
        expr("max(ts) AS last_event_at"),
    )
    required_when = {task: "true" for task in SYNC_TASKS} | {
        SYNC_TASKS[0]: "kind = 'sync'"
    }
    resume_cases = " ".join(
        f"WHEN {required_when[task]} AND NOT {task} <=> 'success' THEN struct('{task}' AS resume_task, {task} AS state)"
        for task in SYNC_TASKS
    )
    return (
        runs.join(jobs.select("job_id", "kind"), "job_id")
        .withColumn("resume", expr(f"CASE {resume_cases} END"))
        .filter("resume IS NOT NULL")
        .select(*RUN_KEYS, "resume.*", "next_attempt", "last_event_at")
    )


def compare_logged_counts(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compare each sync's logged record count with its upstream job's count for the same logical date."""
    counts = materialize(get_logged_counts(ledger), "logged-counts")
    target_counts = counts.join(
        get_sync_jobs(jobs).select("job_id", "upstream_job_id"), "job_id"
    )
    source_counts = counts.selectExpr(
        "job_id AS upstream_job_id", "logical_date", "record_count AS source_count"
    )
    return salted_join(
        target_counts, source_counts, ["upstream_job_id", "logical_date"], "left"
    ).selectExpr(
        *RUN_KEYS,
        "source_count",
        "record_count AS target_count",
        """CASE WHEN record_count = source_count THEN 'equal' WHEN record_count < source_count THEN 'short'
                WHEN record_count > source_count THEN 'surplus' ELSE 'unknown' END AS verdict""",
    )


def find_missed_date_ranges(
    jobs: DataFrame, ledger: DataFrame, period: Period
) -> DataFrame:
    """Find the date ranges within the period in which a job was scheduled but logged no events.

    Ranges are the gaps between run dates, with a sentinel date added just outside each end of the
    schedule. Runs are first deduplicated to one row per job and day, so window partitions stay small.
    """
    scheduled_jobs = jobs.filter(col("start_date") <= period.last).select(
        "job_id", (greatest("start_date", lit(period.first)) - 1).alias("eve")
    )
    runs = (
        ledger.filter(col("logical_date").between(period.first, period.last))
        .select(*RUN_KEYS)
        .distinct()
    )
    sentinel_dates = scheduled_jobs.select(
        "job_id", explode(array("eve", lit(period.last) + 1))
    )
    run_dates = (
        runs.join(scheduled_jobs, "job_id")
        .filter("logical_date > eve")
        .select(*RUN_KEYS)
        .union(sentinel_dates)
    )
    gaps = run_dates.select(
        "job_id",
        (col("logical_date") + 1).alias("first_date"),
        (
            lead("logical_date").over(
                Window.partitionBy("job_id").orderBy("logical_date")
            )
            - 1
        ).alias("last_date"),
    )
    return gaps.filter("first_date <= last_date").select(
        "*",
        expr("datediff(last_date, first_date) + 1 AS missed_days"),
        (col("last_date") == period.last).alias("ongoing"),
    )


def compute_daily_staleness(
    jobs: DataFrame,
    ledger: DataFrame,
    period: Period,
    limit_seconds: int = SYNC_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute the time since each sync's last successful validation, as of the end of each scheduled day.

    Validations are first aggregated to one row per job and day, with those before the period clamped to
    its first day, so each window partition of the running maximum has at most one row per day of the period.
    """
    first_due_date = greatest("start_date", lit(period.first))
    calendar = (
        get_sync_jobs(jobs)
        .filter(col("start_date") <= period.last)
        .select(
            "job_id",
            explode(
                sequence(unix_date(first_due_date), unix_date(lit(period.last)))
            ).alias("day"),
        )
        .selectExpr("job_id", "date_from_unix_date(day) AS report_date", "true AS due")
    )
    validations = ledger.filter(VALIDATION_SUCCEEDED).select(
        "job_id",
        greatest(col("ts").cast("date"), lit(period.first)).alias("report_date"),
        "ts",
    )
    daily_status = (
        calendar.unionByName(
            validations.filter(col("report_date") <= period.last),
            allowMissingColumns=True,
        )
        .groupBy("job_id", "report_date")
        .agg(F.max("ts").alias("ts"), F.max("due").alias("due"))
        .withColumn(
            "last_good_at",
            F.max("ts").over(Window.partitionBy("job_id").orderBy("report_date")),
        )
        .filter("due")
    )
    stale_seconds = floor(
        seconds_between("last_good_at", expr("cast(report_date + 1 AS timestamp_ntz)"))
    ).cast("bigint")
    return daily_status.select(
        "job_id", "report_date", "last_good_at", stale_seconds.alias("stale_seconds")
    ).selectExpr("*", f"coalesce(stale_seconds > {limit_seconds:d}, true) AS breach")
