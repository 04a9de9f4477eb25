"""Site health and load metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from twinsite.functions.times import seconds_between
from twinsite.operators.scans import Measure, ordered_scan
from twinsite.operators.skew import salted_join
from twinsite.operators.timelines import as_of_join, aggregate_episodes
from twinsite.plans.runs.ledger import (
    get_sync_jobs,
    summarize_task_attempts,
    get_timed_writes,
)
from twinsite.workspace import materialize

# Text shown on a storage service's status page while it rejects writes.
SAFE_MODE_NOTICE = "Safemode is on"

_SERVICE_KEYS = ("site_id", "service")
_PROBE_ORDER = ("probed_at", "probe_id")

# Sync preflight checks: check name -> (site ID column in the job config, required service).
_READINESS_CHECKS = {
    "source_compute": ("source_site_id", "compute"),
    "source_storage": ("source_site_id", "storage"),
    "target_storage": ("target_site_id", "storage"),
}


def classify_probe_health(probes: DataFrame) -> DataFrame:
    """Classify each probe's ``health`` as ``ready``, ``safe_mode`` or ``unreachable`` (no response)."""
    health_expr = f"""CASE WHEN response IS NULL THEN 'unreachable'
                      WHEN service = 'storage' AND contains(response, '{SAFE_MODE_NOTICE}') THEN 'safe_mode'
                      ELSE 'ready' END AS health"""
    return probes.selectExpr(*_SERVICE_KEYS, *_PROBE_ORDER, health_expr)


def check_readiness(
    requests: DataFrame, jobs: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return the health of each sync's required services as of the request time, and whether it may start.

    The check fails closed: a service that did not respond, or was never probed, is not ready.
    """
    stack_args = ", ".join(
        f"'{check}', {site_column}, '{service}'"
        for check, (site_column, service) in _READINESS_CHECKS.items()
    )
    checks = salted_join(requests, jobs, ["job_id"], "left").selectExpr(
        "request_id",
        "requested_at",
        f"stack({len(_READINESS_CHECKS)}, {stack_args}) AS (check_name, site_id, service)",
    )
    checks_with_probes = as_of_join(
        checks,
        classify_probe_health(probes),
        _SERVICE_KEYS,
        "requested_at",
        _PROBE_ORDER,
        "probe",
    )
    health_exprs = (
        f"coalesce(max(if(check_name = '{check}', probe.health, NULL)), 'unknown') AS {check}"
        for check in _READINESS_CHECKS
    )
    all_ready = " AND ".join(f"{check} = 'ready'" for check in _READINESS_CHECKS)
    return (
        checks_with_probes.groupBy("request_id")
        .agg(*map(expr, health_exprs))
        .selectExpr("*", f"{all_ready} AS may_start")
    )


def find_downtime_windows(probes: DataFrame) -> DataFrame:
    """Find each service's downtime windows, from the first unhealthy probe to the next healthy one."""
    windows = aggregate_episodes(
        classify_probe_health(probes).distinct(),
        _SERVICE_KEYS,
        _PROBE_ORDER,
        "health != 'ready'",
        F.min(struct(*_PROBE_ORDER)).alias("opening"),
        expr("count(*) AS bad_probes"),
        expr("count_if(health = 'unreachable') AS unreachable_probes"),
    )
    return windows.selectExpr(
        "opening.probe_id AS first_probe_id",
        *_SERVICE_KEYS,
        "opening.probed_at AS down_from",
        "ended_by.probed_at AS up_at",
        "bad_probes",
        "unreachable_probes",
    )


def compute_failure_rates_by_health(
    ledger: DataFrame, jobs: DataFrame, probes: DataFrame
) -> DataFrame:
    """Compute failure rates by target site, task and the ``storage_health`` last probed when the task ended.

    A high rate while storage is ``ready`` suggests a job problem; a high rate only in safe mode suggests a site problem.
    """
    terminal_events = (
        ledger.filter("state IN ('success', 'failed')")
        .select("event_id", "job_id", "task", "state", "ts")
        .distinct()
        .join(_get_target_sites(jobs), "job_id")
    )
    storage_probes = (
        classify_probe_health(probes).filter("service = 'storage'").drop("service")
    )
    return (
        as_of_join(
            materialize(terminal_events, "task-endings"),
            storage_probes,
            ["site_id"],
            "ts",
            _PROBE_ORDER,
            "probe",
        )
        .groupBy(
            "site_id",
            "task",
            expr("coalesce(probe.health, 'unknown') AS storage_health"),
        )
        .agg(
            expr("count(*) AS endings"), expr("count_if(state = 'failed') AS failures")
        )
        .selectExpr("*", "failures / endings AS failure_rate")
    )


def compute_daily_peak_writes(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute writes started, peak concurrency and the time the peak was first reached, per site and date.

    Uses a sweep line: each write emits +1 at its start and -1 at its end, so the running sum is the concurrency.
    """
    concurrency_deltas = (
        get_timed_writes(ledger)
        .join(_get_target_sites(jobs), "job_id")
        .selectExpr("site_id", "stack(2, started_at, 1, ended_at, -1) AS (at, step)")
        .groupBy("site_id", "at")
        .agg(expr("sum(step) AS step"), expr("count_if(step > 0) AS starts"))
    )
    return (
        ordered_scan(
            materialize(concurrency_deltas, "write-turns"),
            ["site_id"],
            ["at"],
            active=Measure("sum", "step"),
        )
        .filter("starts > 0")
        .groupBy("site_id", expr("date(at) AS write_date"))
        .agg(
            expr("sum(starts) AS started_writes"),
            expr("min(struct(-active AS calm, at)) AS peak"),
        )
        .selectExpr(
            "site_id",
            "write_date",
            "started_writes",
            "-peak.calm AS peak_writes",
            "peak.at AS peak_at",
        )
    )


def compute_daily_route_volumes(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute copies started, rows copied and transfer time in seconds, per site pair and date.

    A failed copy adds no rows but still occupies the link, so its duration counts. A copy with no end event is
    ``unfinished``, and one with no start event is attributed to its end date. Neither contributes a duration.
    """
    route_keys = ["source_site_id", "target_site_id"]
    duration_seconds = when(
        expr("started_at < ended_at"), seconds_between("started_at", "ended_at")
    ).otherwise(0)
    return (
        summarize_task_attempts(ledger.filter("task = 'write'"))
        .withColumn("copy_date", expr("date(coalesce(started_at, ended_at))"))
        .filter("copy_date IS NOT NULL")
        .join(get_sync_jobs(jobs).select("job_id", *route_keys).dropna(), "job_id")
        .groupBy(*route_keys, "copy_date")
        .agg(
            expr("count(*) AS copies"),
            expr(
                "count_if(ended_at IS NOT NULL AND succeeded_at IS NULL) AS failed_copies"
            ),
            expr("count_if(ended_at IS NULL) AS unfinished_copies"),
            expr(
                "sum(if(succeeded_at IS NOT NULL AND record_count > 0, record_count, 0)) AS copied_rows"
            ),
            F.sum(duration_seconds).cast("double").alias("busy_seconds"),
        )
    )


def _get_target_sites(jobs: DataFrame) -> DataFrame:
    return jobs.selectExpr("job_id", "target_site_id AS site_id").filter(
        "site_id IS NOT NULL"
    )
