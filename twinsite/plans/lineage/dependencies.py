"""Job dependency graph analysis: root jobs, failure blast radius and replication latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsite.functions.states import SYNC_TASKS
from twinsite.functions.times import seconds_between
from twinsite.operators.graphs import AncestorTraversal
from twinsite.operators.skew import salted_join
from twinsite.operators.timelines import latest_per_key
from twinsite.plans.runs.ledger import (
    EVENT_ORDER,
    RUN_KEYS,
    VALIDATION_SUCCEEDED,
    get_sync_jobs,
)
from twinsite.workspace import materialize


def find_dependency_roots(jobs: DataFrame) -> DataFrame:
    """Return each job's root job and dependency depth, which determines its run order.

    ``status`` is either ``rooted`` or the reason the job can never start: ``broken`` (its chain references
    an unknown job), ``in_cycle`` or ``behind_cycle`` (downstream of a cycle).
    """
    traversal = _traverse_upstream(jobs)
    return (
        traversal.ends()
        .join(traversal.cycles(), "node", "left")
        .selectExpr(
            "node AS job_id",
            """CASE WHEN cycle IS NOT NULL THEN 'in_cycle' WHEN root IS NULL THEN 'behind_cycle'
                    WHEN dangling THEN 'broken' ELSE 'rooted' END AS status""",
            "root AS root_job_id",
            "depth",
        )
    )


def compute_blast_radius(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """For each run whose own tasks failed, count the downstream jobs and how many lack a replica for that date.

    Every job is tagged with ``any`` and with each date it validated. Counting descendants per tag for all
    jobs at once gives the total and validated counts; the difference is the number of blocked jobs.
    """
    task_events = ledger.filter(f"task IN {SYNC_TASKS[1:]}").select(
        *RUN_KEYS, "task", *EVENT_ORDER, "state"
    )
    failed_runs = (
        latest_per_key(task_events, [*RUN_KEYS, "task"], EVENT_ORDER)
        .filter("state = 'failed'")
        .select(*RUN_KEYS)
        .distinct()
    )

    validation_tags = (
        ledger.filter(VALIDATION_SUCCEEDED)
        .selectExpr("job_id AS node", "string(logical_date) AS tag")
        .distinct()
    )
    tags = validation_tags.union(jobs.selectExpr("job_id", "'any'"))
    descendant_counts = materialize(
        _traverse_upstream(jobs).count_descendants(tags), "downstream"
    )
    total_counts = descendant_counts.filter("tag = 'any'").selectExpr(
        "node AS job_id", "descendants", "max_hops"
    )
    validated_counts = descendant_counts.filter("tag != 'any'").selectExpr(
        "node AS job_id",
        "try_cast(tag AS date) AS logical_date",
        "descendants AS served",
    )
    return (
        failed_runs.join(total_counts, "job_id", "left")
        .join(validated_counts, list(RUN_KEYS), "left")
        .selectExpr(
            *RUN_KEYS,
            "coalesce(descendants, 0) AS downstream_jobs",
            "coalesce(descendants, 0) - coalesce(served, 0) AS blocked_jobs",
            "int(coalesce(max_hops, 0)) AS max_hops",
        )
    )


def compute_latency_from_root(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the time from the root job's validation to each sync's, for every due date that the root validated.

    This is the end-to-end replication lag, including all waits and retries along the chain. It is null
    if the sync never validated that date, and negative if it was forced to run before its root.
    Chains that do not start at an ingest job have no ingested data and are excluded.
    """
    ingest_jobs = jobs.filter("kind = 'ingest'").selectExpr("job_id AS root")
    roots = salted_join(
        _traverse_upstream(jobs).ends().filter("depth > 0 AND NOT dangling"),
        ingest_jobs,
        ["root"],
    )
    sync_jobs = get_sync_jobs(jobs).join(
        roots.selectExpr("node AS job_id", "root AS root_job_id", "depth"), "job_id"
    )
    validated_runs = (
        ledger.filter(VALIDATION_SUCCEEDED)
        .groupBy(*RUN_KEYS)
        .agg(F.min("ts").alias("replicated_at"))
    )
    latency = (
        seconds_between("ingested_at", "replicated_at")
        .cast("double")
        .alias("latency_seconds")
    )
    return (
        salted_join(
            sync_jobs,
            validated_runs.toDF("root_job_id", "logical_date", "ingested_at"),
            ["root_job_id"],
        )
        .filter("logical_date >= start_date")
        .join(validated_runs, list(RUN_KEYS), "left")
        .select(
            *RUN_KEYS, "root_job_id", "depth", "ingested_at", "replicated_at", latency
        )
    )


def _traverse_upstream(jobs: DataFrame) -> AncestorTraversal:
    return AncestorTraversal(
        jobs.selectExpr("job_id AS node", "upstream_job_id AS parent")
    )
