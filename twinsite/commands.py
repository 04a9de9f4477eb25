"""Scheduler entry points that take plain settings and raise an error whenever a run must count as failed."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from twinsite.errors import InvalidSetting, NotReady, ValidationFailed, WriteRefused
from twinsite.jobs import (
    compaction,
    guard,
    incremental,
    ingest,
    publish,
    recovery,
    repair,
    salvage,
    sync,
)
from twinsite.jobs.daily import DailyPipeline, DayReport
from twinsite.operators.compare import compare_datasets
from twinsite.plans.reconciliation.ranges import (
    compare_day_manifests,
    write_day_manifest,
)
from twinsite.sources.datasets import DatasetStatus, get_dataset_status, read_dataset
from twinsite.sources.generator import generate_transactions
from twinsite.sources.journal import RunJournal
from twinsite.sources.versions import (
    Version,
    VersionedDataset,
    current_path,
    is_versioned,
)
from twinsite.streaming import monitors, replication, runs
from twinsite.streaming.feeds import run_job


def daily(
    spark: SparkSession,
    logical_date: date,
    primary: str,
    replica: str,
    journal: str,
    delivery: str | None = None,
    rows: int = 100,
    allow_empty: bool = False,
    staged: bool = False,
) -> DayReport:
    """Run or resume the daily pipeline for one logical date: ingest, validate, gate, sync, validate.

    The ingest loads the dataset at --delivery and is skipped if no data is there. Without that option it
    generates --rows transactions, seeded by the date. Neither site is modified if the input has a mismatched
    schema, or is empty and --allow-empty is not set. With --staged the replica is versioned.
    """
    pipeline = DailyPipeline(
        spark, primary, replica, journal, allow_empty=allow_empty, staged=staged
    )
    return _require_gate_passed(
        pipeline.run(
            logical_date, _load_daily_input(pipeline, logical_date, delivery, rows)
        )
    )


def daily_ingest(
    spark: SparkSession,
    logical_date: date,
    primary: str,
    replica: str,
    journal: str,
    delivery: str | None = None,
    rows: int = 100,
    allow_empty: bool = False,
) -> dict[str, Any]:
    """Run only the ingest stage of the daily pipeline, for schedules where ingest and sync are separate jobs."""
    pipeline = DailyPipeline(spark, primary, replica, journal, allow_empty=allow_empty)
    state = pipeline.ingest(
        logical_date, _load_daily_input(pipeline, logical_date, delivery, rows)
    )
    validation = RunJournal(
        spark, journal, pipeline.ingest_job_id, logical_date
    ).latest("validate")
    if state == "failed":
        raise ValidationFailed(
            f"the ingest of {logical_date} failed: {validation['message']}"
        )
    return {
        "logical_date": logical_date,
        "ingest_state": state,
        "ingest_count": validation.get("record_count"),
    }


def daily_sync(
    spark: SparkSession,
    logical_date: date,
    primary: str,
    replica: str,
    journal: str,
    staged: bool = False,
) -> DayReport:
    """Run only the sync stage of the daily pipeline, once that date's ingest has succeeded.

    While the ingest is pending, exit with code 75 so the scheduler retries. Fail after a ten-minute timeout.
    """
    return _require_gate_passed(
        DailyPipeline(spark, primary, replica, journal, staged=staged).sync(
            logical_date
        )
    )


def _load_daily_input(
    pipeline: DailyPipeline, logical_date: date, delivery: str | None, rows: int
) -> DataFrame | None:
    if delivery is None:
        return generate_transactions(pipeline.spark, rows, logical_date.toordinal())
    guard.check_no_overlap(pipeline.spark, pipeline.primary, delivery)
    guard.check_no_overlap(pipeline.spark, pipeline.replica, delivery)
    has_input = get_dataset_status(pipeline.spark, delivery) is DatasetStatus.PRESENT
    return read_dataset(pipeline.spark, delivery) if has_input else None


def _require_gate_passed(report: DayReport) -> DayReport:
    if report.decision == "wait":
        raise NotReady(f"the ingest of {report.logical_date} has not finished")
    if report.refusal:
        raise WriteRefused(
            report.refusal, f"the delivery of {report.logical_date} was not stored"
        )
    if report.decision != "proceed":
        raise WriteRefused(
            "gate_closed",
            f"the ingest of {report.logical_date} is {report.ingest_state or 'overdue'}",
        )
    return report


def sync_all(
    spark: SparkSession, sources: list[str], targets: list[str], at_once: int = 4
) -> DataFrame:
    """Copy each source to the target at the same list position. One failed source does not stop the rest."""
    if len(sources) != len(targets):
        raise InvalidSetting(
            f"there are {len(sources)} sources but {len(targets)} targets"
        )
    pairs = [
        sync.DatasetPair(source, source, target)
        for source, target in zip(sources, targets)
    ]
    report = sync.sync_datasets(spark, pairs, at_once)
    if failures := [
        f"{row.dataset} ({row.status})" for row in report.filter("NOT passed").collect()
    ]:
        raise ValidationFailed(
            f"{len(failures)} of {len(sources)} datasets were not copied: {', '.join(failures)}"
        )
    return report


def sync_staged(
    spark: SparkSession,
    source: str,
    replica: str,
    retain: int = 2,
    consistent: bool = False,
) -> dict[str, Any]:
    """Copy the source into a new version of a versioned replica, and publish it once it is validated.

    Use --consistent if an ingest may overwrite the source during the copy.
    """
    sync_fn = publish.sync_consistently if consistent else publish.sync_versioned
    dataset = VersionedDataset(spark, replica, retain)
    return _build_publish_summary(dataset, sync_fn(source, dataset))


def sync_new_ids(
    spark: SparkSession, source: str, target: str, retain: int = 2
) -> dict[str, Any]:
    """Append transactions whose id is missing from the target, as new files in a flat folder or as a new version."""
    guard.check_write(spark, target, source)
    if not is_versioned(spark, target):
        return asdict(incremental.append_new_ids(spark, source, target))
    dataset = VersionedDataset(spark, target, retain)
    return _build_publish_summary(dataset, incremental.publish_new_ids(source, dataset))


def _build_publish_summary(
    dataset: VersionedDataset, version: Version
) -> dict[str, Any]:
    """Return the new version's metadata and the size in bytes of each expired folder awaiting external cleanup."""
    return {**asdict(version), "unused_bytes": dataset.unused_bytes()}


def merge_changes(
    spark: SparkSession, replica: str, changes: str, retain: int = 2
) -> dict[str, Any]:
    """Apply a stored change feed to a versioned replica."""
    guard.check_write(spark, replica, changes)
    dataset = VersionedDataset(spark, replica, retain)
    return _build_publish_summary(
        dataset, incremental.merge_changes(dataset, read_dataset(spark, changes))
    )


def compact(
    spark: SparkSession,
    replica: str,
    retain: int = 2,
    file_bytes: int = compaction.FILE_BYTES,
) -> DataFrame:
    """Compact a versioned replica into fewer, larger files."""
    return compaction.compact(VersionedDataset(spark, replica, retain), file_bytes)


def roll_back(spark: SparkSession, replica: str) -> Version:
    """Roll back a versioned replica to its previous version."""
    return VersionedDataset(spark, replica).roll_back()


def scrub(spark: SparkSession, replica: str) -> dict[str, Any]:
    """Re-read a versioned replica, and fail if any version has been corrupted since it was published."""
    dataset = VersionedDataset(spark, replica)
    return {"current": dataset.version().number, "sound_versions": dataset.scrub()}


def adopt(
    spark: SparkSession, dataset: str, replica: str, retain: int = 2
) -> dict[str, Any]:
    """Register an existing unversioned dataset as the current version of a versioned replica, without copying it."""
    guard.check_write(spark, replica, dataset)
    versioned = VersionedDataset(spark, replica, retain)
    return _build_publish_summary(versioned, versioned.adopt(dataset))


def versions(spark: SparkSession, replica: str) -> dict[str, Any]:
    """List a versioned replica's versions and the folders that no version references."""
    dataset = VersionedDataset(spark, replica)
    return {
        "current": dataset.version().number,
        "versions": [asdict(version) for version in dataset.versions()],
        "unused_folders": dataset.unused_folders(),
    }


def validate(spark: SparkSession, source: str, target: str) -> dict[str, Any]:
    """Compare two datasets, versioned or not, and fail unless their schemas and rows match exactly."""
    datasets = (
        read_dataset(spark, current_path(spark, path)) for path in (source, target)
    )
    report = compare_datasets(*datasets).first().asDict()
    if not report["passed"]:
        raise ValidationFailed(f"{target} differs from {source}: {report}")
    return report


def day_manifest(spark: SparkSession, dataset: str, manifest: str) -> None:
    """Write a manifest of one site's transactions, with the row count and fingerprint per booking day."""
    guard.check_new_target(spark, manifest, dataset)
    write_day_manifest(read_dataset(spark, dataset), manifest)


def compare_manifests(
    spark: SparkSession, source_manifest: str, target_manifest: str
) -> DataFrame:
    """Compare two sites' day manifests, and fail unless every day matches."""
    comparison = compare_day_manifests(spark, source_manifest, target_manifest)
    mismatch_count, earliest_day = (
        comparison.filter("NOT matches")
        .selectExpr("count(*)", "min(booking_day)")
        .first()
    )
    if mismatch_count:
        raise ValidationFailed(
            f"the sites differ on {mismatch_count} booking days, first on {earliest_day}"
        )
    return comparison


def range_manifest(spark: SparkSession, replica: str, manifest: str) -> None:
    """Write the range fingerprints used to build a patch for a versioned replica. Run at the secondary site."""
    repair.write_range_manifest(VersionedDataset(spark, replica), manifest)


def apply_patch(
    spark: SparkSession, replica: str, patch: str, retain: int = 2
) -> dict[str, Any]:
    """Repair a versioned replica by applying a patch. Run at the secondary site."""
    dataset = VersionedDataset(spark, replica, retain)
    return _build_publish_summary(dataset, repair.apply_patch(dataset, patch))


def stream_sync(
    spark: SparkSession, inbox: str, root: str, once: bool = False
) -> DataFrame:
    """Copy each incoming transaction file to <root>/replica exactly once."""
    return run_job(replication.ContinuousSync(spark, inbox, root), once)


def stream_merge(
    spark: SparkSession, inbox: str, root: str, replica: str, once: bool = False
) -> DataFrame:
    """Merge incoming changes into a table under <root>, initialized from the dataset at --replica."""
    return run_job(replication.ChangeMerge(spark, inbox, root, replica), once)


def stream_dedup(
    spark: SparkSession, inbox: str, root: str, once: bool = False
) -> DataFrame:
    """Maintain a deduplicated log of incoming changes."""
    return run_job(replication.ChangeLog(spark, inbox, root), once)


def stream_totals(
    spark: SparkSession, inbox: str, root: str, once: bool = False
) -> DataFrame:
    """Maintain hourly control totals of incoming transactions."""
    return run_job(monitors.IngestTotals(spark, inbox, root), once)


def stream_lag(
    spark: SparkSession, inbox: str, root: str, once: bool = False
) -> DataFrame:
    """Track the replication lag of incoming changes over sliding windows."""
    return run_job(monitors.ReplicationLag(spark, inbox, root), once)


def stream_unmatched(
    spark: SparkSession,
    primary_inbox: str,
    replica_inbox: str,
    root: str,
    once: bool = False,
) -> DataFrame:
    """Track transaction ids that are present at only one site."""
    return run_job(
        monitors.UnmatchedIds(spark, primary_inbox, replica_inbox, root), once
    )


def stream_gate(
    spark: SparkSession,
    requests_inbox: str,
    ledger_inbox: str,
    root: str,
    job_configs: str,
    once: bool = False,
) -> DataFrame:
    """Maintain an upstream gate decision for each incoming sync request."""
    return run_job(
        runs.UpstreamGate(
            spark, requests_inbox, ledger_inbox, root, read_dataset(spark, job_configs)
        ),
        once,
    )


def stream_stalled(
    spark: SparkSession,
    inbox: str,
    root: str,
    limit_seconds: int = 3600,
    once: bool = False,
) -> DataFrame:
    """Record an alert for each task that exceeds the time limit."""
    return run_job(runs.StalledTasks(spark, inbox, root, limit_seconds), once)


COMMANDS = {
    "ingest": ingest.ingest_generated,
    "ingest-raw": ingest.ingest_validated,
    "plan": guard.plan_sync,
    "sync": sync.sync_between_sites,
    "sync-path": sync.sync_dataset,
    "sync-all": sync_all,
    "sync-staged": sync_staged,
    "sync-new-ids": sync_new_ids,
    "sync-days": incremental.rewrite_changed_days,
    "daily": daily,
    "daily-ingest": daily_ingest,
    "daily-sync": daily_sync,
    "validate": validate,
    "day-manifest": day_manifest,
    "compare-manifests": compare_manifests,
    "range-manifest": range_manifest,
    "make-patch": repair.write_patch,
    "apply-patch": apply_patch,
    "merge-changes": merge_changes,
    "compact": compact,
    "adopt": adopt,
    "versions": versions,
    "scrub": scrub,
    "roll-back": roll_back,
    "restore": recovery.restore_primary,
    "fail-back": recovery.fail_back,
    "salvage": salvage.salvage_dataset,
    "stream-sync": stream_sync,
    "stream-merge": stream_merge,
    "stream-dedup": stream_dedup,
    "stream-totals": stream_totals,
    "stream-lag": stream_lag,
    "stream-unmatched": stream_unmatched,
    "stream-gate": stream_gate,
    "stream-stalled": stream_stalled,
}
