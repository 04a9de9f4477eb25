"""Tests for reports on small inputs, with expected results calculated by hand rather than with SQL."""

from __future__ import annotations

from datetime import timedelta

from tests.support import (
    NOON,
    to_multiset,
    booking,
    make_change_row,
    make_changes_df,
    frame,
    make_transactions_df,
)
from twinsite.plans.files.integrity import find_corrupted_files, detect_file_changes
from twinsite.plans.files.settings import count_target_conflicts
from twinsite.plans.lineage.copies import (
    estimate_recovery_times,
    find_recovery_replicas,
)
from twinsite.plans.lineage.dependencies import compute_latency_from_root
from twinsite.plans.reconciliation.records import classify_drift
from twinsite.plans.runs.gates import decide_as_of, compute_polling_waits
from twinsite.plans.runs.sites import (
    compute_daily_route_volumes,
    compute_failure_rates_by_health,
)
from twinsite.sources import tables

DAY = NOON.date()


def after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def ingest(job_id, site_id=1, path="/a"):
    return job_id, "ingest", None, None, None, site_id, path, DAY


def sync(job_id, upstream_job_id=None, source=(1, "/a"), target=(2, "/a")):
    return job_id, "sync", upstream_job_id, *source, *target, DAY


def make_jobs_df(spark, *rows):
    return frame(spark, tables.JOB_CONFIGS_SCHEMA, rows)


def make_ledger_df(spark, task, *events):
    """Build a task's ledger from (job id, attempt, state, seconds after noon, row count), duplicating each event."""
    rows = [
        (
            event_id,
            job_id,
            DAY,
            task,
            attempt,
            state,
            after_noon(seconds),
            row_count,
            None,
        )
        for event_id, (job_id, attempt, state, seconds, row_count) in enumerate(events)
    ]
    return frame(spark, tables.RUN_LEDGER_SCHEMA, rows * 2)


def make_file_listing_df(spark, *files):
    """Build a listing of 100-byte files from (site id, path, row count, seconds after noon) tuples."""
    rows = [
        (n, site_id, path, False, 100, after_noon(seconds), row_count, None)
        for n, (site_id, path, row_count, seconds) in enumerate(files)
    ]
    return frame(spark, tables.FILE_LISTING_SCHEMA, rows)


def test_recovery_uses_only_valid_replicas_of_same_dataset(spark):
    shared_target_jobs = [
        ingest(1),
        ingest(2, 2, "/b"),
        sync(3, 1, (1, "/a"), (3, "/x")),
        sync(4, 2, (2, "/b"), (3, "/x")),
    ]
    chained_jobs = [
        ingest(5, 1, "/c"),
        sync(6, 5, (1, "/c"), (2, "/c")),
        sync(7, 6, (2, "/c"), (3, "/c")),
    ]
    empty_replica_jobs = [ingest(8, 1, "/d"), sync(9, 8, (1, "/d"), (2, "/d"))]
    files = [
        (1, "/a/f", 5, 0),
        (2, "/b/f", 6, 0),
        (3, "/x/f", 6, 9),
        (1, "/d/f", 8, 0),
        (2, "/d/f", 0, 9),
    ]
    files += [(1, "/c/f", 7, 0), (2, "/c/f", 0, 9), (3, "/c/f", 7, 5)]
    replicas_df = find_recovery_replicas(
        make_jobs_df(spark, *shared_target_jobs, *chained_jobs, *empty_replica_jobs),
        make_file_listing_df(spark, *files),
    )
    assert to_multiset(
        replicas_df.select("site_id", "path", "spare_site_id", "spare_path")
    ) == to_multiset(
        [
            *(
                (site_id, path, None, None)
                for site_id, path in [(1, "/a"), (2, "/b"), (3, "/x"), (1, "/d")]
            ),
            *[
                (1, "/c", 3, "/c"),
                (2, "/c", 3, "/c"),
                (3, "/c", 1, "/c"),
                (2, "/d", 1, "/d"),
            ],
        ]
    )
    recovery_times_df = estimate_recovery_times(
        replicas_df,
        frame(spark, tables.SITE_LINKS_SCHEMA, [(1, 1, 2, 50), (2, 3, 1, 10)]),
    )
    unrecoverable = [(1, None, 2, None, None)]
    linked = [(1, 3, 1, 100, 10.0), (2, 1, 1, 100, 2.0)]
    unlinked = [(2, 3, 1, 100, None), (3, 1, 1, 100, None)]
    assert to_multiset(
        recovery_times_df.filter("spare_site_id IS NOT NULL OR site_id = 1")
    ) == to_multiset(unrecoverable + linked + unlinked)


def test_route_volumes_include_attempts_missing_start_or_end_event(spark):
    failed = [(2, 1, "running", 0, None), (2, 1, "failed", 5, None)]
    stalled = [(2, 2, "running", 10, None)]
    succeeded = [(2, 3, "running", 20, None), (2, 3, "success", 50, 7)]
    missing_start = [(2, 4, "success", 90, 100)]
    writes_df = make_ledger_df(
        spark,
        "write",
        *failed,
        *stalled,
        *succeeded,
        *missing_start,
        (2, 5, "upstream_failed", 99, None),
    )
    assert to_multiset(
        compute_daily_route_volumes(writes_df, make_jobs_df(spark, sync(2)))
    ) == to_multiset([(1, 2, DAY, 4, 1, 1, 107, 35.0)])


def test_latency_is_measured_only_from_root_ingest_jobs(spark):
    configs_df = make_jobs_df(
        spark, ingest(1), sync(2, 1), sync(3, 2), sync(4), sync(5, 4)
    )
    validations_df = make_ledger_df(
        spark,
        "validate",
        *((job_id, 1, "success", 30 * job_id, None) for job_id in (1, 2, 4, 5)),
    )
    expected = [
        (2, DAY, 1, 1, after_noon(30), after_noon(60), 30.0),
        (3, DAY, 1, 2, after_noon(30), None, None),
    ]
    assert to_multiset(
        compute_latency_from_root(validations_df, configs_df)
    ) == to_multiset(expected)


def test_gate_decisions_and_polling_waits_at_timeout_boundary(spark):
    configs_df = make_jobs_df(spark, sync(11, 1), sync(12, 2))
    validations_df = make_ledger_df(
        spark,
        "validate",
        (1, 1, "success", 600, None),
        (2, 1, "success", 600.000001, None),
    )
    request_rows = [
        (1, 11, DAY, NOON, "manual"),
        (2, 12, DAY, NOON, "manual"),
        (3, 12, DAY, after_noon(0.000001), "manual"),
    ]
    requests_df = frame(spark, tables.SYNC_REQUESTS_SCHEMA, request_rows)
    decisions_df = decide_as_of(
        requests_df, configs_df, validations_df, after_noon(600)
    ).select("request_id", "decision")
    assert to_multiset(decisions_df) == to_multiset(
        [(1, "proceed"), (2, "fail"), (3, "wait")]
    )
    expected_waits = [
        (1, "success", 600, 0),
        (2, "timeout", 600, None),
        (3, "success", 600, 1),
    ]
    assert to_multiset(
        compute_polling_waits(requests_df, configs_df, validations_df)
    ) == to_multiset(expected_waits)


def test_counts_conflicting_target_paths(spark):
    paths = {1: "/a/b", 2: "a//b/", 3: "/a/b/c", 4: "/a/b_copy", 5: "/a/b"}
    conflicts_df = count_target_conflicts(
        make_jobs_df(
            spark,
            *(ingest(job_id, 1, path) for job_id, path in paths.items()),
            ingest(6, 2, "/a"),
        )
    )
    expected = [(1, 2, 0, 1, 2), (2, 2, 0, 1, 1), (3, 0, 3, 0, 1), (5, 2, 0, 1, 1)]
    assert to_multiset(conflicts_df.drop("site_id", "path")) == to_multiset(expected)


def test_failure_rates_use_site_health_as_of_event_time(spark):
    states = ["failed", "success"] * 2
    end_events_df = make_ledger_df(
        spark, "write", *((1, n, state, n * 10, None) for n, state in enumerate(states))
    )
    probes = [
        (1, 1, "storage", after_noon(10), "Safemode is on"),
        (2, 1, "storage", after_noon(25), "ok"),
    ]
    rates_df = compute_failure_rates_by_health(
        end_events_df,
        make_jobs_df(spark, ingest(1)),
        frame(spark, tables.SITE_PROBES_SCHEMA, probes),
    )
    expected = [("unknown", 1, 1, 1.0), ("safe_mode", 2, 1, 0.5), ("ready", 1, 0, 0.0)]
    assert to_multiset(rates_df.drop("site_id", "task")) == to_multiset(expected)


def test_classify_drift_distinguishes_replication_lag_from_corruption(spark):
    primary_df = make_transactions_df(
        spark, [booking(1), booking(2, 2.0), booking(3, 3.0), booking(4, 4.0)]
    )
    change_feed = [
        make_change_row(1, "UPDATE", booking(2, 2.0), 0),
        make_change_row(2, "UPDATE", booking(3, 9.0), 0),
    ]
    change_feed = make_changes_df(
        spark, [*change_feed, make_change_row(3, "DELETE", booking(5), 0)]
    )
    causes_df = classify_drift(
        primary_df, make_transactions_df(spark, map(booking, range(1, 6))), change_feed
    )
    assert dict(causes_df.select("transaction_id", "cause").collect()) == {
        "TXN0002": "pending_change",
        "TXN0003": "incomplete_feed",
        "TXN0004": "unexplained",
        "TXN0005": "pending_change",
    }


def test_detects_corrupted_and_changed_files_by_checksum(spark):
    current_checksums = {
        "/sound": "AA",
        "//rotten": "0b",
        "/failed": None,
        "/here": "dd",
        "/twin": "ee",
        "/other_twin": "ee",
    }
    files_df = make_file_listing_df(
        spark,
        *((1, path, 1, 0) for path in [*current_checksums, "/skipped", "/_SUCCESS"]),
    )
    checksums_df = frame(
        spark, tables.FILE_CHECKSUMS_SCHEMA, enumerate(current_checksums.values())
    )
    recorded_checksums = {
        "/sound/": "aa",
        "/rotten": "bb",
        "/failed": "cc",
        "/there": "dd",
        "/gone": "ee",
        "/skipped": "ff",
    }
    records = [
        (n, 1, path, 100, NOON, checksum, NOON)
        for n, (path, checksum) in enumerate(recorded_checksums.items())
    ]
    validated_df = frame(
        spark,
        tables.VALIDATED_FILES_SCHEMA,
        [*records, (-1, 1, "/sound", 7, NOON, "00", NOON)],
    )

    findings = dict(
        find_corrupted_files(files_df, checksums_df, validated_df)
        .select("path", "finding")
        .collect()
    )
    assert findings == {
        "//rotten": "corrupt",
        "/failed": "unreadable",
        "/skipped": "unchecked",
    }
    assert to_multiset(
        detect_file_changes(files_df, checksums_df, validated_df).drop("site_id")
    ) == to_multiset(
        [
            *(
                (path, "modified", None, 100)
                for path in ("/rotten", "/failed", "/skipped")
            ),
            *((path, "created", None, 100) for path in ("/twin", "/other_twin")),
            *[("/here", "moved", "/there", 0), ("/gone", "deleted", None, 0)],
        ]
    )
