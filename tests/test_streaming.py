"""Tests for streaming jobs with late, duplicate and out-of-order input, restarting after each delivery."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    to_multiset,
    booking,
    make_change_row,
    make_changes_df,
    snapshot_file_stats,
    frame,
    write_test_dataset,
    make_transactions_df,
)
from twinsite.errors import ConcurrentChange, ValidationFailed, WriteRefused
from twinsite.sources.tables import RUN_LEDGER_SCHEMA, SYNC_REQUESTS_SCHEMA
from twinsite.streaming.feeds import run_job
from twinsite.streaming.monitors import IngestTotals, UnmatchedIds
from twinsite.streaming.replication import ChangeLog, ChangeMerge, ContinuousSync
from twinsite.streaming.runs import StalledTasks, UpstreamGate
from twinsite.streaming.tables import StreamTable

DAY = NOON.date()


@pytest.fixture
def inbox(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("inbox"))


@pytest.fixture
def other_inbox(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("inbox"))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


def deliver_and_run(job, df, inbox):
    df.coalesce(1).write.parquet(inbox, mode="append")
    return to_multiset(run_job(job, once=True))


def delete_checkpoint_commit(checkpoint: str, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash between the sink commit and the stream commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink()


def corrupt_data_files(directory: Path) -> None:
    """Overwrite a directory's Parquet files with invalid content so that any job reading them fails."""
    files = list(directory.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("not Parquet")


def after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_events_df(spark, *events):
    """Build ledger events for the validate task from (event id, job id, state, seconds after noon) tuples."""
    rows = [
        (event_id, job_id, DAY, "validate", 1, state, after_noon(seconds), None, None)
        for event_id, job_id, state, seconds in events
    ]
    return frame(spark, RUN_LEDGER_SCHEMA, rows)


def test_replayed_batch_is_copied_exactly_once(spark, inbox, root):
    job = ContinuousSync(spark, inbox, root)
    rows = [booking(1), booking(1)]
    deliver_and_run(job, make_transactions_df(spark, rows), inbox)
    delete_checkpoint_commit(f"{root}/progress", 0)
    assert deliver_and_run(
        job, make_transactions_df(spark, rows), inbox
    ) == to_multiset(rows * 2)
    job.validate(make_transactions_df(spark, rows * 2))
    with pytest.raises(ValidationFailed):
        job.validate(make_transactions_df(spark, rows))


def test_stream_rejects_target_inside_input_directory(spark, inbox):
    with pytest.raises(WriteRefused):
        ContinuousSync(spark, inbox, f"{inbox}/copy")


@pytest.mark.parametrize("build", [IngestTotals, ChangeLog])
def test_job_preserves_session_conf_and_stops_streams_on_interrupt(
    spark, inbox, root, build
):
    conf_before = spark.conf.getAll
    with pytest.raises(KeyboardInterrupt), build(spark, inbox, root).running(
        processingTime="1 second"
    ):
        assert spark.streams.active and spark.conf.getAll == conf_before
        raise KeyboardInterrupt
    assert not spark.streams.active


def test_long_running_job_propagates_stream_failure(spark, inbox, root):
    # Deliberately corrupt test data.
    Path(inbox, "corrupt.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        run_job(ContinuousSync(spark, inbox, root))
    assert not spark.streams.active


def test_ingest_totals_handle_replay_and_event_times_decades_apart(spark, inbox, root):
    def make_row(timestamp_str):
        return *booking(1, 1.0)[:4], timestamp_str

    job = IngestTotals(spark, inbox, root)
    deliver_and_run(
        job,
        make_transactions_df(spark, [make_row("2052-06-12 12:59:59"), make_row(None)]),
        inbox,
    )
    delete_checkpoint_commit(f"{root}/totals/progress", 0)
    late_rows = [
        make_row("2025-06-12 12:00:00"),
        make_row("2052-06-12 12:00:00"),
        make_row("noon"),
    ]
    expected_totals = [
        (NOON, "DEPOSIT", 1, 100),
        (NOON.replace(year=2052), "DEPOSIT", 2, 200),
    ]
    assert deliver_and_run(
        IngestTotals(spark, inbox, root), make_transactions_df(spark, late_rows), inbox
    ) == to_multiset(expected_totals)
    assert to_multiset(spark.read.parquet(job.quarantine)) == to_multiset(
        [make_row(None), make_row("noon")]
    )


def test_stale_update_does_not_restore_deleted_row_after_compaction(
    spark, inbox, root, tmp_path
):
    replica = write_test_dataset(
        make_transactions_df(spark, [booking(1), booking(2), booking(2)]),
        tmp_path / "replica",
    )
    stats_before = snapshot_file_stats(replica)
    job = ChangeMerge(spark, inbox, root, replica, fold_every=1)
    unchanged_rows = [(*booking(2), None)] * 2
    assert deliver_and_run(
        job,
        make_changes_df(spark, [make_change_row(2, "DELETE", booking(1), 10)]),
        inbox,
    ) == to_multiset(unchanged_rows)
    assert deliver_and_run(
        job,
        make_changes_df(spark, [make_change_row(1, "UPDATE", booking(1), 10, 99)]),
        inbox,
    ) == to_multiset(unchanged_rows)
    reinsert_df = make_changes_df(
        spark, [make_change_row(3, "INSERT", booking(1, None), 11)]
    )
    assert deliver_and_run(job, reinsert_df, inbox) == to_multiset(
        [*unchanged_rows, (*booking(1, None), 3)]
    )
    assert snapshot_file_stats(replica) == stats_before


def test_drained_replica_is_compacted_into_single_dataset(spark, inbox, root, tmp_path):
    job = ChangeMerge(
        spark,
        inbox,
        root,
        write_test_dataset(
            make_transactions_df(spark, [booking(1), booking(2)]), tmp_path / "replica"
        ),
    )
    deliver_and_run(
        job,
        make_changes_df(spark, [make_change_row(1, "DELETE", booking(1), 0)]),
        inbox,
    )
    (output_dir,) = {file.rpartition("/")[0] for file in job.result().inputFiles()}
    assert root in output_dir and to_multiset(
        spark.read.parquet(output_dir)
    ) == to_multiset([(*booking(2), None)])


def test_change_log_keeps_earliest_delivery_when_read_out_of_order(spark, inbox, root):
    job, earliest, duplicate = ChangeLog(spark, inbox, root), *(
        make_change_row(1, "INSERT", booking(1), 0, s) for s in (5, 9e6)
    )
    assert deliver_and_run(
        job, make_changes_df(spark, [duplicate]), inbox
    ) == to_multiset([duplicate])
    assert deliver_and_run(
        job, make_changes_df(spark, [earliest, earliest]), inbox
    ) == to_multiset([earliest])


def test_matched_id_stays_matched_after_redelivery(spark, inbox, other_inbox, root):
    job = UnmatchedIds(spark, inbox, other_inbox, root)
    duplicates_df = make_transactions_df(spark, [booking(1)] * 2)
    assert deliver_and_run(job, duplicates_df, other_inbox) == to_multiset(
        [("TXN0001", "replica", 2)]
    )
    assert not deliver_and_run(job, duplicates_df, inbox)
    assert not deliver_and_run(job, duplicates_df, inbox)


def test_late_event_updates_gate_decision(spark, inbox, other_inbox, root):
    job = UpstreamGate(
        spark,
        inbox,
        other_inbox,
        root,
        frame(spark, "job_id bigint, upstream_job_id bigint", [(2, 1)]),
    )
    request_df = frame(spark, SYNC_REQUESTS_SCHEMA, [(7, 2, DAY, NOON, "manual")])
    assert (
        deliver_and_run(job, request_df, inbox)
        == to_multiset(job.result(as_of=after_noon(600)))
        == to_multiset([(7, "wait", None, None)])
    )
    assert deliver_and_run(
        job, make_events_df(spark, (9, 5, None, 601)), other_inbox
    ) == to_multiset([(7, "timeout", None, after_noon(600))])
    surrounding_events_df = make_events_df(
        spark, (1, 1, "success", -60), (3, 1, "failed", 600)
    )
    assert deliver_and_run(job, surrounding_events_df, other_inbox) == to_multiset(
        [(7, "proceed", 1, NOON)]
    )
    assert deliver_and_run(
        job, make_events_df(spark, (2, 1, None, -30)), other_inbox
    ) == to_multiset([(7, "fail", 3, after_noon(600))])


def test_gate_prunes_history_partitions_to_request_date(
    spark, inbox, other_inbox, root
):
    job = UpstreamGate(
        spark,
        inbox,
        other_inbox,
        root,
        frame(spark, "job_id bigint, upstream_job_id bigint", [(2, 1)]),
    )
    next_day_df = make_events_df(spark, (2, 1, "failed", 0)).withColumn(
        "logical_date", lit(DAY + timedelta(1))
    )
    assert not deliver_and_run(
        job, make_events_df(spark, (1, 1, "success", 0)).union(next_day_df), other_inbox
    )
    corrupt_data_files(Path(root, "history", f"logical_date={DAY + timedelta(1)}"))
    request_df = frame(spark, SYNC_REQUESTS_SCHEMA, [(7, 2, DAY, NOON, "manual")])
    assert deliver_and_run(job, request_df, inbox) == to_multiset(
        [(7, "proceed", 1, NOON)]
    )


def test_stall_alert_fires_on_event_time_and_is_retracted_by_late_end_event(
    spark, inbox, root
):
    job = StalledTasks(spark, inbox, root)
    attempt = (1, DAY, "validate", 1, NOON)
    assert not deliver_and_run(
        job,
        make_events_df(
            spark, (1, 1, "running", 0), (2, 1, "failed", -5), (3, 2, None, 3600)
        ),
        inbox,
    )
    assert deliver_and_run(
        job, make_events_df(spark, (4, 2, None, 3601)), inbox
    ) == to_multiset([(*attempt, None)])
    corrupt_data_files(Path(inbox))
    past_deadline_df = make_events_df(
        spark, (5, 1, "success", 4000), (6, 1, "failed", 5000)
    )
    assert deliver_and_run(job, past_deadline_df, inbox) == to_multiset(
        [(*attempt, after_noon(4000))]
    )
    assert not deliver_and_run(
        job, make_events_df(spark, (7, 1, "skipped", 3600)), inbox
    )


def test_stream_table_ignores_replays_and_deletes_files_replaced_by_compaction(
    spark, root
):
    table = StreamTable(spark, root, ["key"], fold_every=2)
    expected = {}
    for batch_id in range(6):
        rows = [(batch_id, 1, False), (batch_id - 2, 1, True), (9, batch_id, False)]
        batch_df = frame(spark, "key int, value int, removed boolean", rows)
        table.apply(batch_df, batch_id)
        table.apply(batch_df.selectExpr("key", "-1 AS value", "removed"), batch_id)
        expected = {key: 1 for key in (batch_id - 1, batch_id) if key >= 0} | {
            9: batch_id
        }
        assert to_multiset(StreamTable(spark, root, ["key"]).read()) == to_multiset(
            expected.items()
        )
    assert len(list(Path(root, "data").iterdir())) == 4


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, root):
    table = StreamTable(spark, root, ["key"])
    batch_df = frame(spark, "key int", [(1,)])
    table.apply(batch_df, 5)
    with pytest.raises(ConcurrentChange, match="behind its table"):
        table.apply(batch_df, 0)


def test_small_batches_do_not_rewrite_large_base_table(spark, root, tmp_path):
    base = write_test_dataset(
        spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value"),
        tmp_path / "base",
    )
    table = StreamTable(spark, root, ["key"], base, fold_every=2)
    for batch_id, row in enumerate(
        [(1, 0, True), (2, 0, True), (2, 7, False), (3, 8, False)]
    ):
        table.apply(
            frame(spark, "key bigint, value bigint, removed boolean", [row]), batch_id
        )
    assert (
        to_multiset(table.read().filter("key IN (1, 2, 3)"))
        == to_multiset([(2, 7), (3, 8)])
        and table.read().count() == 49_999
    )
    written_bytes, base_bytes = (
        sum(size for size, _ in snapshot_file_stats(directory).values())
        for directory in (root, base)
    )
    assert written_bytes < base_bytes / 10
