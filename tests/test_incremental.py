"""Test the write scope and idempotency of incremental syncs and recovery."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    to_multiset,
    booking,
    make_change_row,
    make_changes_df,
    snapshot_file_stats,
    write_test_dataset,
    make_transactions_df,
)
from twinsite.errors import InvalidSetting, WriteRefused
from twinsite.jobs.recovery import fail_back, restore_primary
from twinsite.sources.datasets import read_dataset


@pytest.fixture
def survivors(spark, tmp_path) -> tuple[str, str]:
    """Write a replica as of noon and a change feed with commits at and just after the next minute's boundaries."""
    changes = [
        make_change_row(1, "UPDATE", booking(1, 1.0), committed=0),
        make_change_row(2, "DELETE", booking(2), committed=1, received=9999),
        make_change_row(3, "INSERT", booking(4), committed=60),
        make_change_row(4, "UPDATE", booking(4, 4.0), committed=61),
    ]
    replica_df = make_transactions_df(
        spark, [booking(1), booking(2), booking(3), booking(3)]
    )
    return write_test_dataset(replica_df, tmp_path / "far/replica"), write_test_dataset(
        make_changes_df(spark, changes), tmp_path / "far/changes"
    )


def test_restore_applies_changes_after_base_snapshot_through_restore_point(
    spark, survivors, tmp_path
):
    stats_before = snapshot_file_stats(tmp_path / "far")
    target_path = str(tmp_path / "primary")
    assert (
        restore_primary(
            spark, *survivors, NOON, NOON + timedelta(seconds=60), target_path
        )
        == 4
    )
    assert to_multiset(read_dataset(spark, target_path)) == to_multiset(
        [booking(1), booking(3), booking(3), booking(4)]
    )
    assert snapshot_file_stats(tmp_path / "far") == stats_before


def test_restore_rejects_point_before_base_snapshot_or_replica_as_target(
    spark, survivors, tmp_path
):
    with pytest.raises(InvalidSetting, match="before the base"):
        restore_primary(
            spark,
            *survivors,
            NOON,
            NOON - timedelta(seconds=1),
            str(tmp_path / "primary"),
        )
    with pytest.raises(WriteRefused, match="same_path"):
        restore_primary(spark, *survivors, NOON, NOON, survivors[0])


def test_failback_is_idempotent_and_does_not_restore_deleted_rows(
    spark, survivors, tmp_path
):
    primary_path = write_test_dataset(
        make_transactions_df(spark, [booking(1, 1.0)]), tmp_path / "primary"
    )
    for target_path in (str(tmp_path / "merged"), str(tmp_path / "merged_again")):
        fail_back(spark, primary_path, *survivors, target_path)
        assert to_multiset(read_dataset(spark, target_path)) == to_multiset(
            [booking(1, 1.0), booking(3)]
        )
        primary_path = target_path
