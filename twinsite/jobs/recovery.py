"""Disaster recovery: restore the primary dataset, and merge back transactions booked at the secondary site."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsite.errors import InvalidSetting
from twinsite.functions.times import timestamp_literal
from twinsite.functions.transactions import TRANSACTION_COLUMNS
from twinsite.jobs.guard import check_write
from twinsite.operators.changes import CHANGE_ORDER, net_changes, upsert
from twinsite.operators.skew import salted_join
from twinsite.operators.timelines import latest_per_key
from twinsite.sources.datasets import read_dataset, write_verified


def state_as_of(
    snapshot: DataFrame,
    changes: DataFrame,
    base_time: datetime,
    restore_point: datetime,
) -> DataFrame:
    """Return the transactions as of the restore point, by applying changes committed after the base snapshot.

    ``committed_at`` is the commit time of the change that wrote a row, or null for rows from the snapshot.
    """
    if restore_point < base_time:
        raise InvalidSetting(
            f"the restore point {restore_point} lies before the base was taken at {base_time}"
        )
    committed_at = col("committed_at")
    new_changes = changes.filter(
        (committed_at > timestamp_literal(base_time))
        & (committed_at <= timestamp_literal(restore_point))
    )
    return upsert(
        snapshot.select(*TRANSACTION_COLUMNS),
        net_changes(new_changes, "committed_at"),
        ["transaction_id"],
    )


def restore_primary(
    spark: SparkSession,
    replica: str,
    changes: str,
    base_time: datetime,
    restore_point: datetime,
    target: str,
    *,
    traced: bool = False,
) -> int:
    """Write the state at the restore point as a new primary dataset, and return its verified row count.

    The replica and the change feed are not modified. ``traced`` keeps ``committed_at`` in the output.
    """
    check_write(spark, target, replica, changes)
    restored = state_as_of(
        read_dataset(spark, replica),
        read_dataset(spark, changes),
        base_time,
        restore_point,
    )
    return write_verified(
        restored if traced else restored.drop("committed_at"), target
    ).row_count


def merge_after_failover(
    primary: DataFrame, replica: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return all primary rows, plus distinct replica rows whose ids are neither in nor deleted from the primary.

    A stale replica still contains transactions that the primary has since deleted; only the change feed
    distinguishes them from bookings made at the secondary site. ``origin`` identifies each row's source.
    """
    latest_changes = latest_per_key(
        changes.select("transaction_id", "change_type", *CHANGE_ORDER),
        ["transaction_id"],
        CHANGE_ORDER,
    )
    deleted_ids = latest_changes.filter("change_type = 'DELETE'").select(
        "transaction_id"
    )
    known_ids = primary.select("transaction_id").union(deleted_ids).distinct()
    new_rows = salted_join(
        replica.select(*TRANSACTION_COLUMNS), known_ids, ["transaction_id"], "left_anti"
    ).distinct()
    primary_rows = primary.selectExpr(*TRANSACTION_COLUMNS, "'primary' AS origin")
    return primary_rows.unionByName(new_rows.selectExpr("*", "'replica' AS origin"))


def fail_back(
    spark: SparkSession,
    primary: str,
    replica: str,
    changes: str,
    target: str,
    *,
    traced: bool = False,
) -> int:
    """Write the merged primary dataset to a path disjoint from all inputs, and return its verified row count.

    ``traced`` keeps ``origin`` in the output.
    """
    check_write(spark, target, primary, replica, changes)
    merged = merge_after_failover(
        *(read_dataset(spark, path) for path in (primary, replica, changes))
    )
    return write_verified(merged if traced else merged.drop("origin"), target).row_count
