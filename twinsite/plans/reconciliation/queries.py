"""Reconciliation reports over the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from twinsite.concurrency import run_concurrently
from twinsite.functions.transactions import TRANSACTION_COLUMNS
from twinsite.operators.compare import compare_datasets, diff_rows
from twinsite.plans.reconciliation import (
    backlog,
    estimates,
    inspection,
    money,
    ranges,
    records,
)
from twinsite.session import with_min_partitions
from twinsite.sources.datasets import read_dataset
from twinsite.sources.tables import read_table, read_tables, table_path
from twinsite.storage import StoragePath
from twinsite.workspace import scratch_folder

_TRANSACTION_TABLES = ("primary_transactions", "replica_transactions")


def preview_transactions(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first transactions by id, untruncated. Shorter ids sort first, so TXN10000 follows TXN9999."""
    order_by = [length("transaction_id"), *TRANSACTION_COLUMNS]
    return inspection.preview(
        read_table(spark, data_dir, "primary_transactions"), order_by, count
    )


def validate_ingest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the primary transactions that violate each transaction schema rule."""
    return inspection.check_rules(read_table(spark, data_dir, "primary_transactions"))


def compare_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every transaction column at both sites to detect corruption that row counts miss."""
    max_table_bytes = max(
        StoragePath(spark, table_path(data_dir, name)).size()
        for name in _TRANSACTION_TABLES
    )
    profiling_session = with_min_partitions(
        spark, max_table_bytes // inspection.PROFILED_BYTES_PER_TASK
    )
    return inspection.profile_columns(*_transactions(profiling_session, data_dir))


def validate_replica_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row stating whether the replica exactly matches its source, with mismatch counts."""
    report = compare_datasets(
        *(
            read_dataset(spark, table_path(data_dir, name))
            for name in _TRANSACTION_TABLES
        )
    )
    return report.select(
        "source_rows",
        "target_rows",
        "missing_rows",
        "unexpected_rows",
        "schema_match",
        "passed",
    )


def validate_replica_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sites per booking day using small fingerprint manifests that each site writes independently."""
    manifest_dir = scratch_folder(spark, "manifests")
    manifest_paths = f"{manifest_dir}/source", f"{manifest_dir}/target"
    sites = zip(_transactions(spark, data_dir), manifest_paths)
    run_concurrently(
        spark, (partial(ranges.write_day_manifest, *site) for site in sites)
    )
    return ranges.compare_day_manifests(spark, *manifest_paths)


def validate_nested_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts that differ between the sites, including in nested fields, with the changed columns."""
    primary, replica = read_tables(
        spark, data_dir, "primary_receipts", "replica_receipts"
    )
    return records.diff_records(primary, replica, "receipt_id")


def replica_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact rows to insert into or delete from the replica to make it match its source."""
    return diff_rows(*_transactions(spark, data_dir))


def replica_id_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction id that differs between the sites, with the type of mismatch."""
    return records.diff_keys(*_transactions(spark, data_dir), "transaction_id")


def explain_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mismatched transaction id and whether merging the change feed would resolve the mismatch."""
    return records.classify_drift(
        *read_tables(spark, data_dir, *_TRANSACTION_TABLES, "transaction_changes")
    )


def sampled_replica_audit(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Audit the replica on a deterministic sample of transaction ids."""
    return records.audit_sample(
        *_transactions(spark, data_dir), "transaction_id", fraction, seed
    )


def replica_orphan_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replica receipts with no matching transaction, a result of replicating the two tables separately."""
    tables = read_tables(
        spark,
        data_dir,
        "replica_receipts",
        "replica_transactions",
        "primary_transactions",
    )
    return records.find_orphan_receipts(*tables)


def replica_missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions missing from the replica as serial number ranges to backfill."""
    return ranges.find_missing_serial_ranges(*_transactions(spark, data_dir))


def locate_drift_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serial number ranges, at several granularities, in which the replica is corrupt or stale."""
    return ranges.find_drifted_ranges(*_transactions(spark, data_dir))


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both sites' row counts and total amounts by day and type, with subtotals."""
    return money.compute_control_totals(*_transactions(spark, data_dir))


def reconcile_account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when, and by how much, each account's running total diverges at the secondary site."""
    return money.compute_account_running_totals(*_transactions(spark, data_dir))


def failover_loss_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accounts that would lose money in an immediate failover; rank 1 is the largest loss."""
    return money.rank_failover_losses(*_transactions(spark, data_dir))


def change_backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute backlog of committed changes not yet received by the secondary site."""
    return backlog.compute_backlog_by_minute(
        read_table(spark, data_dir, "transaction_changes")
    )


def approx_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction and account counts per site and day."""
    return estimates.estimate_distinct_counts_by_day(*_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per site and transaction type."""
    return estimates.estimate_amount_quantiles(*_transactions(spark, data_dir))


def approx_replica_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of distinct rows shared by both sites for each day."""
    return estimates.estimate_overlap_by_day(
        *map(estimates.content_sketches, _transactions(spark, data_dir))
    )


def _transactions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, *_TRANSACTION_TABLES)
