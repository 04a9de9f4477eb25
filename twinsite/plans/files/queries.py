"""Job path and file storage reports built from the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from twinsite.plans.files import integrity, settings, usage
from twinsite.sources.tables import read_table, read_tables


def audit_job_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sync job's source and target URIs for missing settings and overlapping paths."""
    return settings.audit_paths(*read_tables(spark, data_dir, "job_configs", "sites"))


def conflicting_job_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of jobs that overwrite each other's output."""
    return settings.find_conflicting_targets(read_table(spark, data_dir, "job_configs"))


def contested_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job whose target overlaps another job's, with the number of conflicting jobs."""
    return settings.count_target_conflicts(read_table(spark, data_dir, "job_configs"))


def orphan_files(
    spark: SparkSession, data_dir: str, older_than: datetime = datetime(2025, 6, 13)
) -> DataFrame:
    """Return files eligible for cleanup. Recent files are excluded because they may still be in use."""
    return usage.find_orphan_files(
        *read_tables(spark, data_dir, "file_listing", "job_configs"), older_than
    )


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total bytes and small file count under each folder of each site."""
    return usage.compute_folder_totals(read_table(spark, data_dir, "file_listing"))


def scrub_replica_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files across all sites that have become corrupt or unverifiable since their last validation."""
    return integrity.find_corrupted_files(
        *read_tables(
            spark, data_dir, "file_listing", "file_checksums", "validated_files"
        )
    )


def file_changes_since_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files created, modified, moved or deleted since the last validation, with the bytes to back up."""
    return integrity.detect_file_changes(
        *read_tables(
            spark, data_dir, "file_listing", "file_checksums", "validated_files"
        )
    )
