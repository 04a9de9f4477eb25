"""Lineage reports built from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsite.plans.lineage import copies, dependencies, history
from twinsite.sources.tables import read_table, read_tables
from twinsite.workspace import materialize


def job_dependency_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's root and depth, flagging dependency chains that can never start."""
    return dependencies.find_dependency_roots(
        read_table(spark, data_dir, "job_configs")
    )


def failure_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed run, count the downstream replicas and how many are missing that date's data."""
    return dependencies.compute_blast_radius(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def chain_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from each daily ingest to every downstream replica."""
    return dependencies.compute_latency_from_root(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def dataset_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations with their replicas and flag groups stored on a single site."""
    return copies.summarize_copy_groups(read_table(spark, data_dir, "job_configs"))


def plan_site_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the off-site replica to restore each stored dataset from if its own site is lost."""
    return copies.find_recovery_replicas(
        *read_tables(spark, data_dir, "job_configs", "file_listing")
    )


def site_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes and transfer time needed from each of the other sites to restore a lost site."""
    return copies.estimate_recovery_times(
        plan_site_recovery(spark, data_dir), read_table(spark, data_dir, "site_links")
    )


def replica_data_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replica's data back to its originating ingest run, across any number of hops."""
    return copies.trace_data_origins(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the full version history of each changed transaction."""
    return materialize(
        history.build_version_history(
            read_table(spark, data_dir, "transaction_changes")
        ),
        "version-history",
    )
