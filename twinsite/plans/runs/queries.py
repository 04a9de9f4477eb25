"""Run and site reports built from the tables in a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from twinsite.functions.times import Period
from twinsite.plans.runs import failures, gates, progress, sites, timing
from twinsite.sources.tables import read_table, read_tables

REPORT_PERIOD = Period(date(2025, 5, 17), date(2025, 6, 13))


def upstream_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 6, 13, 10, 11)
) -> DataFrame:
    """Decide whether each requested sync proceeds, fails or waits, based on its upstream job's state for the same date."""
    return gates.decide_as_of(
        *read_tables(spark, data_dir, "sync_requests", "job_configs", "run_ledger"),
        as_of,
    )


def gate_wait_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each past request waited for its upstream job, and the outcome of the wait."""
    return gates.compute_polling_waits(
        *read_tables(spark, data_dir, "sync_requests", "job_configs", "run_ledger")
    )


def preflight_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether compute and both storage sites were ready when each sync was requested."""
    return sites.check_readiness(
        *read_tables(spark, data_dir, "sync_requests", "job_configs", "site_probes")
    )


def site_downtime_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a site's storage or compute was unreachable or in safe mode."""
    return sites.find_downtime_windows(read_table(spark, data_dir, "site_probes"))


def site_peak_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent writes per site and day."""
    return sites.compute_daily_peak_writes(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def failures_by_site_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute task failure rates by target storage health: ready, in safe mode or unreachable."""
    return sites.compute_failure_rates_by_health(
        *read_tables(spark, data_dir, "run_ledger", "job_configs", "site_probes")
    )


def route_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily copy counts, row counts and transfer time per site pair, for link capacity planning."""
    return sites.compute_daily_route_volumes(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def run_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete runs and the task each one should resume from."""
    return progress.find_resume_points(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def logged_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sync's logged record count matches its upstream job's for the same date."""
    return progress.compare_logged_counts(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def missed_daily_runs(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Find the date ranges in which a daily job did not run. Missed days are not backfilled."""
    return progress.find_missed_date_ranges(
        *read_tables(spark, data_dir, "job_configs", "run_ledger"), period
    )


def replica_staleness(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report the time since each replica's last validation, per day, and flag staleness over one day."""
    return progress.compute_daily_staleness(
        *read_tables(spark, data_dir, "job_configs", "run_ledger"), period
    )


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum task duration per target site and job kind."""
    return timing.compute_duration_percentiles(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def copies_during_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copies that ran while their upstream job was overwriting the source."""
    return timing.find_dirty_reads(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group task failures by error message pattern."""
    return failures.group_by_cause(read_table(spark, data_dir, "run_ledger"))


def sync_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sync job's outages, from the first failure to the next validated copy."""
    return failures.find_outage_episodes(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )
