"""Forecasts built from the tables in a data directory. Each model trains on earlier dates and predicts later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsite.functions.times import Period
from twinsite.plans.forecasts import durations, growth, risks
from twinsite.plans.runs.ledger import RUN_KEYS
from twinsite.sources.tables import read_tables
from twinsite.workspace import materialize

FORECAST_PERIOD = Period(date(2025, 6, 7), date(2025, 6, 13))


def predict_write_duration(
    spark: SparkSession, data_dir: str, first_date: date = FORECAST_PERIOD.first
) -> DataFrame:
    """Return the actual and predicted duration of each write on or after ``first_date``."""
    writes = durations.get_successful_writes(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )
    training_writes, scoring_writes = _split_by_date(
        materialize(writes, "writes"), first_date
    )
    predictions = durations.DurationModel.fit(training_writes).predict(scoring_writes)
    return predictions.select(
        *RUN_KEYS, "attempt", "actual_seconds", "predicted_seconds"
    )


def predict_sync_failure(
    spark: SparkSession, data_dir: str, first_date: date = FORECAST_PERIOD.first
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each sync request on or after ``first_date``."""
    requests = risks.label_requests(
        *read_tables(spark, data_dir, "sync_requests", "run_ledger", "job_configs")
    )
    return risks.estimate_failure_risks(*_split_by_date(requests, first_date)).select(
        "request_id", "failed", "risk"
    )


def forecast_record_counts(
    spark: SparkSession, data_dir: str, period: Period = FORECAST_PERIOD
) -> DataFrame:
    """Return each ingested dataset's predicted and actual row count for every day in ``period``."""
    return growth.forecast_counts(
        *read_tables(spark, data_dir, "run_ledger", "job_configs"), period
    )


def flag_suspect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested snapshots, flagging those whose size or write duration is anomalous for their dataset."""
    return growth.detect_snapshot_anomalies(
        *read_tables(spark, data_dir, "run_ledger", "job_configs")
    )


def _split_by_date(rows: DataFrame, first_date: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("logical_date") < first_date
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)
