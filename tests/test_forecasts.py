"""Test that the models outperform naive baselines on the holdout period without data leakage."""

from __future__ import annotations

import shutil
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import to_multiset, connect_duckdb, frame
from twinsite.functions.times import Period
from twinsite.plans.forecasts import growth, queries
from twinsite.plans.forecasts.durations import DurationModel, get_successful_writes
from twinsite.sources.tables import RUN_LEDGER_SCHEMA, read_tables

WRITES_SCHEMA = "job_id bigint, logical_date date, site_id bigint, record_count bigint, actual_seconds double"
START_DATE = date(2025, 5, 1)


@pytest.fixture(scope="module")
def other_future(medium_tables, tmp_path_factory) -> str:
    """Copy the tables, altering counts, durations and failures in the holdout period."""
    folder = tmp_path_factory.mktemp("other_future")
    for name in ("job_configs", "sync_requests"):
        shutil.copyfile(f"{medium_tables}/{name}.parquet", folder / f"{name}.parquet")
    with connect_duckdb(medium_tables) as connection:
        connection.sql("""FROM run_ledger WHERE logical_date < '2025-06-07'
               UNION ALL
               SELECT * REPLACE (if(state = 'failed', 'skipped', state) AS state,
                                 if(state = 'success', ts + INTERVAL 1 HOUR, ts) AS ts,
                                 if(job_id < 50, record_count * 3, record_count) AS record_count)
               FROM run_ledger WHERE logical_date >= '2025-06-07'""").write_parquet(
            str(folder / "run_ledger.parquet")
        )
    return str(folder)


def make_ingest_history(spark, *jobs):
    """Build run ledger and job config DataFrames from one list of daily (count, seconds) pairs per ingest job."""
    events = []
    for job_id, runs in enumerate(jobs):
        for day, (count, seconds) in enumerate(runs):
            run_key = (job_id, START_DATE + timedelta(day), "write", 1)
            started_at = datetime(2025, 5, 1, 10) + timedelta(day)
            events.append((len(events), *run_key, "running", started_at, None, None))
            events.append(
                (
                    len(events),
                    *run_key,
                    "success",
                    started_at + timedelta(seconds=seconds),
                    count,
                    None,
                )
            )
    ingest_jobs = [(job_id, "ingest") for job_id in range(len(jobs))]
    return frame(spark, RUN_LEDGER_SCHEMA, events * 2), frame(
        spark, "job_id bigint, kind string", ingest_jobs
    )


def test_duration_predictions_outperform_training_median_baseline(spark, medium_tables):
    writes = get_successful_writes(
        *read_tables(spark, medium_tables, "run_ledger", "job_configs")
    ).toPandas()
    training_writes = writes[writes.logical_date < date(2025, 6, 7)]
    result = queries.predict_write_duration(spark, medium_tables).toPandas()

    def mean_absolute_log_error(predicted):
        return np.abs(np.log1p(predicted) - np.log1p(result.actual_seconds)).mean()

    assert len(result) == len(writes) - len(training_writes) >= 300
    assert mean_absolute_log_error(
        result.predicted_seconds
    ) < 0.4 * mean_absolute_log_error(training_writes.actual_seconds.median())


def test_duration_model_fits_per_site_regression_despite_outliers(spark):
    def expected_seconds(site_id, count):
        return 10 + count / (1000 * site_id)

    training_rows = [
        (site_id, START_DATE, site_id, count, expected_seconds(site_id, count))
        for site_id in (1, 4)
        for count in range(0, 400_000, 2000)
    ]
    model = DurationModel.fit(
        frame(
            spark,
            WRITES_SCHEMA,
            [
                *training_rows,
                (1, START_DATE, 1, 10, 90_000.0),
                (1, START_DATE, 1, None, 5.0),
            ],
        )
    )
    test_rows = [
        (1, START_DATE, 1, 10**6, None),
        (4, START_DATE, 4, 10**6, None),
        (8, START_DATE, None, 10**6, None),
        (9, START_DATE + timedelta(1), 7, None, None),
    ]
    predictions = sorted(
        model.predict(frame(spark, WRITES_SCHEMA, test_rows)).collect()
    )
    slow_site, fast_site, missing_site, missing_count = (
        row.predicted_seconds for row in predictions
    )
    assert (slow_site, fast_site) == pytest.approx(
        (expected_seconds(1, 10**6), expected_seconds(4, 10**6)), rel=0.01
    )
    assert fast_site < missing_site < slow_site and 10 < missing_count < 410


def test_failure_risk_auc_exceeds_threshold(spark, medium_tables):
    result = queries.predict_sync_failure(spark, medium_tables).toPandas()
    with connect_duckdb(medium_tables) as connection:
        labels = connection.sql("""SELECT request_id,
                      (job_id, logical_date) IN (SELECT (job_id, logical_date) FROM run_ledger WHERE state = 'failed')
               FROM sync_requests WHERE logical_date >= '2025-06-07'""")
        assert to_multiset(zip(result.request_id, result.failed)) == to_multiset(
            labels.fetchall()
        )
    margins = np.subtract.outer(
        result.risk[result.failed].to_numpy(), result.risk[~result.failed].to_numpy()
    )
    assert (np.sign(margins).mean() + 1) / 2 > 0.8


def test_count_forecasts_outperform_last_value_baseline(spark, medium_tables):
    result = queries.forecast_record_counts(spark, medium_tables).toPandas()
    with connect_duckdb(medium_tables) as connection:
        last_counts = connection.sql(
            """SELECT job_id, arg_max(record_count, (logical_date, ts, event_id))
               FROM run_ledger JOIN job_configs USING (job_id)
               WHERE kind = 'ingest' AND task = 'write' AND state = 'success' AND record_count > 0
                 AND logical_date < '2025-06-07'
               GROUP BY job_id HAVING count(DISTINCT logical_date) >= 7"""
        )
        last_count_by_job = dict(last_counts.fetchall())

    def median_relative_error(predicted):
        return (np.abs(predicted - result.actual_count) / result.actual_count).median()

    assert result.job_id.value_counts().to_dict() == dict.fromkeys(last_count_by_job, 7)
    assert median_relative_error(result.predicted_count) < 0.2 * median_relative_error(
        result.job_id.map(last_count_by_job)
    )


def test_forecast_is_robust_to_outliers_and_missing_counts(spark):
    growing_runs = [(int(1e6 * 1.02**day), 9) for day in range(13)]
    growing_runs[3], growing_runs[7], growing_runs[11] = (
        (None, 9),
        (5, 9),
        (growing_runs[11][0] * 2, 9),
    )
    forecast_date = START_DATE + timedelta(12)
    ledger, jobs = make_ingest_history(
        spark, growing_runs, [(500, 9)] * 7, [(500, 9)] * 6
    )
    result = growth.forecast_counts(ledger, jobs, Period(forecast_date, forecast_date))
    assert sorted(
        result.select("job_id", "actual_count", "predicted_count").collect()
    ) == [
        (0, growing_runs[12][0], pytest.approx(growing_runs[12][0], rel=1e-4)),
        (1, None, pytest.approx(500)),
    ]


@pytest.mark.parametrize(
    ("query", "outcome", "unchanged"),
    [
        (queries.predict_write_duration, "actual_seconds", "job_id >= 50"),
        (queries.predict_sync_failure, "failed", "true"),
        (queries.forecast_record_counts, "actual_count", "true"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, medium_tables, other_future, query, outcome, unchanged
):
    original, altered = (
        query(spark, tables).where(unchanged).toPandas()
        for tables in (medium_tables, other_future)
    )
    assert original[outcome].sum() != altered[outcome].sum()
    assert set(original.drop(columns=outcome).itertuples(False)) <= set(
        altered.drop(columns=outcome).itertuples(False)
    )


@pytest.mark.parametrize(
    "first_date",
    [date(2025, 6, 7), date(2000, 1, 1)],
    ids=["odd history", "no history"],
)
def test_predictions_stay_in_range(spark, awkward_tables, first_date):
    seconds = (
        queries.predict_write_duration(spark, awkward_tables, first_date)
        .toPandas()
        .predicted_seconds
    )
    risks = (
        queries.predict_sync_failure(spark, awkward_tables, first_date).toPandas().risk
    )
    assert len(seconds) and (np.isfinite(seconds) & (seconds > 0)).all()
    assert len(risks) and risks.between(0, 1).all()


def test_snapshot_anomalies_are_flagged_without_later_false_positives(spark):
    runs = [
        (int(1e6 * 1.03**day) + day % 3 * 4000, 50 + day % 4 * 5) for day in range(28)
    ]
    injected_anomalies = {
        1: "empty",
        8: "shrunk",
        9: "inflated",
        14: "uncounted",
        19: "slow",
        23: "fast",
    }
    for day, reason in injected_anomalies.items():
        count, seconds = runs[day]
        anomalous_counts = {
            "empty": 0,
            "shrunk": count // 2,
            "inflated": count * 2,
            "uncounted": None,
        }
        runs[day] = anomalous_counts.get(reason, count), {"slow": 4000, "fast": 1}.get(
            reason, seconds
        )
    report = growth.detect_snapshot_anomalies(
        *make_ingest_history(spark, runs, [(700, 20)] * 28)
    ).collect()
    assert len(report) == 56
    assert {
        (row.job_id, (row.logical_date - START_DATE).days): row.reason
        for row in report
        if row.suspect
    } == {(0, day): reason for day, reason in injected_anomalies.items()}


def test_models_use_full_history_and_anomaly_detection_skips_short_history(spark):
    # The two jobs differ only in the first 60 of their 120 days.
    noisy_runs = [(1000 + day % 5 * 10, 9) for day in range(120)]
    ledger, jobs = make_ingest_history(
        spark,
        noisy_runs,
        [(count - 20, 9) for count, _ in noisy_runs[:60]] + noisy_runs[60:],
    )
    last_day = START_DATE + timedelta(119)
    flat, rising = (
        growth.forecast_counts(ledger, jobs, Period(last_day, last_day))
        .orderBy("job_id")
        .collect()
    )
    assert rising.predicted_count > flat.predicted_count + 1
    report = (
        growth.detect_snapshot_anomalies(ledger, jobs)
        .orderBy("logical_date", "job_id")
        .collect()
    )
    assert report[-1].expected_count > report[-2].expected_count + 1
    assert [(row.judged, row.suspect) for row in report[:12]] == [
        (False, None)
    ] * 10 + [(True, False)] * 2


def test_per_site_regression_weight_increases_with_sample_size(spark):
    writes_by_site = {
        site_id: [(site_id, START_DATE, site_id, 1000, 40.0)] * site_id
        for site_id in (1, 3, 19, 20)
    }
    model = DurationModel.fit(
        frame(
            spark,
            WRITES_SCHEMA,
            sum(writes_by_site.values(), [(0, START_DATE, 0, 1000, 10.0)] * 500),
        )
    )
    test_df = frame(
        spark, WRITES_SCHEMA, [writes[0] for writes in writes_by_site.values()]
    )
    pred_1, pred_3, pred_19, pred_20 = (
        row.predicted_seconds for row in sorted(model.predict(test_df).collect())
    )
    assert 10 < pred_1 < pred_3 < pred_19 < pred_20 < pred_19 * 1.01


def test_snapshot_anomaly_rate_is_low_on_sample_data(spark, medium_tables):
    report = queries.flag_suspect_snapshots(spark, medium_tables).toPandas()
    assert 0 < report.suspect.mean() < 0.1
    assert {"shrunk", "inflated"} <= set(report.reason)
