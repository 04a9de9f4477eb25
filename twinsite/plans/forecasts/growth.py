"""Row count forecasting and anomaly detection for ingested datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from twinsite.functions.times import Period, seconds_between
from twinsite.operators.timelines import latest_per_key
from twinsite.plans.runs.ledger import (
    RUN_KEYS,
    get_logged_counts,
    summarize_task_attempts,
)

# Minimum history required for forecasting and anomaly detection, respectively.
MIN_FORECAST_OBSERVATIONS = 7
MIN_PRIOR_RUNS = 5

# A value is anomalous beyond this many median absolute deviations, unless it is within the tolerance
# factors below: some datasets have no variance at all, and write durations are noisy.
_ANOMALY_DEVIATIONS = 8
_SIZE_TOLERANCE_FACTOR = 1.2
_DURATION_TOLERANCE_FACTOR = 4.0

_POINT_EXPR = "struct(unix_date(logical_date) AS day, ln(record_count) AS value)"
# The trend's predicted count for a row's logical date. The exponent is capped to avoid overflow.
_TREND_PREDICTION_EXPR = "exp(if(slope IS NULL, NULL, least(mean_value + slope * (unix_date(logical_date) - mean_day), 700)))"


def forecast_counts(ledger: DataFrame, jobs: DataFrame, period: Period) -> DataFrame:
    """Predict each ingest job's daily row count over the period from all of its counts before the period.

    ``actual_count`` is the ledger's count for that day, if any, so the forecast can be evaluated.
    """
    counts = get_logged_counts(ledger.filter("record_count > 0")).join(
        _get_ingest_jobs(jobs), "job_id"
    )
    is_before_period = col("logical_date") < period.first
    # Each job has one count per date, so the collected arrays are bounded by the number of days.
    series = (
        counts.filter(col("logical_date") <= period.last)
        .groupBy("job_id")
        .agg(
            sort_array(
                collect_list(when(is_before_period, expr(_POINT_EXPR))), asc=False
            ).alias("points"),
            map_from_entries(
                collect_list(
                    when(~is_before_period, struct("logical_date", "record_count"))
                )
            ).alias("actual"),
        )
    )
    eligible_series = series.filter(f"size(points) >= {MIN_FORECAST_OBSERVATIONS}")
    return (
        _with_trend(eligible_series)
        .withColumn("ahead", explode(sequence(lit(0), lit(period.days - 1))))
        .withColumn("logical_date", lit(period.first) + col("ahead"))
        .selectExpr(
            *RUN_KEYS,
            "try_element_at(actual, logical_date) AS actual_count",
            f"{_TREND_PREDICTION_EXPR} AS predicted_count",
        )
    )


def detect_snapshot_anomalies(
    ledger: DataFrame, jobs: DataFrame, min_prior_runs: int = MIN_PRIOR_RUNS
) -> DataFrame:
    """Check each ingested snapshot against all earlier runs, using only data available before its sync starts.

    ``reason`` is ``uncounted`` or ``empty``; ``shrunk`` or ``inflated`` relative to the dataset's trend; ``slow``
    or ``fast`` relative to its typical write duration; or null. With fewer than ``min_prior_runs`` earlier counts,
    ``judged`` is false and ``suspect`` is null rather than false, unless a reason still applies.
    """
    attempts = summarize_task_attempts(ledger.filter("task = 'write'")).filter(
        "succeeded_at IS NOT NULL"
    )
    snapshots = latest_per_key(attempts, RUN_KEYS, ["succeeded_at", "attempt"]).join(
        _get_ingest_jobs(jobs), "job_id"
    )
    duration_seconds = when(
        expr("started_at < succeeded_at"),
        seconds_between("started_at", "succeeded_at").cast("double"),
    )

    prior_runs_window = (
        Window.partitionBy("job_id")
        .orderBy("logical_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histories = snapshots.withColumn("seconds", duration_seconds).select(
        *RUN_KEYS,
        "record_count",
        "seconds",
        collect_list(expr(f"if(record_count > 0, {_POINT_EXPR}, NULL)"))
        .over(prior_runs_window)
        .alias("points"),
        collect_list(log("seconds")).over(prior_runs_window).alias("times"),
    )
    eligible_history_columns = {
        column: when(size(column) >= min_prior_runs, col(column))
        for column in ("points", "times")
    }
    duration_deviation_expr = _median_expr("transform(times, t -> abs(t - usual_time))")
    baselines = (
        _with_trend(histories.withColumns(eligible_history_columns))
        .selectExpr(
            "*",
            f"{_TREND_PREDICTION_EXPR} AS expected_count",
            f"{_median_expr('times')} AS usual_time",
        )
        .selectExpr(
            "*",
            "exp(usual_time) AS expected_seconds",
            f"{_tolerance_expr('deviation', _SIZE_TOLERANCE_FACTOR)} AS size_factor",
            f"{_tolerance_expr(duration_deviation_expr, _DURATION_TOLERANCE_FACTOR)} AS time_factor",
        )
    )
    reason_expr = """CASE WHEN record_count IS NULL THEN 'uncounted'
                     WHEN record_count <= 0 THEN 'empty'
                     WHEN record_count < expected_count / size_factor THEN 'shrunk'
                     WHEN record_count > expected_count * size_factor THEN 'inflated'
                     WHEN seconds > expected_seconds * time_factor THEN 'slow'
                     WHEN seconds < expected_seconds / time_factor THEN 'fast' END AS reason"""
    classified = baselines.selectExpr(
        *RUN_KEYS,
        "record_count",
        "expected_count",
        "seconds",
        "expected_seconds",
        reason_expr,
    )
    suspect_expr = (
        "CASE WHEN reason IS NOT NULL THEN true WHEN judged THEN false END AS suspect"
    )
    return classified.selectExpr(
        "*", "expected_count IS NOT NULL AS judged", suspect_expr
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Fit a linear trend to each row's ``points``, a time-ordered array of (day, log count).

    Ingests with missing or duplicated data would distort a least-squares fit, so a robust, median-based line is
    fitted first, using the slopes between corresponding points in the two halves of the series. Least squares
    is then fitted to the inliers. ``deviation`` is the median absolute residual from the robust line.
    """

    def mean_expr(term: str) -> str:
        return (
            f"try_divide(aggregate(near, 0D, (total, p) -> total + {term}), size(near))"
        )

    half_size_expr = "int(size(points) / 2)"
    slopes_expr = f"""zip_with(slice(points, 1, {half_size_expr}), slice(points, -{half_size_expr}, {half_size_expr}),
                          (a, b) -> (b.value - a.value) / (b.day - a.day))"""
    abs_residual_expr = "abs(p.value - rough_slope * p.day - rough_level)"
    column_exprs = {
        "rough_slope": _median_expr(slopes_expr),
        "rough_level": _median_expr(
            "transform(points, p -> p.value - rough_slope * p.day)"
        ),
        "deviation": _median_expr(f"transform(points, p -> {abs_residual_expr})"),
        "near": f"filter(points, p -> {abs_residual_expr} <= {_ANOMALY_DEVIATIONS} * deviation + 1e-9)",
        "mean_day": mean_expr("p.day"),
        "mean_value": mean_expr("p.value"),
        "slope": f"""coalesce(try_divide({mean_expr("(p.day - mean_day) * (p.value - mean_value)")},
                                         {mean_expr("pow(p.day - mean_day, 2)")}), rough_slope)""",
    }
    for column, expression in column_exprs.items():
        series = series.withColumn(column, expr(expression))
    return series


def _median_expr(array_expr: str) -> str:
    midpoint_expr = "(get(s, int((size(s) - 1) / 2)) + get(s, int(size(s) / 2))) / 2"
    return f"transform(array(sort_array({array_expr})), s -> {midpoint_expr})[0]"


def _tolerance_expr(log_deviation: str, min_factor: float) -> str:
    return f"greatest(exp({_ANOMALY_DEVIATIONS} * {log_deviation}), {min_factor}D)"


def _get_ingest_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.filter("kind = 'ingest'").select("job_id")
