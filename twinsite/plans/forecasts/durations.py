"""Predict write duration as a per-site fixed overhead plus a per-row cost, scaled by a weekday factor."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnull,
    lit,
    weekday,
    when,
)

from twinsite.functions.times import seconds_between
from twinsite.plans.runs.ledger import RUN_KEYS, summarize_task_attempts
from twinsite.workspace import materialize

# Number of timed writes at which a site's regression has the same weight as the pooled regression.
_PRIOR_WRITES = 3
# Log errors are clipped to this bound to limit the influence of outliers such as hung writes.
_MAX_LOG_ERROR = 0.7
# The fallback prediction when there is no training data, and the lower bound on predictions.
_DEFAULT_DURATION_SECONDS = 60.0
_MIN_DURATION_SECONDS = 0.001


def get_successful_writes(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each timed, successful write attempt with its ``site_id``, ``record_count`` and ``actual_seconds``."""
    return (
        summarize_task_attempts(ledger.filter("task = 'write'"))
        .filter("started_at < succeeded_at")
        .join(jobs.selectExpr("job_id", "target_site_id AS site_id"), "job_id", "left")
        .select(
            *RUN_KEYS,
            "attempt",
            "site_id",
            expr("if(record_count >= 0, record_count, NULL) AS record_count"),
            seconds_between("started_at", "succeeded_at")
            .cast("double")
            .alias("actual_seconds"),
        )
    )


@dataclass(frozen=True)
class DurationModel:
    """Fitted model tables. The ``overall`` row of ``lines`` and ``sizes`` is the fallback for unseen sites and jobs."""

    lines: DataFrame
    sizes: DataFrame
    weekdays: DataFrame

    @classmethod
    def fit(cls, writes: DataFrame) -> DurationModel:
        """Fit the model to the output of :func:`get_successful_writes`.

        Parameters are cast to single precision to make predictions reproducible. This drops the low-order
        digits of the sums, which depend on task completion order.
        """
        regressions = materialize(_fit_site_regressions(writes), "site-lines")
        typical_row_count = expr("float(expm1(avg(log1p(record_count)))) AS usual_rows")
        sizes = writes.rollup("job_id").agg(
            expr("grouping(job_id) = 1 AS overall"), typical_row_count
        )
        clipped_log_error = expr(
            f"greatest(-{_MAX_LOG_ERROR}, least({_MAX_LOG_ERROR}, ln(actual_seconds / on_line)))"
        )
        weekday_factors = (
            _with_linear_prediction(
                writes.filter("record_count IS NOT NULL"),
                regressions,
                col("record_count"),
            )
            .groupBy(weekday("logical_date").alias("weekday"))
            .agg(exp(avg(clipped_log_error)).cast("float").alias("factor"))
        )
        return cls(regressions, materialize(sizes, "usual-sizes"), weekday_factors)

    def predict(self, writes: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Missing record counts are imputed with the job's typical row count."""
        writes_with_sizes = writes.join(
            self.sizes.filter("NOT overall").drop("overall"), "job_id", "left"
        )
        row_count = coalesce(
            "record_count", "usual_rows", _get_overall_value(self.sizes, "usual_rows")
        )
        return (
            _with_linear_prediction(writes_with_sizes, self.lines, row_count)
            .withColumn("weekday", weekday("logical_date"))
            .join(self.weekdays, "weekday", "left")
            .selectExpr(
                *writes.columns, "on_line * coalesce(factor, 1) AS predicted_seconds"
            )
        )


def _fit_site_regressions(writes: DataFrame) -> DataFrame:
    """Fit ``line`` (overhead, per_row) per site and overall by minimizing squared *relative* error.

    A hung write has a relative error of at most 100%, so it cannot dominate the fit as it would under ordinary
    least squares. With u = 1 / seconds and v = rows / seconds, the fit brings overhead * u + per_row * v
    as close to 1 as possible. ``trust`` is a weight that grows from 0 to 1 with the number of writes.
    """
    features = writes.filter("record_count IS NOT NULL").selectExpr(
        "site_id", "1 / actual_seconds AS u", "record_count / actual_seconds AS v"
    )
    sum_aggs = (
        expr(f"sum({' * '.join(product)}) AS {product}")
        for product in ("u", "v", "uu", "uv", "vv")
    )
    # If row counts are constant or duration does not increase with them, attribute all time to overhead.
    slope_expr = "if(uu * vv - uv * uv > 1e-9 * uu * vv, (uu * v - uv * u) / (uu * vv - uv * uv), 0)"
    return (
        features.rollup("site_id")
        .agg(
            expr("grouping(site_id) = 1 AS overall"),
            expr("count(*) AS writes"),
            *sum_aggs,
        )
        .selectExpr(
            "*", f"greatest(least({slope_expr}, try_divide(v, vv)), 0) AS per_row"
        )
        .selectExpr(
            "site_id",
            "overall",
            f"1 / (1 + pow({_PRIOR_WRITES} / writes, 2)) AS trust",
            "struct(float(greatest((u - per_row * uv) / uu, 0)) AS overhead, float(per_row) AS per_row) AS line",
        )
    )


def _with_linear_prediction(
    writes: DataFrame, regressions: DataFrame, row_count: Column
) -> DataFrame:
    """Add ``on_line``: the site's predicted seconds for ``row_count``, shrunk towards the pooled prediction."""

    def predict_seconds(coefficients: Column) -> Column:
        return greatest(
            coefficients["overhead"]
            + coefficients["per_row"] * row_count.cast("double"),
            lit(_MIN_DURATION_SECONDS),
        )

    writes_with_coefficients = writes.join(
        regressions.filter("NOT overall").drop("overall"), "site_id", "left"
    )
    pooled_seconds = predict_seconds(col("pooled"))
    blended_seconds = pooled_seconds * F.pow(
        predict_seconds(col("line")) / pooled_seconds, coalesce("trust", lit(0))
    )
    return writes_with_coefficients.withColumn(
        "pooled", _get_overall_value(regressions, "line")
    ).withColumn(
        "on_line",
        when(isnull("pooled"), _DEFAULT_DURATION_SECONDS).otherwise(blended_seconds),
    )


def _get_overall_value(df: DataFrame, column: str) -> Column:
    return df.filter("overall").select(column).scalar()
