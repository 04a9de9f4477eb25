"""Estimate a sync request's failure probability from the history of its job and of similar jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from twinsite.operators.skew import salted_join
from twinsite.plans.runs.ledger import RUN_KEYS
from twinsite.workspace import materialize

# Columns that group syncs with similar failure rates, ordered from coarsest to finest.
_GROUPING_LEVELS = ("route", "upstream_job_id", "job_id")
# Prior strength: the coarser level's estimate is weighted as this many requests at the finer level.
_PRIOR_REQUESTS = 10


def label_requests(
    requests: DataFrame, ledger: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return each request with its job's grouping columns and whether any task in its run ever ``failed``."""
    failed_runs = (
        ledger.filter("state = 'failed'")
        .select(*RUN_KEYS)
        .distinct()
        .withColumn("failed", lit(True))
    )
    job_groups = jobs.selectExpr(
        "job_id", "upstream_job_id", "struct(source_site_id, target_site_id) AS route"
    )
    labelled = salted_join(
        salted_join(requests, job_groups, ["job_id"], "left"),
        failed_runs,
        RUN_KEYS,
        "left",
    )
    return labelled.selectExpr(
        "request_id", "logical_date", *_GROUPING_LEVELS, "failed IS NOT NULL AS failed"
    )


def estimate_failure_risks(
    training_requests: DataFrame, scoring_requests: DataFrame
) -> DataFrame:
    """Add ``risk`` to ``scoring_requests``, estimated only from the outcomes of ``training_requests``.

    The estimate starts at the overall failure rate. Each finer grouping level updates it towards that group's
    own rate, weighted by its request count (a beta-binomial posterior mean). Jobs with a long history are
    scored mostly on that history, while new or unknown jobs fall back to the coarser levels.
    """
    counts = training_requests.groupingSets(
        [(), *((level,) for level in _GROUPING_LEVELS)], *_GROUPING_LEVELS
    ).agg(
        expr(f"grouping_id() = {2 ** len(_GROUPING_LEVELS) - 1} AS overall"),
        expr("count(*) AS requests"),
        expr("count_if(failed) AS failures"),
    )
    failure_stats = materialize(counts, "failure-records")
    base_rate = (
        failure_stats.filter("overall")
        .selectExpr("(failures + 1) / (requests + 2)")
        .scalar()
    )
    scored = materialize(scoring_requests, "upcoming-requests").withColumn(
        "risk", coalesce(base_rate, lit(0.5))
    )
    for level in _GROUPING_LEVELS:
        level_stats = failure_stats.filter(f"{level} IS NOT NULL").select(
            level, "requests", "failures"
        )
        posterior_expr = f"coalesce((failures + {_PRIOR_REQUESTS} * risk) / (requests + {_PRIOR_REQUESTS}), risk) AS risk"
        scored = salted_join(scored, level_stats, [level], "left").selectExpr(
            *scoring_requests.columns, posterior_expr
        )
    return scored
