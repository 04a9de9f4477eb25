"""Audit job configs for paths that would overwrite a job's own source or another job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from twinsite.functions.paths import (
    GLOB_CHARACTER_PATTERN,
    is_strict_subpath,
    path_segments,
)
from twinsite.operators.skew import salted_join, get_shuffle_partitions
from twinsite.plans.files.locations import (
    LOCATION,
    SIDES,
    configured_path,
    with_ancestors,
)
from twinsite.plans.runs.ledger import get_sync_jobs
from twinsite.workspace import materialize

# This many jobs on one target produce half a million pairs, enough to justify salting the join key.
_HOT_TARGET_MIN_JOBS = 1_000


def audit_paths(jobs: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each sync job's full source and target URIs with its first failed check, or ``ok``."""
    sync_jobs = get_sync_jobs(jobs)
    for side in SIDES:
        base_uris = sites.selectExpr(
            f"site_id AS {side}_site_id",
            f"trim(TRAILING '/' FROM base_uri) AS {side}_base",
        )
        sync_jobs = sync_jobs.join(base_uris, f"{side}_site_id", "left")
        sync_jobs = sync_jobs.withColumn(
            f"{side}_uri", concat(f"{side}_base", configured_path(side))
        )
    combined_paths = concat_ws("/", "source_path", "target_path")
    verdict = (
        when(isnull("source_uri") | isnull("target_uri"), "missing_setting")
        .when(combined_paths.rlike(GLOB_CHARACTER_PATTERN), "pattern")
        .when(
            arrays_overlap(path_segments(combined_paths), lit([".", ".."])),
            "relative_segment",
        )
        .when(expr("source_uri = target_uri"), "same_path")
        .when(is_strict_subpath("target_uri", "source_uri"), "target_inside_source")
        .when(is_strict_subpath("source_uri", "target_uri"), "source_inside_target")
        .otherwise("ok")
    )
    return sync_jobs.select(
        "job_id", "source_uri", "target_uri", verdict.alias("verdict")
    )


def find_conflicting_targets(jobs: DataFrame) -> DataFrame:
    """Return pairs of jobs with the ``same`` or ``nested`` targets, where one overwrites the other's output.

    Targets are joined only to their ancestor paths, so non-conflicting pairs are never generated. The output is
    still quadratic in the number of jobs per target; use :func:`count_target_conflicts` to get counts instead.
    """
    targets = _get_job_targets(jobs)
    outer_targets = targets.selectExpr(
        "job_id AS outer_job_id", "site_id", "path AS ancestor"
    )
    # The join can fan out heavily, so repartition first even if the input is small.
    repartitioned = targets.repartition(
        get_shuffle_partitions(jobs.sparkSession), "job_id"
    )
    inner_targets = with_ancestors(repartitioned, "path").filter("depth > 0")
    return (
        salted_join(
            inner_targets,
            outer_targets,
            ["site_id", "ancestor"],
            min_rows=_HOT_TARGET_MIN_JOBS,
        )
        .filter("ancestor != path OR outer_job_id < job_id")
        .selectExpr(
            "outer_job_id",
            "job_id AS inner_job_id",
            "site_id",
            "ancestor AS outer_path",
            "if(ancestor = path, 'same', 'nested') AS relation",
        )
    )


def count_target_conflicts(jobs: DataFrame) -> DataFrame:
    """For each job with a conflict, count the other jobs writing to the same, an ancestor or a descendant path.

    ``least_rival_job_id`` is the lowest conflicting job ID, as a starting point for investigation. Jobs are
    aggregated per target before the self-join, so the cost stays linear however many jobs share a target.
    """
    targets = _get_job_targets(jobs)
    writer_counts = targets.groupBy(*LOCATION).agg(
        count("*").alias("writers"), F.min("job_id").alias("first")
    )
    writer_counts = materialize(writer_counts, "target-writers")
    target_ancestors = with_ancestors(writer_counts, "path").filter(
        "depth > 0 AND ancestor != path"
    )
    outer_targets = writer_counts.toDF(
        "site_id", "ancestor", "outer_writers", "outer_first"
    )
    unpivot_expr = """stack(2, path, outer_writers, 0L, outer_first, ancestor, 0L, writers, first)
                   AS (path, outer_jobs, inner_jobs, nested_first)"""
    duplicate_writers = salted_join(targets, writer_counts, LOCATION).filter(
        "job_id != first"
    )
    count_columns = ("same_jobs", "outer_jobs", "inner_jobs")
    conflicts = (
        salted_join(target_ancestors, outer_targets, ["site_id", "ancestor"])
        .selectExpr("site_id", unpivot_expr)
        .unionByName(
            duplicate_writers.selectExpr(
                *LOCATION, "1L AS same_jobs", "first", "job_id AS second"
            ),
            True,
        )
        .groupBy(*LOCATION)
        .agg(
            *(zeroifnull(F.sum(column)).alias(column) for column in count_columns),
            *(
                F.min(column).alias(column)
                for column in ("first", "second", "nested_first")
            ),
        )
    )
    min_conflicting_job_expr = (
        "least(if(job_id = first, second, first), nested_first) AS least_rival_job_id"
    )
    return salted_join(targets, conflicts, LOCATION).selectExpr(
        *targets.columns, *count_columns, min_conflicting_job_expr
    )


def _get_job_targets(jobs: DataFrame) -> DataFrame:
    targets = jobs.select(
        "job_id",
        col("target_site_id").alias("site_id"),
        configured_path("target").alias("path"),
    )
    return targets.filter("path IS NOT NULL")
