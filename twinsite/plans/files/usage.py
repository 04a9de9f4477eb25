"""Storage usage and orphan file reports for each site. These reports do not delete anything."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr

from twinsite.functions.paths import normalize_path, parent_path, path_segments
from twinsite.functions.times import timestamp_literal
from twinsite.operators.skew import salted_join
from twinsite.plans.files.locations import job_locations, with_ancestors
from twinsite.sources.datasets import UNCOMMITTED_FOLDER

SMALL_FILE_BYTES = 1024 * 1024


def compute_folder_totals(
    listing: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return the recursive file count, bytes, small file count and latest modification time per site and folder.

    Files are pre-aggregated by parent folder, so only those totals are rolled up to the ancestors.
    """
    parent_totals = (
        listing.filter("NOT is_dir")
        .withColumn("path", normalize_path("path"))
        .groupBy("site_id", parent_path("path").alias("parent"))
        .agg(
            expr("count(*) AS file_count"),
            expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
            expr(f"count_if(size_bytes < {small_file_bytes:d}) AS small_files"),
            expr("max(modified_at) AS newest_at"),
        )
    )
    return (
        with_ancestors(parent_totals, "parent")
        .groupBy("site_id", expr("if(depth = 0, '/', ancestor) AS folder"), "depth")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("file_count", "total_bytes", "small_files")
            ),
            F.max("newest_at").alias("newest_at"),
        )
    )


def find_orphan_files(
    listing: DataFrame, jobs: DataFrame, older_than: datetime
) -> DataFrame:
    """Return old files that are ``temporary`` (left by a failed write) or ``unowned`` (outside all job locations).

    A file is owned if a job references its path or an ancestor folder. Ancestors are checked once per folder.
    """
    files = (
        listing.filter(
            ~col("is_dir") & (col("modified_at") < timestamp_literal(older_than))
        )
        .select(
            "entry_id",
            "site_id",
            "path",
            "size_bytes",
            normalize_path("path").alias("normal"),
        )
        .withColumn("parent", parent_path("normal"))
    )
    is_temporary = array_contains(path_segments("path"), UNCOMMITTED_FOLDER)
    job_paths = (
        job_locations(jobs)
        .filter("path IS NOT NULL")
        .select("site_id", "path")
        .distinct()
    )

    folder_ancestors = with_ancestors(
        files.select("site_id", "parent").distinct(), "parent"
    )
    matched_ancestors = salted_join(
        folder_ancestors,
        job_paths.toDF("site_id", "ancestor"),
        ["site_id", "ancestor"],
        "left_semi",
    )
    owned_folders = matched_ancestors.select("site_id", "parent").distinct()
    orphan_candidates = salted_join(
        files.filter(~is_temporary), owned_folders, ["site_id", "parent"], "left_anti"
    )
    unowned_files = salted_join(
        orphan_candidates,
        job_paths.toDF("site_id", "normal"),
        ["site_id", "normal"],
        "left_anti",
    )

    output_columns = ["entry_id", "site_id", "path", "size_bytes"]
    temporary_files = files.filter(is_temporary).selectExpr(
        *output_columns, "'temporary' AS reason"
    )
    return temporary_files.union(unowned_files.selectExpr(*output_columns, "'unowned'"))
