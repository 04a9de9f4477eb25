"""Rebuild a dataset partitioned by booking day when both sites have corrupt files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, zeroifnull

from twinsite.errors import ValidationFailed, WriteRefused
from twinsite.functions.transactions import TRANSACTION_COLUMNS
from twinsite.jobs.guard import check_no_overlap, check_new_target
from twinsite.jobs.incremental import DAY_COLUMN
from twinsite.sources.datasets import (
    DatasetStatus,
    get_dataset_status,
    get_partition_columns,
    read_dataset,
    write_verified,
)
from twinsite.sources.tables import TRANSACTIONS_SCHEMA, create_local_dataframe
from twinsite.storage import run_scope
from twinsite.workspace import materialize

_log = logging.getLogger(__name__)

# Readers skip names that start with an underscore.
REPORT_FOLDER = "_salvage_report"

_SITES = ("primary", "replica")
# An empty Parquet file contains only a footer.
_MAX_EMPTY_FILE_BYTES = 1 << 16
# Captures the file path from the partition directory onward (group 1) and the partition value (group 2).
_PARTITION_PATH_PATTERN = f".*/({DAY_COLUMN}=([^/]+)/.*)"
_FILE_EXPR = (
    f"regexp_extract(_metadata.file_path, '{_PARTITION_PATH_PATTERN}', 1) AS file"
)
_DAY_EXPR = f"regexp_extract(_metadata.file_path, '{_PARTITION_PATH_PATTERN}', 2) AS {DAY_COLUMN}"


@dataclass(frozen=True)
class SalvageReport:
    """Summary of recovered and lost data. Details are in the ``unreadable_files`` and ``days`` tables at ``report``."""

    row_count: int
    unreadable_files: int
    days_from_replica: int
    lost_days: int
    report: str


@run_scope()
def salvage_dataset(
    spark: SparkSession,
    primary: str,
    replica: str,
    target: str,
    *,
    traced: bool = False,
) -> SalvageReport:
    """Copy each of the primary's day partitions to a new dataset from the first site where it is fully readable.

    Partitions that neither site can read are reported as lost, and those that exist only in the replica are skipped.
    Neither source is modified. ``traced`` keeps the ``origin`` lineage column in the output.
    """
    site_paths = dict(zip(_SITES, (primary, replica)))
    check_no_overlap(spark, target, primary, replica)
    check_new_target(spark, target)
    primary_df, replica_df = (
        _inspect_data_files(spark, path).withColumn("site", lit(site))
        for site, path in site_paths.items()
    )
    files_df = materialize(primary_df.union(replica_df), "examined-files")

    readable_exprs = (
        expr(f"every(readable) FILTER (WHERE site = '{site}') AS {site}_whole")
        for site in _SITES
    )
    count_exprs = (
        expr(f"sum(row_count) FILTER (WHERE site = '{site}') AS {site}_rows")
        for site in _SITES
    )
    days_df = (
        files_df.groupBy(DAY_COLUMN)
        .agg(*readable_exprs, *count_exprs)
        .filter("primary_whole IS NOT NULL")
        .selectExpr(
            DAY_COLUMN,
            "CASE WHEN primary_whole THEN 'primary' WHEN replica_whole THEN 'replica' ELSE 'lost' END AS origin",
            "CASE WHEN primary_whole THEN primary_rows WHEN replica_whole THEN replica_rows ELSE 0 END AS row_count",
        )
    )
    # The plan has one row per partition, and only the selected partitions are read again.
    plan = days_df.collect()
    selected_paths = {
        site: [
            f"{path}/{DAY_COLUMN}={day}" for day, origin, _ in plan if origin == site
        ]
        for site, path in site_paths.items()
    }
    primary_df, replica_df = (
        _rows(spark, selected_paths[site]).selectExpr(
            "*", f"'{site}' AS origin", _DAY_EXPR
        )
        for site in _SITES
    )
    recovered_df = primary_df.union(replica_df)
    write_result = write_verified(
        recovered_df if traced else recovered_df.drop("origin"), target, [DAY_COLUMN]
    )
    expected_counts = {day: row_count for day, _, row_count in plan if row_count}
    if (
        dict(read_dataset(spark, target).groupBy(DAY_COLUMN).count().collect())
        != expected_counts
    ):
        raise ValidationFailed(
            f"the days in {target} do not have the rows of their origins"
        )

    report_path = f"{target}/{REPORT_FOLDER}"
    unreadable_df = files_df.filter("NOT readable").select("site", DAY_COLUMN, "file")
    unreadable_df.write.parquet(f"{report_path}/unreadable_files")
    days_df.write.parquet(f"{report_path}/days")
    lost_days = sorted(day for day, origin, _ in plan if origin == "lost")
    if lost_days:
        _log.warning("Neither site can read these days: %s", ", ".join(lost_days))
    return SalvageReport(
        write_result.row_count,
        unreadable_df.count(),
        len(selected_paths["replica"]),
        len(lost_days),
        report_path,
    )


def _inspect_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data ``file`` with its day and ``row_count``.

    A file is ``readable`` if the number of decoded rows matches the row count in its footer.
    """
    if (status := get_dataset_status(spark, path)) is DatasetStatus.MISSING:
        raise WriteRefused("missing_source", f"there is nothing at {path}")
    if status is DatasetStatus.PRESENT and get_partition_columns(spark, path) != [
        DAY_COLUMN
    ]:
        raise WriteRefused(
            "wrong_layout", f"{path} is not stored in one subfolder per {DAY_COLUMN}"
        )

    df = _rows(spark, [path], skip_damage=True)
    footer_counts_df = (
        df.selectExpr(_FILE_EXPR).groupBy("file").agg(count("*").alias("promised"))
    )
    # Counting over a hash forces the reader to decode every value.
    hashes_df = df.selectExpr(
        _FILE_EXPR, f"hash({', '.join(TRANSACTION_COLUMNS)}) AS content"
    )
    decoded_counts_df = hashes_df.groupBy("file").agg(
        expr("count_if(content >= 0) + count_if(content < 0) AS decoded")
    )
    binary_df = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    # Scans skip zero-byte files, so take the paths from Spark's file index.
    paths_df = create_local_dataframe(
        spark,
        "_metadata struct<file_path: string>",
        (((file,),) for file in binary_df.inputFiles()),
    )
    files_df = (
        paths_df.selectExpr(_FILE_EXPR, _DAY_EXPR)
        .join(footer_counts_df, "file", "left")
        .join(decoded_counts_df, "file", "left")
    )
    files_df = materialize(files_df, "examined-files")

    # A file that returned no rows is corrupt or empty. Only try the few small ones that end in the Parquet magic bytes.
    small_files_df = binary_df.filter(
        f"length <= {_MAX_EMPTY_FILE_BYTES} AND substr(content, -4) = X'50415231'"
    )
    candidates_df = small_files_df.selectExpr(_FILE_EXPR, "path").join(
        files_df.filter("promised IS NULL"), "file", "left_semi"
    )
    empty_files = _find_openable_files(spark, candidates_df.collect())
    is_readable = coalesce(
        col("promised") == col("decoded"), col("file").isin(empty_files)
    )
    return files_df.select(
        "file",
        DAY_COLUMN,
        zeroifnull("decoded").alias("row_count"),
        is_readable.alias("readable"),
    )


def _find_openable_files(
    spark: SparkSession, files: list[tuple[str, str]]
) -> list[str]:
    """Return the names of the files that open, given (name, path) pairs. Runs one job and bisects on failure."""
    try:
        if files:
            _rows(spark, [path for _, path in files]).count()
        return [name for name, _ in files]
    except (Py4JJavaError, PySparkException):
        mid = len(files) // 2
        return (
            _find_openable_files(spark, files[:mid])
            + _find_openable_files(spark, files[mid:])
            if mid
            else []
        )


def _rows(
    spark: SparkSession, paths: list[str], skip_damage: bool = False
) -> DataFrame:
    reader = spark.read.schema(TRANSACTIONS_SCHEMA).options(
        recursiveFileLookup=True, ignoreCorruptFiles=skip_damage
    )
    return reader.parquet(*paths)
