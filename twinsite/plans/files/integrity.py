"""Detect file corruption and changes since the last validation, using only listings and checksums."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, translate

from twinsite.functions.paths import normalize_path
from twinsite.operators.skew import salted_join
from twinsite.operators.timelines import latest_per_key
from twinsite.plans.files.locations import LOCATION
from twinsite.workspace import materialize


def find_corrupted_files(
    listing: DataFrame, checksums: DataFrame, validations: DataFrame
) -> DataFrame:
    """Return files that fail verification despite being unmodified since their last recorded checksum.

    ``finding`` is the first of ``resized``, ``unchecked``, ``unreadable`` and ``corrupt`` that applies.
    """
    latest_validations = _get_latest_validations(
        validations.filter("checksum IS NOT NULL")
    ).selectExpr(*LOCATION, "struct(*) AS record")
    files = listing.filter("NOT is_dir").select(
        "entry_id",
        "site_id",
        normalize_path("path").alias("path"),
        expr("path AS listed"),
        "size_bytes",
        "modified_at",
    )
    finding_expr = """CASE WHEN size_bytes != record.size_bytes THEN 'resized' WHEN checked IS NULL THEN 'unchecked'
                      WHEN checksum IS NULL THEN 'unreadable' WHEN checksum != record.checksum THEN 'corrupt'
                 END AS finding"""
    return (
        salted_join(files, latest_validations, LOCATION)
        .filter("modified_at = record.modified_at")
        .join(
            _lowercase_checksum(checksums).withColumn("checked", lit(True)),
            "entry_id",
            "left",
        )
        .selectExpr(
            "entry_id",
            "site_id",
            "listed AS path",
            finding_expr,
            "record.record_id",
            "record.validated_at",
        )
        .filter("finding IS NOT NULL")
    )


def detect_file_changes(
    listing: DataFrame, checksums: DataFrame, validations: DataFrame
) -> DataFrame:
    """Return each ``created``, ``modified``, ``moved`` or ``deleted`` data file with the bytes to back up.

    A deleted and a created file on the same site count as a move only if no other such file shares their checksum.
    Counting files per checksum avoids a pairwise join of the many empty files, which all have the same checksum.
    """
    is_data_file = "path != '' AND NOT (contains(path, '/_') OR contains(path, '/.'))"
    previous_files = (
        _get_latest_validations(validations)
        .filter(is_data_file)
        .selectExpr(*LOCATION, "record_id", "checksum AS old_checksum")
    )
    entries = (
        listing.filter("NOT is_dir")
        .withColumn("path", normalize_path("path"))
        .filter(is_data_file)
    )
    current_files = latest_per_key(
        entries.select(*LOCATION, "entry_id", "size_bytes"), LOCATION, ["entry_id"]
    )
    change_expr = """CASE WHEN record_id IS NULL THEN 'created' WHEN entry_id IS NULL THEN 'deleted'
                     ELSE 'modified' END AS change"""
    changed_files = materialize(
        current_files.join(_lowercase_checksum(checksums), "entry_id", "left")
        .join(previous_files, list(LOCATION), "full")
        .filter("(checksum = old_checksum) IS NOT TRUE")
        .selectExpr(
            *LOCATION,
            change_expr,
            "coalesce(checksum, old_checksum) AS checksum",
            "size_bytes",
        ),
        "changed-files",
    )
    path_aggs = (
        expr(f"max(if(change = '{change_type}', path, NULL)) AS {change_type}")
        for change_type in ("created", "deleted")
    )
    moves = (
        changed_files.filter("change != 'modified' AND checksum IS NOT NULL")
        .groupBy("site_id", "checksum")
        .agg(count("*").alias("files"), *path_aggs)
        .filter("files = 2 AND created IS NOT NULL AND deleted IS NOT NULL")
        .selectExpr(
            "site_id", "explode(array(created, deleted)) AS path", "deleted AS old_path"
        )
    )
    return (
        changed_files.join(moves, list(LOCATION), "left")
        .filter("NOT path <=> old_path")
        .withColumn("change", expr("if(old_path IS NULL, change, 'moved')"))
        .withColumn(
            "bytes_to_copy",
            expr("if(change IN ('created', 'modified'), size_bytes, 0)"),
        )
        .select(*LOCATION, "change", "old_path", "bytes_to_copy")
    )


def _get_latest_validations(validations: DataFrame) -> DataFrame:
    normalized = validations.withColumn("path", normalize_path("path"))
    return _lowercase_checksum(
        latest_per_key(normalized, LOCATION, ["validated_at", "record_id"])
    )


def _lowercase_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "checksum", translate("checksum", ascii_uppercase, ascii_lowercase)
    )
