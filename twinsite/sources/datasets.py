"""Inspect, read and overwrite entire Parquet datasets of any schema."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from twinsite.errors import InvalidSetting, UnreadableDataset, ValidationFailed
from twinsite.operators.compare import find_mismatched_columns
from twinsite.operators.fingerprints import (
    Fingerprint,
    compute_fingerprint,
    observe_fingerprint,
)
from twinsite.storage import StoragePath

# Spark's names for the success marker, the staging directory for uncommitted files, and the null partition value.
SUCCESS_MARKER = "_SUCCESS"
UNCOMMITTED_FOLDER = "_temporary"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class DatasetStatus(StrEnum):
    """Status of a dataset path. A zero-row dataset still has a schema-only file, so it counts as present."""

    MISSING = "missing"
    EMPTY = "empty"
    PRESENT = "present"


def build_dataset_path(
    base_uri: str | None, folder: str | None, file_name: str | None
) -> str:
    """Join a site's base URI with a folder and a file name; raise if any of them is not set."""
    for name, value in {
        "base URI": base_uri,
        "folder": folder,
        "file name": (file_name or "").strip("/"),
    }.items():
        if value is None or not value.strip():
            raise InvalidSetting(f"the {name} is not set")
    segments = [segment for segment in f"{folder}/{file_name}".split("/") if segment]
    if "." in segments or ".." in segments:
        raise InvalidSetting(
            f"folder and file name must not hold relative segments: {folder}/{file_name}"
        )
    return base_uri + ("" if base_uri.endswith("/") else "/") + "/".join(segments)


def get_dataset_status(spark: SparkSession, path: str) -> DatasetStatus:
    """Return whether the path is missing, has no data files or contains a dataset. Reads no rows."""
    location = StoragePath(spark, path)
    if not location.exists():
        return DatasetStatus.MISSING
    return (
        DatasetStatus.EMPTY
        if _find_first_data_file_folders(location) is None
        else DatasetStatus.PRESENT
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset's last write completed, based on the success marker that Spark writes last."""
    location = StoragePath(spark, path)
    return location.is_file() or (location / SUCCESS_MARKER).exists()


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Detect an in-progress or failed overwrite. A missing success marker is not enough, as other tools omit it."""
    return (
        not is_write_complete(spark, path)
        and (StoragePath(spark, path) / UNCOMMITTED_FOLDER).exists()
    )


def get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition columns from the dataset's ``name=value`` directories, outermost first.

    Raises if partition directories are mixed with other data, because Spark would silently skip part of it.
    """
    location = StoragePath(spark, path)
    if location.is_file():
        return []
    columns, glob_prefix = [], ""
    for folder in [*(_find_first_data_file_folders(location) or []), ""]:
        if not location.count_matches(f"{glob_prefix}[^.]*=*"):
            break
        name = folder.partition("=")[0]
        visible_count = location.count_matches(
            f"{glob_prefix}[^_.]*"
        ) + location.count_matches(f"{glob_prefix}_*=*")
        if (
            "=" not in folder
            or location.count_matches(f"{glob_prefix}{name}=*") != visible_count
        ):
            raise UnreadableDataset(
                f"{path} mixes column subfolders with other files or folders"
            )
        columns.append(unquote(name))
        glob_prefix += f"{name}=*/"
    return columns


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read every row and column at a path, exactly as stored.

    A default read infers the schema from one file, skips non-partition subdirectories, and parses the partition
    value ``007`` as the number 7. This function merges all file schemas and keeps partition values as strings.
    """
    if (status := get_dataset_status(spark, path)) is not DatasetStatus.PRESENT:
        raise UnreadableDataset(f"{path} is {status}")
    partition_columns = get_partition_columns(spark, path)
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    df = reader.parquet(
        path, mergeSchema=True, recursiveFileLookup=not partition_columns
    )
    if all(
        field.dataType == StringType()
        for field in df.schema
        if field.name in partition_columns
    ):
        return df
    fields = [
        (
            StructField(field.name, StringType())
            if field.name in partition_columns
            else field
        )
        for field in df.schema
    ]
    return reader.schema(StructType(fields)).parquet(path)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the dataset's files without opening them."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def write_dataset(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Fingerprint:
    """Overwrite the path with ``rows`` and return the fingerprint of the data passed to the writer.

    Each task writes its own input partition, so a plain copy involves no shuffle.
    """
    observed_df, observation = observe_fingerprint(rows)
    writer = observed_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    fingerprint = Fingerprint(**observation.get)
    if partition_by and not fingerprint.row_count:
        # An empty write creates no partition directories, so add an empty null partition to preserve the schema.
        null_partition = "/".join(
            f"{name}={NULL_PARTITION_VALUE}" for name in partition_by
        )
        rows.drop(*partition_by).limit(0).write.parquet(f"{path}/{null_partition}")
    return fingerprint


def verify_dataset(
    spark: SparkSession, path: str, schema: StructType, expected: Fingerprint
) -> None:
    """Read a dataset back and raise unless it has the expected schema, row count and content."""
    stored_df = read_dataset(spark, path)
    if mismatched_columns := find_mismatched_columns(schema, stored_df.schema):
        raise ValidationFailed(
            f"{path} differs in the columns {', '.join(mismatched_columns)}"
        )
    actual = compute_fingerprint(stored_df)
    if actual.row_count != expected.row_count:
        raise ValidationFailed(
            f"{path} holds {actual.row_count} rows instead of {expected.row_count}"
        )
    if actual != expected:
        raise ValidationFailed(
            f"{path} holds the right number of rows, but other values"
        )


def write_verified(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Fingerprint:
    """Overwrite a dataset, then read it back to verify that it matches ``rows``."""
    fingerprint = write_dataset(rows, path, partition_by)
    verify_dataset(rows.sparkSession, path, rows.schema, fingerprint)
    return fingerprint


def _find_first_data_file_folders(location: StoragePath) -> list[str] | None:
    """Return the directory names leading to the first data file found, or None if there is no data file."""
    if location.is_file():
        return []
    for entry in location.entries():
        if entry.name.startswith(".") or (
            entry.name.startswith("_") and "=" not in entry.name
        ):
            continue
        if not entry.is_folder:
            return []
        if (
            subfolders := _find_first_data_file_folders(location / entry.name)
        ) is not None:
            return [entry.name, *subfolders]
    return None
