"""Preflight checks that run before a job modifies any file.

On overwrite, Spark clears the target before it reads the source. If the two overlap, the
data is lost before the job fails, so every job that writes runs these checks first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import StrEnum

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from twinsite.errors import WriteRefused
from twinsite.functions.paths import GLOB_CHARACTER_PATTERN
from twinsite.sources.datasets import (
    DatasetStatus,
    get_dataset_status,
    is_partially_written,
)
from twinsite.storage import StoragePath

# A file system followed by path segments, as resolved by :meth:`StoragePath.identity`.
Location = tuple[str, ...]


class WriteAction(StrEnum):
    """The action a job takes, or would take, on its target."""

    NEW = "new"
    OVERWRITE = "overwrite"
    REFUSED = "refused"


@dataclass(frozen=True)
class SyncPlan:
    """The result of a dry run. ``source_status`` is None if the source path is invalid."""

    source_status: DatasetStatus | None
    action: WriteAction
    cause: str | None = None


def resolve_location(spark: SparkSession, path: str | None) -> Location:
    """Resolve a path to its canonical location; reject paths that do not identify a single dataset."""
    if not path or not path.strip():
        raise WriteRefused("missing_setting", "a path is not set")
    if re.search(GLOB_CHARACTER_PATTERN, path):
        raise WriteRefused(
            "pattern",
            f"{path} would be read as a pattern that may match other datasets",
        )
    try:
        location = StoragePath(spark, path).identity()
    except IllegalArgumentException as error:
        raise WriteRefused("invalid_path", f"{path}: {error}") from error
    if len(location) == 1:
        raise WriteRefused("root_path", f"{path} is the root of a file system")
    return location


def classify_overlap(source: Location, target: Location) -> str | None:
    """Return the type of overlap between two locations, or None if they are disjoint."""
    if source == target:
        return "same_path"
    if target[: len(source)] == source:
        return "target_inside_source"
    if source[: len(target)] == target:
        return "source_inside_target"
    return None


def check_no_overlap(spark: SparkSession, target: str, *other_paths: str) -> None:
    """Reject a target that equals, contains or is nested under any of the other paths."""
    target_location = resolve_location(spark, target)
    for path in other_paths:
        if cause := classify_overlap(resolve_location(spark, path), target_location):
            raise WriteRefused(cause, f"writing {target} would change {path}")


def check_write(spark: SparkSession, target: str, *sources: str) -> WriteAction:
    """Check that every source is present, committed and disjoint from the target, and return the write action."""
    check_no_overlap(spark, target, *sources)
    for source in sources:
        status = get_dataset_status(spark, source)
        if status is not DatasetStatus.PRESENT:
            raise WriteRefused(f"{status}_source", f"there is no data at {source}")
        if is_partially_written(spark, source):
            raise WriteRefused(
                "unfinished_source",
                f"the last write of {source} has not been committed",
            )
    return (
        WriteAction.OVERWRITE
        if StoragePath(spark, target).exists()
        else WriteAction.NEW
    )


def check_new_target(spark: SparkSession, target: str, *sources: str) -> None:
    """Run :func:`check_write`, and also reject a target that already exists."""
    if check_write(spark, target, *sources) is not WriteAction.NEW:
        raise WriteRefused("target_exists", f"{target} is already there")


def plan_sync(spark: SparkSession, source: str, target: str) -> SyncPlan:
    """Dry-run a sync between two paths. Nothing is modified, and a rejected write is reported rather than raised."""
    status = None
    try:
        resolve_location(spark, source)
        status = get_dataset_status(spark, source)
        return SyncPlan(status, check_write(spark, target, source))
    except WriteRefused as error:
        return SyncPlan(status, WriteAction.REFUSED, error.cause)
