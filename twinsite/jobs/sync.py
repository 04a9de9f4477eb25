"""Full sync: overwrite the replica of a dataset of any schema, with pre-write checks and post-write validation."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinsite.concurrency import run_concurrently
from twinsite.errors import ValidationFailed, WriteRefused
from twinsite.jobs.guard import (
    WriteAction,
    Location,
    check_write,
    resolve_location,
    classify_overlap,
)
from twinsite.operators.compare import compare_datasets
from twinsite.sources.datasets import (
    build_dataset_path,
    get_partition_columns,
    read_dataset,
    write_verified,
)
from twinsite.sources.tables import create_local_dataframe

_log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class SyncReport:
    """Summary of the synced data, as read back from the target. ``preview`` holds source rows as JSON."""

    target: str
    action: WriteAction
    row_count: int
    columns: list[str]
    preview: list[str]


class DatasetPair(NamedTuple):
    """A dataset name with its source and target paths."""

    name: str
    source: str
    target: str


def sync_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    preview_rows: int = 0,
    strict: bool = False,
) -> SyncReport:
    """Overwrite the target with the source, preserving its schema, values and partitioning.

    The source is transferred between sites once, without a shuffle: it is fingerprinted during the write,
    and the target is then read back and validated against that fingerprint. ``strict`` adds an exact
    comparison of all rows, which shuffles both sides.

    The old target is deleted when the write starts. :mod:`twinsite.jobs.publish` keeps it until completion.
    """
    action = check_write(spark, target, source)
    source_df = read_dataset(spark, source)
    preview = show_rows(source_df, preview_rows) if preview_rows else []
    _log.info("Copying %s to %s (%s)", source, target, action)
    write_result = write_verified(
        source_df, target, get_partition_columns(spark, source)
    )
    if (
        strict
        and not (
            comparison := compare_datasets(
                source_df, read_dataset(spark, target)
            ).first()
        ).passed
    ):
        raise ValidationFailed(f"{target} differs from {source}: {comparison.asDict()}")
    _log.info("Validated %d rows in %s", write_result.row_count, target)
    return SyncReport(
        target, action, write_result.row_count, source_df.columns, preview
    )


def sync_between_sites(
    spark: SparkSession,
    source_uri: str,
    target_uri: str,
    folder: str,
    file_name: str,
    *,
    strict: bool = False,
) -> SyncReport:
    """Copy a dataset to the same folder and file name at another site, logging a preview of its first rows."""
    source = build_dataset_path(source_uri, folder, file_name)
    target = build_dataset_path(target_uri, folder, file_name)
    return sync_dataset(spark, source, target, preview_rows=PREVIEW_ROWS, strict=strict)


def sync_datasets(
    spark: SparkSession, datasets: Sequence[DatasetPair], max_workers: int = 4
) -> DataFrame:
    """Copy multiple datasets and return a status row for each. A refused or failed copy does not stop the others.

    Up to ``max_workers`` copies run concurrently, so small datasets use cluster capacity that large ones
    leave idle. For that reason, no target may overlap another dataset's source or target.
    """
    conflicting_indices = _find_conflicting_datasets(spark, datasets)

    def copy_dataset(index: int) -> tuple:
        name, source, target = datasets[index]
        try:
            if index in conflicting_indices:
                raise WriteRefused(
                    "conflicting_target",
                    f"{target} overlaps another dataset on the list",
                )
            report = sync_dataset(spark, source, target)
            return (
                name,
                "copied",
                report.row_count,
                report.row_count,
                len(report.columns),
                True,
            )
        except WriteRefused as exc:
            _log.warning("Refused to copy %s: %s", name, exc)
            return name, exc.cause, None, None, None, False
        except Exception:
            _log.exception("Failed to copy %s", name)
            return name, "failed", None, None, None, False

    results = run_concurrently(
        spark,
        (partial(copy_dataset, index) for index in range(len(datasets))),
        max_workers,
    )
    schema = "dataset string, status string, source_rows bigint, target_rows bigint, column_count int, passed boolean"
    return create_local_dataframe(spark, schema, results)


def show_rows(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> list[str]:
    """Log the first ``num_rows`` rows without truncation and return them as JSON."""
    json_df = df.limit(num_rows).selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    lines = [line for (line,) in json_df.collect()]
    _log.info("First rows of the source:\n%s", "\n".join(lines))
    return lines


def _find_conflicting_datasets(
    spark: SparkSession, datasets: Sequence[DatasetPair]
) -> set[int]:
    """Return the indices of datasets whose target overlaps another dataset's source or target."""
    sources, targets = {}, {}
    for index, dataset in enumerate(datasets):
        for locations, path in ((sources, dataset.source), (targets, dataset.target)):
            try:
                locations[index] = resolve_location(spark, path)
            except Exception:
                _log.debug("Could not resolve %s; its own copy will report why", path)
    paths = [*sources.values(), *targets.values()]
    path_counts = Counter(paths)
    descendant_counts = Counter(
        ancestor for path in paths for ancestor in _ancestor_locations(path)
    )

    def count_conflicts(index: int, target: Location) -> int:
        self_overlaps = (
            2 if index in sources and classify_overlap(sources[index], target) else 1
        )
        return (
            descendant_counts[target]
            + sum(path_counts[path] for path in [*_ancestor_locations(target), target])
            - self_overlaps
        )

    return {
        index for index, target in targets.items() if count_conflicts(index, target)
    }


def _ancestor_locations(location: Location) -> list[Location]:
    return [location[:length] for length in range(1, len(location))]
