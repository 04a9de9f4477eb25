"""Running aggregates over ordered groups of any size.

A standard window sorts each group in one task, which fails for an account, a site or a job that holds a
third of all rows. This module range-partitions large groups into slices. Each slice is scanned
independently, then combined with the other slices' aggregates from a small table of slice totals.

Split points come from the rows with the lowest hashes. This is a uniform sample, so slices adapt to the
data distribution, and the choice of split points does not affect the result. There are at most
``SPLITS_PER_PARTITION`` split points per shuffle partition, which bounds the size of both broadcast tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, pmod, row_number

from twinsite.operators.skew import get_shuffle_partitions

# Target slice size for large groups. Slices grow beyond it once the split limit is reached.
ROWS_PER_SLICE = 16_384
SPLITS_PER_PARTITION = 16
# Sampled rows per split point. Oversampling reduces the variance in slice size.
SAMPLED_PER_CUT = 8
# A group with fewer split points than this is a fraction of one partition's work, and is not split.
_MIN_SPLITS = 4

_SLICE_KEYS = ["_group", "_slice"]


class Span(Enum):
    """The rows of a group that a measure aggregates, relative to the current row."""

    SO_FAR = "the row and all before it"
    BEFORE = "all rows before it"
    AFTER = "all rows after it"
    WHOLE = "the whole group"


@dataclass(frozen=True)
class Measure:
    """An aggregate of the SQL expression ``value`` over a window frame. Nulls are ignored."""

    function: Literal["sum", "min", "max"]
    value: str
    span: Span = Span.SO_FAR


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cut_from: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add each measure as a column, like a window partitioned by ``keys`` and sorted ascending by ``order_by``.

    Without keys, all rows form one group. Rows that tie on ``order_by`` cannot be split across slices, so aggregate
    or deduplicate them first. The input is read up to three times. If it is expensive to compute, materialize it,
    or pass a cheaper table with similar keys and sort values as ``cut_from`` to sample the split points from.
    """
    with_values = rows.selectExpr(
        "*", *(f"{measure.value} AS _own_{name}" for name, measure in measures.items())
    )
    split_points = _compute_split_points(
        rows if cut_from is None else cut_from.select(*keys, *order_by).distinct(),
        keys,
        order_by,
    )
    if keys and not split_points.num_rows:
        window_exprs = (
            f"{_window_expr(name, measure, keys, order_by, measure.span)} AS {name}"
            for name, measure in measures.items()
        )
        return with_values.selectExpr(*rows.columns, *window_exprs)

    schema = rows.selectExpr(
        _key(keys), f"array({_sort_key_expr(order_by)}) AS _cuts", "0 AS _group"
    ).schema
    split_groups = rows.sparkSession.createDataFrame(split_points, schema.toNullable())
    sliced = _with_slices(
        with_values,
        keys,
        order_by,
        split_groups,
        max(1, *map(len, split_points["_cuts"])),
    )
    partition_by = ["_task", *keys, "_slice"]
    local_exprs = (
        f"{_window_expr(name, measure, partition_by, order_by, measure.span)} AS _near_{name}"
        for name, measure in measures.items()
    )
    return (
        _partition_round_robin(sliced, keys)
        .selectExpr("*", *local_exprs)
        .join(
            broadcast(_aggregate_across_slices(sliced, split_groups, measures)),
            _SLICE_KEYS,
            "left",
        )
        .selectExpr(
            *rows.columns,
            *(
                f"{_merge_aggregates_expr(name, measure)} AS {name}"
                for name, measure in measures.items()
            ),
        )
    )


def _compute_split_points(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> pa.Table:
    """Return the ``_key``, sorted split points (``_cuts``) and ``_group`` ID of each large group."""
    hashed = rows.selectExpr(
        f"xxhash64({', '.join([*keys, *order_by])}) AS lot",
        _key(keys),
        f"{_sort_key_expr(order_by)} AS cut",
    )
    hash_threshold = min(2**64 * SAMPLED_PER_CUT // ROWS_PER_SLICE, 2**64) - 2**63 - 1
    # Limit the sample per hash bucket, since a huge table has too many candidates for one task.
    bucket_window = Window.partitionBy(
        pmod("lot", get_shuffle_partitions(rows.sparkSession))
    ).orderBy("lot")
    sample = (
        hashed.filter(f"lot <= {hash_threshold}L")
        .withColumn("turn", row_number().over(bucket_window))
        .filter(f"turn <= {SPLITS_PER_PARTITION * SAMPLED_PER_CUT}")
    )
    split_points_expr = expr(
        f"filter(sort_array(collect_set(cut)), (cut, n) -> (n + 1) % {SAMPLED_PER_CUT} = 0) AS _cuts"
    )
    if keys:
        split_points = (
            sample.groupBy("_key")
            .agg(split_points_expr)
            .filter(f"size(_cuts) >= {_MIN_SPLITS}")
            .toArrow()
        )
    else:
        # Keep the single group's row even without split points, or Spark would optimize away the later join's keys.
        split_points = sample.agg(expr(_key(keys)), split_points_expr).toArrow()
    return split_points.append_column(
        "_group", pa.array(range(split_points.num_rows), pa.int32())
    )


def _with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_groups: DataFrame,
    max_splits: int,
) -> DataFrame:
    """Add ``_group`` (null for unsplit groups) and ``_slice`` (the number of split points at or before the row)."""
    if keys:
        with_splits = rows.selectExpr("*", _key(keys)).join(
            broadcast(split_groups), "_key", "left"
        )
    else:
        with_splits = rows.withColumns(
            {"_cuts": split_groups.select("_cuts").scalar(), "_group": lit(0)}
        )

    # Unroll the binary search so that it stays in generated code and the split point array is never copied.
    with_splits = with_splits.selectExpr(
        "*", f"{_sort_key_expr(order_by)} AS _position", "0 AS _slice"
    )
    for power in reversed(range(max_splits.bit_length())):
        step_expr = f"_slice + if(get(_cuts, _slice + {2**power - 1}) <= _position, {2**power}, 0)"
        with_splits = with_splits.withColumn("_slice", expr(step_expr))
    return with_splits.select(*rows.columns, *_SLICE_KEYS)


def _partition_round_robin(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each group's slices to partitions (``_task``) round-robin, avoiding skew from hash collisions."""
    num_partitions = get_shuffle_partitions(sliced.sparkSession)
    partition_id_expr = f"int(pmod(bigint(hash({', '.join(keys) or '0'})) + _slice, {num_partitions})) AS _task"
    return sliced.selectExpr("*", partition_id_expr).repartitionById(
        num_partitions, "_task"
    )


def _aggregate_across_slices(
    sliced: DataFrame, split_groups: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """For each slice of a split group, compute each measure over the totals of the slices in its window frame."""
    total_exprs, cross_slice_exprs = [], []
    for name, measure in measures.items():
        frame = Span.BEFORE if measure.span is Span.SO_FAR else measure.span
        total_exprs.append(expr(f"{measure.function}(_own_{name}) AS _own_{name}"))
        cross_slice_exprs.append(
            f"{_window_expr(name, measure, ['_group'], ['_slice'], frame)} AS _far_{name}"
        )

    # Rows with only null values do not contribute. An explicit filter lets Spark prune all-null union branches.
    non_null_rows = sliced.filter("_group IS NOT NULL").filter(
        " OR ".join(f"_own_{name} IS NOT NULL" for name in measures)
    )
    all_slices = split_groups.selectExpr(
        "_group", "explode(sequence(0, size(_cuts))) AS _slice"
    )
    slice_totals = (
        non_null_rows.unionByName(all_slices, allowMissingColumns=True)
        .groupBy(*_SLICE_KEYS)
        .agg(*total_exprs)
    )
    return slice_totals.selectExpr(*_SLICE_KEYS, *cross_slice_exprs)


def _key(keys: Sequence[str]) -> str:
    # Struct equality is null-safe for fields, so a group with a null key is split like any other.
    return f"struct({', '.join(keys) or '0'}) AS _key"


def _sort_key_expr(order_by: Sequence[str]) -> str:
    return order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"


def _window_expr(
    name: str,
    measure: Measure,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    frame: Span,
) -> str:
    window = f"PARTITION BY {', '.join(partition_by)}"
    if frame is not Span.WHOLE:
        # Treat following rows as preceding rows in reverse order, because Spark recomputes a shrinking frame per row.
        sort_order = ", ".join(
            f"{column} {'DESC' if frame is Span.AFTER else 'ASC'}"
            for column in order_by
        )
        frame_end = "CURRENT ROW" if frame is Span.SO_FAR else "1 PRECEDING"
        window += (
            f" ORDER BY {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        )
    return f"{measure.function}(_own_{name}) OVER ({window})"


def _merge_aggregates_expr(name: str, measure: Measure) -> str:
    local_col = f"_near_{name}"
    cross_slice_col = f"_far_{name}"
    if measure.span is Span.WHOLE:
        return f"coalesce({cross_slice_col}, {local_col})"
    if measure.function == "sum":
        return (
            f"coalesce({local_col} + {cross_slice_col}, {local_col}, {cross_slice_col})"
        )
    return f"{'least' if measure.function == 'min' else 'greatest'}({local_col}, {cross_slice_col})"
