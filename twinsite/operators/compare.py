"""Exact comparison of a dataset with its copy: schemas by column name, rows as multisets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from twinsite.functions.values import to_grouping_key, quoted
from twinsite.operators.packed import count_by_lot, packing_lots


def find_mismatched_columns(source: StructType, target: StructType) -> list[str]:
    """Return sorted names of columns missing on one side or differing in type, ignoring order and nullability."""
    source_types, target_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (source, target)
    )
    return sorted(
        name
        for name in source_types.keys() | target_types.keys()
        if source_types.get(name) != target_types.get(name)
    )


def union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union two datasets, adding an ``in_source`` flag to identify each row's origin.

    Aggregating the union replaces a full outer join with one shuffle, and hot keys are combined on the map side.
    """
    return source.selectExpr("*", "true AS in_source").unionByName(
        target.selectExpr("*", "false AS in_source")
    )


def side_counts(suffix: str = "rows") -> list[Column]:
    """Return the ``source_<suffix>`` and ``target_<suffix>`` count aggregates for :func:`union_sides` output."""
    return [
        expr(f"count_if(in_source) AS source_{suffix}"),
        expr(f"count_if(NOT in_source) AS target_{suffix}"),
    ]


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct row from either side with its ``source_copies`` and ``target_copies`` counts."""
    return (
        union_sides(source, target)
        .groupBy(*map(quoted, source.columns))
        .agg(*side_counts("copies"))
    )


def diff_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between source and target."""
    return count_row_occurrences(source, target).filter(
        "source_copies != target_copies"
    )


def compare_datasets(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return a single-row report on whether ``target`` has the same schema and rows as ``source``.

    Schemas are compared first, because implicit casts in a row comparison would hide type changes.
    If they differ, the rows are only counted, and ``missing_rows`` and ``unexpected_rows`` are null.
    Datasets without nested columns are first scanned for size, and large ones are compressed before the shuffle.
    """
    mismatched_columns = find_mismatched_columns(source.schema, target.schema)
    if mismatched_columns:
        unknown_count = lit(None).cast("bigint")
        counts = union_sides(source.select(), target.select()).agg(
            *side_counts(),
            unknown_count.alias("missing_rows"),
            unknown_count.alias("unexpected_rows"),
        )
    else:
        grouping_keys = [
            to_grouping_key(field).alias(f"value_{index}")
            for index, field in enumerate(source.schema)
        ]
        partial_counts = _partial_diff_counts(
            source.select(grouping_keys), target.select(grouping_keys)
        )
        counts = partial_counts.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in partial_counts.columns)
        )
    return counts.select(
        lit(not mismatched_columns).alias("schema_match"),
        lit(",".join(mismatched_columns)).alias("differing_columns"),
        "*",
        expr("missing_rows <=> 0 AND unexpected_rows <=> 0 AS passed"),
    )


def _partial_diff_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return partial counts of source, target, missing and unexpected rows that sum to the overall totals."""
    combined = union_sides(source, target)
    if num_buckets := packing_lots(combined):
        return count_by_lot(combined, num_buckets)
    return count_row_occurrences(source, target).selectExpr(
        "source_copies AS source_rows",
        "target_copies AS target_rows",
        "greatest(source_copies - target_copies, 0) AS missing_rows",
        "greatest(target_copies - source_copies, 0) AS unexpected_rows",
    )
