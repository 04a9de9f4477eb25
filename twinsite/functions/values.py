"""Equality and hashing for values of any type that Parquet supports.

Values are compared recursively: null equals null, NaN equals NaN, array order matters and map entry
order does not. The expressions are generated as SQL strings, so that a dataset with hundreds
of columns still needs only one call into Spark.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_grouping_key(field: StructField) -> Column:
    """Return a grouping key for the column. Two keys are equal if and only if the values are equal."""
    expr = quoted(field.name)
    return F.expr(f"if(isnull({expr}), NULL, {_canonicalize(expr, field.dataType)})")


def content_hash(fields: Iterable[StructField]) -> Column:
    """Return a 64-bit hash of the column values that is independent of column order."""
    sorted_fields = sorted(fields, key=lambda field: field.name)
    hash_inputs = (
        _with_null_flag(quoted(field.name), field.dataType) for field in sorted_fields
    )
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def _with_null_flag(expr: str, data_type: DataType) -> str:
    # Spark's hash functions skip nulls; without the flag, swapping a value and a null could give the same hash.
    return f"isnull({expr}), {_canonicalize(expr, data_type)}"


def _canonicalize(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_exprs = (
            _with_null_flag(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return f"struct({', '.join(field_exprs)})"
    if isinstance(data_type, ArrayType):
        element_expr = _with_null_flag("item", data_type.elementType)
        return (
            f"struct(size({expr}), transform({expr}, item -> struct({element_expr})))"
        )
    if isinstance(data_type, MapType):
        key_expr = _canonicalize("item.key", data_type.keyType)
        value_expr = _with_null_flag("item.value", data_type.valueType)
        entries_expr = (
            f"transform(map_entries({expr}), item -> struct({key_expr}, {value_expr}))"
        )
        return f"struct(size({expr}), sort_array({entries_expr}))"
    if isinstance(data_type, VariantType):
        return f"to_json({expr})"
    return expr
