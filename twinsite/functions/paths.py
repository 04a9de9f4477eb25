"""Expressions for path columns. A path is defined by its non-empty segments; extra slashes are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    call_function,
    concat,
    greatest,
    lit,
    octet_length,
    replace,
    split,
    startswith,
    when,
)

from twinsite.functions.values import as_column

# Characters that Spark's readers interpret as glob syntax rather than literally.
GLOB_CHARACTER_PATTERN = r"[*?\[{]"


def path_segments(path: Column | str) -> Column:
    """Return the path's non-empty segments as an array."""
    return array_remove(split(path, "/"), "")


def normalize_path(path: Column | str) -> Column:
    """Return the path with exactly one slash before each segment, or an empty string if it has no segments."""
    path_col = as_column(path)
    # Paths from file listings are almost always normalized, and checking is far cheaper than rebuilding them.
    is_normalized = (
        path_col.startswith("/") & ~path_col.endswith("/") & ~path_col.contains("//")
    )
    return when(is_normalized, path_col).otherwise(
        array_join(array_prepend(path_segments(path_col), ""), "/")
    )


def path_depth(path: Column | str) -> Column:
    """Return the number of segments in a normalized path."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def path_prefix(path: Column | str, depth: Column | str) -> Column:
    """Return the first ``depth`` segments of a normalized path, or an empty string at depth 0."""
    return call_function(
        "substring_index", as_column(path), lit("/"), as_column(depth) + 1
    )


def parent_path(path: Column | str) -> Column:
    """Return a normalized path without its last segment."""
    return path_prefix(path, greatest(path_depth(path) - 1, lit(0)))


def is_strict_subpath(path: Column | str, ancestor: Column | str) -> Column:
    """Return whether one normalized path is strictly below another; ``/a/b_copy`` is not below ``/a/b``."""
    return startswith(path, concat(ancestor, lit("/")))
