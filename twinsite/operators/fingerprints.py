"""Compact dataset fingerprints that are independent of row order and file layout.

A fingerprint sums the row hashes. Sums combine on the map side, so each site computes its fingerprint
in one scan without shuffling rows. Unlike XOR, a sum also detects a row that was added twice. The
collision probability for two different datasets is at most one in 2**64; this protects against
accidental corruption, not deliberate tampering.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from twinsite.functions.values import content_hash

ROW_HASH = "_row_hash"

# Sum hashes in four 16-bit chunks so that each sum fits in a bigint for up to 2**47 rows.
_HASH_CHUNKS = tuple(
    f"(shiftright({ROW_HASH}, {shift}) & 65535)" for shift in (0, 16, 32, 48)
)


class Fingerprint(NamedTuple):
    """The row count and content checksum of a dataset."""

    row_count: int
    fingerprint: str


def compute_group_fingerprints(df: DataFrame, **group_exprs: Column) -> DataFrame:
    """Return ``row_count`` and ``fingerprint`` per group, or for all rows if no grouping is given."""
    keys = [expr.alias(name) for name, expr in group_exprs.items()]
    return (
        df.select(*keys, content_hash(df.schema).alias(ROW_HASH))
        .groupBy(*group_exprs)
        .agg(*_fingerprint_aggregates())
    )


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Scan the DataFrame and return its fingerprint."""
    return Fingerprint(*compute_group_fingerprints(df).first())


def observe_fingerprint(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the fingerprint during the next action, avoiding a second scan."""
    observation = Observation()
    hashed = df.withColumn(ROW_HASH, content_hash(df.schema))
    return (
        hashed.observe(observation, *_fingerprint_aggregates()).drop(ROW_HASH),
        observation,
    )


def compare_fingerprints(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join source and target fingerprints on their group keys and add a ``matches`` flag."""
    keys = [name for name in source.columns if name not in Fingerprint._fields]

    def prefix_columns(manifest: DataFrame, prefix: str) -> DataFrame:
        return manifest.withColumnsRenamed(
            {"row_count": f"{prefix}_rows", "fingerprint": f"{prefix}_fingerprint"}
        )

    joined = prefix_columns(source, "source").join(
        prefix_columns(target, "target"), keys, "full"
    )
    return joined.selectExpr(
        *keys,
        "coalesce(source_rows, 0) AS source_rows",
        "coalesce(target_rows, 0) AS target_rows",
        "source_fingerprint",
        "target_fingerprint",
        "source_fingerprint <=> target_fingerprint AS matches",
    )


def fingerprints_match(left_condition: str, right_condition: str) -> Column:
    """Return an aggregate over ``ROW_HASH`` that checks whether two SQL conditions select equal multisets of rows.

    Only the difference between the two fingerprints is summed, which halves the shuffle data per group.
    """
    sign = f"(int({left_condition}) - int({right_condition}))"
    return F.expr(
        " AND ".join(f"sum({sign} * {term}) = 0" for term in ("1", *_HASH_CHUNKS))
    )


def _fingerprint_aggregates() -> list[Column]:
    sums = ", ".join(f"hex(sum({chunk}))" for chunk in _HASH_CHUNKS)
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"concat_ws('-', hex(count(*)), {sums}) AS fingerprint"),
    ]
