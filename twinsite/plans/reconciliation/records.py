"""Record-level reconciliation between a dataset and its replica."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    expr,
    grouping,
    lit,
    when,
)

from twinsite.errors import InvalidSetting, ValidationFailed
from twinsite.functions.transactions import TRANSACTION_COLUMNS
from twinsite.functions.values import content_hash
from twinsite.operators.changes import REMOVED, net_changes
from twinsite.operators.compare import union_sides, find_mismatched_columns, side_counts
from twinsite.operators.fingerprints import ROW_HASH, fingerprints_match
from twinsite.operators.skew import salted_join
from twinsite.workspace import materialize


def compare_by_key(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each key's row count per side and ``matches``, true if both sides have the same multiset of rows.

    Rows are hashed and partially aggregated before the single shuffle, which also reduces skew from hot keys.
    """
    hashed_sides = (
        side.select(key, content_hash(side.schema).alias(ROW_HASH))
        for side in (source, target)
    )
    matches = fingerprints_match("in_source", "NOT in_source").alias("matches")
    return union_sides(*hashed_sides).groupBy(key).agg(*side_counts(), matches)


def diff_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Classify each key whose rows differ as ``missing``, ``unexpected``, ``miscounted`` or ``changed``.

    Keys need not be unique. ``changed_columns`` lists the columns whose set of values differs for the key.
    The column-level comparison runs only on mismatched keys present on both sides, which are usually few.
    """
    mismatches = materialize(
        compare_by_key(source, target, key).filter("NOT matches"), "differing-keys"
    )
    shared_keys = mismatches.filter("source_rows > 0 AND target_rows > 0").select(key)
    column_diffs = _find_changed_columns(
        salted_join(union_sides(source, target), shared_keys, [key], "left_semi"), key
    )
    status_expr = """CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'unexpected'
                     WHEN changed_columns IS NULL THEN 'miscounted' ELSE 'changed' END AS status"""
    return mismatches.join(column_diffs, key, "left").selectExpr(
        key, status_expr, "source_rows", "target_rows", "changed_columns"
    )


def _find_changed_columns(combined: DataFrame, key: str) -> DataFrame:
    """For each key with a row on only one side, list the columns that have a value on only one side."""
    columns = [name for name in combined.columns if name not in (key, "in_source")]
    unmatched = (
        combined.groupingSets(
            [(key, *columns), *((key, name) for name in columns)], key, *columns
        )
        .agg(
            array_compact(
                array(*(when(grouping(name) == 0, name) for name in columns))
            ).alias("compared"),
            expr("min(in_source) = max(in_source) AS one_sided"),
        )
        .filter("one_sided")
    )
    changed_names = (
        when(bool_or(col("compared") == lit([name])), name) for name in columns
    )
    return unmatched.groupBy(key).agg(
        concat_ws(",", *changed_names).alias("changed_columns")
    )


def classify_drift(
    primary: DataFrame, replica: DataFrame, change_feed: DataFrame
) -> DataFrame:
    """Return each mismatched transaction id with a ``cause`` that separates replication lag from corruption.

    ``pending_change``: applying the id's latest change (``change_id``) resolves the mismatch, so merging the
    feed is enough. ``incomplete_feed``: the sites would still differ after the merge. ``unexplained``: the
    feed has no change for the id. The last two require a repair or a failback.
    """
    row_hash = content_hash(primary.select(*TRANSACTION_COLUMNS).schema).alias(ROW_HASH)

    def hash_rows(df: DataFrame, origin_expr: str, *extra_columns: str) -> DataFrame:
        return df.select(
            "transaction_id", row_hash, expr(f"{origin_expr} AS place"), *extra_columns
        )

    latest_changes = hash_rows(
        net_changes(change_feed, "change_id"),
        f"if({REMOVED}, 'deleted', 'feed')",
        "change_id",
    )
    cause_expr = """CASE WHEN change_id IS NULL THEN 'unexplained' WHEN mended THEN 'pending_change'
                    ELSE 'incomplete_feed' END AS cause"""
    return (
        hash_rows(primary, "'primary'")
        .union(hash_rows(replica, "'replica'"))
        .unionByName(latest_changes, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            expr("count_if(place = 'primary') AS source_rows"),
            expr("count_if(place = 'replica') AS target_rows"),
            expr("max(change_id) AS change_id"),
            fingerprints_match("place = 'primary'", "place = 'replica'").alias(
                "matches"
            ),
            fingerprints_match("place = 'primary'", "place = 'feed'").alias("mended"),
        )
        .filter("NOT matches")
        .selectExpr(
            "transaction_id", "source_rows", "target_rows", "change_id", cause_expr
        )
    )


def diff_records(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """List the records that are ``missing``, ``unexpected``, ``changed`` or ``repeated`` in the replica.

    The key must be unique in the source; columns may be nested to any depth. Each column is reduced to a
    64-bit hash before the single shuffle, so long strings and arrays are never shuffled. A column has
    changed if a key has more than one distinct hash for it across both sides.
    """
    if mismatched_columns := find_mismatched_columns(source.schema, target.schema):
        raise ValidationFailed(
            f"records cannot be compared, the sides differ in {', '.join(mismatched_columns)}"
        )
    fields = sorted(
        (field for field in source.schema if field.name != key),
        key=lambda field: field.name,
    )
    hashes = [
        content_hash([field]).alias(f"hash_{index}")
        for index, field in enumerate(fields)
    ]
    changed_names = (
        when(expr(f"min(hash_{index}) != max(hash_{index})"), field.name)
        for index, field in enumerate(fields)
    )
    comparison = (
        union_sides(source.select(key, *hashes), target.select(key, *hashes))
        .groupBy(key)
        .agg(*side_counts(), concat_ws(",", *changed_names).alias("varying"))
    )
    status_expr = """CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'unexpected'
                     WHEN varying != '' THEN 'changed' WHEN target_rows > 1 THEN 'repeated' END"""
    return (
        comparison.withColumn("status", expr(status_expr))
        .filter("status IS NOT NULL")
        .selectExpr(
            key,
            "status",
            "target_rows",
            "if(status = 'changed', varying, NULL) AS changed_columns",
        )
    )


def audit_sample(
    source: DataFrame, target: DataFrame, key: str, fraction: float, seed: int
) -> DataFrame:
    """Compare all rows for a sample of keys, chosen by a seeded hash so that both sites sample the same keys."""
    if not 0 < fraction <= 1:
        raise InvalidSetting(
            f"the sampled fraction must be above 0 and at most 1, not {fraction}"
        )
    sample_predicate = (
        f"xxhash64({seed:d}L, {key}) <= {int(fraction * 2**64) - 2**63 - 1}L"
    )
    return compare_by_key(
        source.filter(sample_predicate), target.filter(sample_predicate), key
    )


def find_orphan_receipts(
    receipts: DataFrame, replica: DataFrame, primary: DataFrame
) -> DataFrame:
    """Return receipts whose transaction is missing from the replica; ``recoverable`` if the next sync would copy it."""
    linked_receipts = receipts.select("receipt_id", "transaction_id").filter(
        "transaction_id IS NOT NULL"
    )
    # If the receipts' ids can be broadcast, Spark pushes the semi-join down to the scans and shuffles only matches.
    id_presence = (
        union_sides(primary.select("transaction_id"), replica.select("transaction_id"))
        .groupBy("transaction_id")
        .agg(expr("bool_and(in_source) AS only_in_primary"))
        .join(
            linked_receipts.select("transaction_id").distinct(),
            "transaction_id",
            "left_semi",
        )
    )
    return (
        salted_join(linked_receipts, id_presence, ["transaction_id"], "left")
        .filter("only_in_primary IS NOT FALSE")
        .groupBy("receipt_id", "transaction_id")
        .agg(
            expr("count(*) AS receipt_rows"),
            expr("count(only_in_primary) > 0 AS recoverable"),
        )
    )
