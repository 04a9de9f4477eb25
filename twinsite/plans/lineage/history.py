"""Transaction version history (SCD Type 2), with a validity interval for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinsite.functions.transactions import TRANSACTION_COLUMNS
from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.operators.timelines import earliest_per_key


def build_version_history(change_feed: DataFrame) -> DataFrame:
    """Return one ``version`` row per insert or update, valid from its commit until the transaction's next change.

    Duplicate deliveries are deduplicated by ``change_id``. A delete closes the previous version without adding a row.
    """
    changes = earliest_per_key(change_feed, ["change_id"], ["received_at"]).selectExpr(
        "change_id",
        *TRANSACTION_COLUMNS,
        "committed_at",
        "change_type <=> 'DELETE' AS is_delete",
    )
    versioned_changes = ordered_scan(
        changes,
        ["transaction_id"],
        ["committed_at", "change_id"],
        cut_from=change_feed,
        version=Measure("sum", "if(is_delete, 0, 1)"),
        successor=Measure(
            "min", "struct(committed_at, change_id, is_delete)", Span.AFTER
        ),
    )
    return versioned_changes.filter("NOT is_delete").selectExpr(
        "change_id",
        *TRANSACTION_COLUMNS,
        "int(version) AS version",
        "committed_at AS valid_from",
        "successor.committed_at AS valid_to",
        "coalesce(successor.is_delete, false) AS ended_by_delete",
    )
