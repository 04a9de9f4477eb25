"""Test the physical plan properties that keep the reports efficient on large tables."""

from __future__ import annotations

import re

import pytest

from tests.support import physical_plan
from twinsite.plans.reconciliation import queries as reconciliation
from twinsite.plans.runs import queries as runs


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in a physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_upstream_gate_pushes_down_filters_and_prunes_message_column(
    spark, small_tables
):
    plan = physical_plan(runs.upstream_gate(spark, small_tables))
    assert "EqualTo(task,validate)" in plan and "LessThanOrEqual(ts," in plan
    assert "message" not in plan


def test_replica_row_diff_uses_single_shuffle(spark, small_tables):
    assert (
        len(
            get_shuffle_columns(
                physical_plan(reconciliation.replica_row_diff(spark, small_tables))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (reconciliation.sampled_replica_audit, "account_number"),
        (reconciliation.locate_drift_ranges, "transaction_id"),
        (reconciliation.reconcile_control_totals, "transaction_timestamp"),
        (reconciliation.validate_nested_replica, "note"),
    ],
)
def test_queries_shuffle_summaries_instead_of_raw_columns(
    spark, small_tables, query, column
):
    shuffle_columns = get_shuffle_columns(physical_plan(query(spark, small_tables)))
    assert shuffle_columns and not any(
        f"{column}#" in columns for columns in shuffle_columns
    )
