"""Task names for a daily run, and the mapping from upstream job states to sync gate decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

# Sync tasks in execution order. Other jobs have no upstream dependency and omit the first task.
SYNC_TASKS = ("wait_upstream", "preflight", "write", "validate")

# The gate decision for each final upstream state; any other state means "wait".
GATE_DECISIONS = {"success": "proceed", "failed": "fail", "skipped": "fail"}
FINAL_STATES = tuple(GATE_DECISIONS)

# Timeout and polling interval used while waiting for the upstream job.
GATE_TIMEOUT_SECONDS = 600
GATE_POLL_SECONDS = 30


def gate_decision(state: Column) -> Column:
    """Return ``proceed`` or ``fail`` for a final upstream state, otherwise null."""
    decisions = create_map(
        *(lit(item) for pair in GATE_DECISIONS.items() for item in pair)
    )
    return try_element_at(decisions, state)
