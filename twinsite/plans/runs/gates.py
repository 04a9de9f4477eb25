"""Upstream dependency gates: a sync proceeds once its upstream job has validated the same logical date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from twinsite.functions.states import (
    FINAL_STATES,
    GATE_POLL_SECONDS,
    GATE_TIMEOUT_SECONDS,
    gate_decision,
)
from twinsite.functions.times import timestamp_literal, add_seconds, seconds_between
from twinsite.operators.skew import salted_join
from twinsite.operators.timelines import as_of_join, latest_per_key
from twinsite.plans.runs.ledger import EVENT_ORDER
from twinsite.workspace import materialize

UPSTREAM_RUN_KEYS = ("upstream_job_id", "logical_date")

_IS_FINAL = f"state IN {FINAL_STATES}"


def with_upstream(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the ``upstream_job_id`` that each request depends on; null if its job is unknown."""
    return salted_join(
        requests, jobs.select("job_id", "upstream_job_id"), ["job_id"], "left"
    )


def get_upstream_events(ledger: DataFrame) -> DataFrame:
    """Return the events that gates evaluate: those of ``validate``, the last task in a run."""
    validations = ledger.filter("task = 'validate'")
    return validations.selectExpr(
        "job_id AS upstream_job_id", "logical_date", *EVENT_ORDER, "state"
    )


def decide_as_of(
    requests: DataFrame,
    jobs: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    timeout: int = GATE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Decide ``proceed``, ``fail`` or ``wait`` for each request made by ``as_of``, using events up to that time.

    A request whose upstream job is not in a final state fails once it has waited ``timeout`` seconds.
    """
    cutoff = timestamp_literal(as_of)
    latest_states = latest_per_key(
        get_upstream_events(ledger).filter(col("ts") <= cutoff),
        UPSTREAM_RUN_KEYS,
        EVENT_ORDER,
    )
    submitted_requests = with_upstream(
        requests.filter(col("requested_at") <= cutoff), jobs
    )
    fallback_decision = when(
        add_seconds("requested_at", timeout) <= cutoff, "fail"
    ).otherwise("wait")
    return salted_join(
        submitted_requests, latest_states, UPSTREAM_RUN_KEYS, "left"
    ).select(
        "request_id",
        "job_id",
        "logical_date",
        "upstream_job_id",
        "state",
        coalesce(gate_decision(col("state")), fallback_decision).alias("decision"),
    )


def compute_polling_waits(
    requests: DataFrame,
    jobs: DataFrame,
    ledger: DataFrame,
    timeout: int = GATE_TIMEOUT_SECONDS,
    poll_interval: int = GATE_POLL_SECONDS,
) -> DataFrame:
    """Compute each request's wait time and outcome at a gate that polls every ``poll_interval`` seconds.

    A state superseded between two polls is never observed. Only the polls spanning the upstream run's first
    to last final-state event can end the wait, which is almost always a single poll.
    """
    events = get_upstream_events(ledger)
    final_event_times = (
        events.filter(_IS_FINAL)
        .groupBy(*UPSTREAM_RUN_KEYS)
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )

    def next_poll_offset(timestamp_col: str) -> Column:
        poll_index = ceil(
            seconds_between("requested_at", timestamp_col) / poll_interval
        )
        return (
            least(greatest(poll_index, lit(0)), lit(timeout // poll_interval)).cast(
                "int"
            )
            * poll_interval
        )

    polls = (
        salted_join(with_upstream(requests, jobs), final_event_times, UPSTREAM_RUN_KEYS)
        .withColumn(
            "waited",
            explode(
                sequence(
                    next_poll_offset("first"),
                    next_poll_offset("last"),
                    lit(poll_interval),
                )
            ),
        )
        .select(
            "request_id",
            *UPSTREAM_RUN_KEYS,
            "waited",
            add_seconds("requested_at", col("waited")).alias("looked_at"),
        )
    )
    outcomes = (
        as_of_join(
            materialize(polls, "gate-looks"),
            events,
            UPSTREAM_RUN_KEYS,
            "looked_at",
            EVENT_ORDER,
            "seen",
        )
        .filter(f"seen.{_IS_FINAL}")
        .groupBy("request_id")
        .agg(expr("min(struct(waited, seen.state, seen.event_id)) AS ending"))
    )
    return requests.join(outcomes, "request_id", "left").selectExpr(
        "request_id",
        "coalesce(ending.state, 'timeout') AS outcome",
        f"coalesce(ending.waited, {timeout:d}) AS waited_seconds",
        "ending.event_id",
    )


def decide_on_arrival(
    requests: DataFrame, events: DataFrame, timeout: int = GATE_TIMEOUT_SECONDS
) -> DataFrame:
    """Decide each request as soon as its upstream run is in a final state, as an event-driven gate would.

    Uses the state at request time if it is final, otherwise the first final state within ``timeout`` seconds.
    If neither exists, the decision is ``wait`` and ``decided_at`` is the timeout deadline. The inputs come
    from :func:`with_upstream` and :func:`get_upstream_events`.
    """
    request_times = requests.select("request_id", *UPSTREAM_RUN_KEYS, "requested_at")
    joined = as_of_join(
        request_times,
        events,
        UPSTREAM_RUN_KEYS,
        "requested_at",
        EVENT_ORDER,
        "event",
        next_where=_IS_FINAL,
    )
    deadline = add_seconds("requested_at", timeout)
    next_final_event = when(col("next_event.ts") <= deadline, col("next_event"))
    deciding_event = when(expr(f"event.{_IS_FINAL}"), col("event")).otherwise(
        next_final_event
    )
    return joined.withColumn("deciding", deciding_event).select(
        "request_id",
        coalesce(gate_decision(col("deciding.state")), lit("wait")).alias("decision"),
        "deciding.event_id",
        when(isnull("deciding"), deadline)
        .otherwise(greatest("deciding.ts", "requested_at"))
        .alias("decided_at"),
    )
