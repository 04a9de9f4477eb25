"""Streaming jobs over the run ledger: an event-driven upstream dependency gate and stalled task alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from twinsite.functions.states import FINAL_STATES
from twinsite.functions.times import timestamp_literal, add_seconds
from twinsite.operators.changes import REMOVED
from twinsite.operators.skew import salted_join
from twinsite.plans.runs.gates import (
    UPSTREAM_RUN_KEYS,
    decide_on_arrival,
    get_upstream_events,
    with_upstream,
)
from twinsite.plans.runs.ledger import TASK_ATTEMPT_KEYS
from twinsite.sources.tables import RUN_LEDGER_SCHEMA, SYNC_REQUESTS_SCHEMA
from twinsite.streaming.feeds import StreamingJob, read_file_stream, for_each_batch
from twinsite.streaming.tables import StreamTable
from twinsite.workspace import materialize

_BATCH_ID_COLUMN = "batch_id"


class UpstreamGate(StreamingJob):
    """Maintains one decision per sync request, made as soon as its upstream job's state arrives.

    An unresolved request is reported as ``wait``, or as ``timeout`` once its deadline has passed.
    Streaming state would collect all requests and events of an upstream run into one unbounded row, so they are
    stored in a history dataset instead. Each micro-batch re-evaluates only the requests of the runs it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        requests_inbox: str,
        ledger_inbox: str,
        root: str,
        jobs: DataFrame,
    ) -> None:
        super().__init__(spark, root, requests_inbox, ledger_inbox)
        self._requests = read_file_stream(spark, requests_inbox, SYNC_REQUESTS_SCHEMA)
        self._events = get_upstream_events(
            read_file_stream(spark, ledger_inbox, RUN_LEDGER_SCHEMA)
        )
        self._jobs = jobs
        self._history = f"{root}/history"
        self._table = StreamTable(spark, root, ["request_id"])

    def writers(self) -> list[DataStreamWriter]:
        requests_and_events = self._requests.unionByName(
            self._events, allowMissingColumns=True
        )
        return [
            for_each_batch(requests_and_events, self._table.checkpoint, self._decide)
        ]

    def result(self, as_of: datetime | None = None) -> DataFrame:
        """Return the decisions so far, evaluating timeouts at ``as_of`` (default: the latest request or event time)."""
        reference_time = (
            timestamp_literal(as_of) if as_of else _get_max_event_time(self._table)
        )
        is_pending = col("decision") == "wait"
        is_overdue = col("decided_at") < reference_time
        decision = when(is_pending & is_overdue, "timeout").otherwise(col("decision"))
        decided_at = when(~is_pending | is_overdue, col("decided_at"))
        return self._table.read().withColumns(
            {"decision": decision, "decided_at": decided_at}
        )

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = with_upstream(
            batch_df.filter("request_id IS NOT NULL").drop("upstream_job_id"),
            self._jobs,
        )
        entries = requests.unionByName(batch_df.filter("request_id IS NULL")).drop(
            "job_id", "run_type"
        )
        max_event_time = (
            greatest(
                F.max("ts"), F.max("requested_at"), _get_max_event_time(self._table)
            )
            .cast("string")
            .alias("clock")
        )
        observation = Observation()
        _write_date_partitions(
            entries.observe(observation, _collect_dates(lit(True)), max_event_time),
            self._history,
            batch_id,
        )

        history = _read_date_partitions(
            entries, self._history, observation.get["dates"]
        )
        new_entries = history.filter(col(_BATCH_ID_COLUMN) == batch_id)
        run_history = salted_join(
            history,
            new_entries.select(*UPSTREAM_RUN_KEYS).distinct(),
            UPSTREAM_RUN_KEYS,
            "left_semi",
        )
        run_history = materialize(run_history, "gate-runs")
        requests = run_history.filter("request_id IS NOT NULL").unionByName(
            new_entries.filter("upstream_job_id IS NULL")
        )
        events = run_history.filter("request_id IS NULL").drop(
            "request_id", "requested_at", _BATCH_ID_COLUMN
        )
        self._table.apply(
            decide_on_arrival(requests, events),
            batch_id,
            clock=observation.get["clock"],
        )


class StalledTasks(StreamingJob):
    """Maintains an alert for every task attempt that did not finish within ``timeout_seconds`` of starting.

    Timeouts are evaluated against the maximum event time seen, which is stored with the late and unfinished
    attempts. An unfinished attempt becomes an alert once that time passes its deadline, without being
    rewritten. A late-arriving end event clears the alert if the attempt finished on time.

    State is four timestamps per attempt, regardless of its event count. These determine the end time unless the
    attempt has end events both before and after its start, in which case it is looked up in that date's history.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, timeout_seconds: int = 3600
    ) -> None:
        super().__init__(spark, root, inbox)
        self._ledger = read_file_stream(spark, inbox, RUN_LEDGER_SCHEMA)
        self._history = f"{root}/history"
        self._table = StreamTable(spark, root, TASK_ATTEMPT_KEYS)
        self._deadline = add_seconds("started_at", timeout_seconds)

    def writers(self) -> list[DataStreamWriter]:
        attempts = self._ledger.groupBy(*TASK_ATTEMPT_KEYS).agg(
            expr("min(if(state = 'running', ts, NULL)) AS started_at"),
            expr(f"min(if(state IN {FINAL_STATES}, ts, NULL)) AS first_end"),
            expr(f"max(if(state IN {FINAL_STATES}, ts, NULL)) AS last_end"),
            expr("max(ts) AS newest"),
        )
        # Union the end events into the same query so the history never lags behind the streaming state.
        end_events = self._ledger.filter(f"state IN {FINAL_STATES}").select(
            *TASK_ATTEMPT_KEYS, "ts"
        )
        attempts_and_events = attempts.unionByName(end_events, allowMissingColumns=True)
        return [
            for_each_batch(attempts_and_events, self._table.checkpoint, self._assess)
        ]

    def result(self) -> DataFrame:
        return self._table.read().filter(
            self._deadline < _get_max_event_time(self._table)
        )

    def _assess(self, batch_df: DataFrame, batch_id: int) -> None:
        is_ambiguous = expr(
            "(first_end < started_at AND started_at <= last_end) IS TRUE"
        )
        max_event_time = (
            greatest(F.max("newest"), _get_max_event_time(self._table))
            .cast("string")
            .alias("clock")
        )
        observation = Observation()
        batch_df = materialize(
            batch_df.observe(observation, max_event_time, _collect_dates(is_ambiguous)),
            "attempts",
        )
        end_events = batch_df.filter("ts IS NOT NULL").select(*TASK_ATTEMPT_KEYS, "ts")
        _write_date_partitions(end_events, self._history, batch_id)

        attempts = batch_df.filter(isnotnull("started_at") & ~is_ambiguous).selectExpr(
            *TASK_ATTEMPT_KEYS,
            "started_at",
            "if(first_end >= started_at, first_end, NULL) AS ended_at",
        )
        if dates := observation.get["dates"]:
            history = _read_date_partitions(end_events, self._history, dates)
            candidates = salted_join(
                history, batch_df.filter(is_ambiguous).drop("ts"), TASK_ATTEMPT_KEYS
            )
            ends_after_start = candidates.filter("ts >= started_at").groupBy(
                *TASK_ATTEMPT_KEYS, "started_at"
            )
            attempts = attempts.unionByName(
                ends_after_start.agg(F.min("ts").alias("ended_at"))
            )
        is_on_time = (col("ended_at") <= self._deadline).eqNullSafe(True)
        self._table.apply(
            attempts.withColumn(REMOVED, is_on_time),
            batch_id,
            clock=observation.get["clock"],
        )


def _get_max_event_time(table: StreamTable) -> Column:
    return lit(table.note().get("clock")).cast("timestamp_ntz")


def _write_date_partitions(df: DataFrame, history_path: str, batch_id: int) -> None:
    """Write a batch to the history, partitioned by logical date and batch id so that replays are idempotent."""
    writer = df.withColumn(_BATCH_ID_COLUMN, lit(batch_id)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        history_path, mode="overwrite", partitionBy=["logical_date", _BATCH_ID_COLUMN]
    )


def _read_date_partitions(
    template_df: DataFrame, history_path: str, dates: str
) -> DataFrame:
    """Read the given date partitions without listing any others, using ``template_df``'s schema plus the batch id."""
    schema_df = template_df.withColumn(_BATCH_ID_COLUMN, lit(0).cast("bigint"))
    partition_paths = [f"{history_path}/logical_date={day}" for day in dates.split()]
    reader = template_df.sparkSession.read.schema(schema_df.schema).option(
        "basePath", history_path
    )
    return reader.parquet(*partition_paths) if partition_paths else schema_df.limit(0)


def _collect_dates(condition: Column) -> Column:
    """Aggregate the distinct logical dates of rows matching ``condition`` into a space-separated string.

    Dates have low cardinality, so the result stays small.
    """
    return concat_ws(
        " ", collect_set(when(condition, col("logical_date")).cast("string"))
    ).alias("dates")
