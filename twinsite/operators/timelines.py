"""Temporal operators: latest row per key, as-of joins, episode aggregation and interval overlap joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
)

from twinsite.functions.times import EPOCH, timestamp_literal, seconds_between
from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.operators.skew import two_sided_salted_join

# Ratio between the bin widths of consecutive interval length classes.
_BIN_WIDTH_FACTOR = 16


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``. Map-side aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, keys, order_by, "max")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_by``. Map-side aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, keys, order_by, "min")


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduplicated = df.groupBy(*keys).agg(
        expr(f"{agg_function}(struct({', '.join([*order_by, *value_cols])})) AS _row")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_order: Sequence[str],
    output_col: str,
    *,
    strictly_before: bool = False,
    next_where: str | None = None,
) -> DataFrame:
    """Add the struct column ``output_col`` with the latest event for each row's key as of ``time_col``.

    ``event_order`` lists the event time column followed by any tiebreaker columns. The struct
    is null if no event is early enough. With ``next_where``, the struct ``next_<output_col>`` also holds the
    first subsequent event that satisfies this SQL condition.

    Rows and events are merged into one timeline and scanned, so the work is linear even when a few keys
    have all the rows and all the events.
    """
    payload_cols = [
        *event_order,
        *(column for column in events.columns if column not in [*keys, *event_order]),
    ]
    valid_events = events.dropna(subset=[*keys, event_order[0]]).distinct()
    event_rows = valid_events.selectExpr(
        *keys,
        f"{event_order[0]} AS {time_col}",
        f"{1 if strictly_before else -1} AS _turn",
        "xxhash64(*) AS _tie",
        f"struct({', '.join(payload_cols)}) AS _event",
        f"{next_where or 'false'} AS _awaited",
    )
    probe_rows = df.selectExpr("*", "0 AS _turn", "xxhash64(*) AS _tie")
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    measures = {output_col: Measure("max", "_event")}
    if next_where:
        measures[f"next_{output_col}"] = Measure(
            "min", "if(_awaited, _event, NULL)", Span.AFTER
        )
    scanned = ordered_scan(timeline, keys, [time_col, "_turn", "_tie"], **measures)
    return scanned.filter("_turn = 0").select(*df.columns, *measures)


def aggregate_episodes(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each episode, a maximal run of consecutive events matching ``condition`` (gaps and islands).

    The result has the keys, the ``aggregates`` over the episode, and the struct ``ended_by`` with the
    ``order_by`` columns of the next non-matching event, or null if none follows. That event identifies the episode.
    """
    episode_end = Measure(
        "min", f"if({condition}, NULL, struct({', '.join(order_by)}))", Span.AFTER
    )
    labelled = ordered_scan(events, keys, order_by, ended_by=episode_end)
    return labelled.filter(condition).groupBy(*keys, "ended_by").agg(*aggregates)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
) -> DataFrame:
    """Join rows with matching keys and overlapping (start, end) intervals, and add ``overlap_seconds``.

    Intervals are grouped into a few length classes. Each pair is joined at the bin width of its longer interval,
    so each interval spans at most two bins, and the pair is emitted only from the bin where the overlap starts.
    A very long interval therefore only adds the cost of its own pairs. Intervals that merely touch do not overlap.
    """

    def with_length_class(df: DataFrame, start: str, end: str) -> DataFrame:
        power = ceil(
            log(float(_BIN_WIDTH_FACTOR), greatest(seconds_between(start, end), lit(1)))
        )
        return df.filter(f"{start} < {end}").withColumn(
            "_class", F.pow(lit(_BIN_WIDTH_FACTOR), power).cast("bigint")
        )

    def get_bin_index(timestamp: Column | str) -> Column:
        return floor(
            seconds_between(timestamp_literal(EPOCH), timestamp).cast("bigint")
            / col("_width")
        )

    def explode_into_bins(df: DataFrame, side: int, start: str, end: str) -> DataFrame:
        # A row is the longer interval on its own grid, and the shorter one on each coarser grid of the other side.
        own_grid = f"(_class AS _width, {side} AS _longer)"
        candidate_grids = f"inline(filter(array({grids}), grid -> grid = {own_grid} OR grid._longer != {side} AND grid > {own_grid}))"
        with_grids = df.selectExpr("*", candidate_grids).drop("_class")
        return with_grids.withColumn(
            "_cell", explode(sequence(get_bin_index(start), get_bin_index(end)))
        )

    left = with_length_class(left, *left_interval)
    right = with_length_class(right, *right_interval)
    # Safe to collect: the timestamp range allows at most a dozen length classes.
    length_classes = (
        left.selectExpr("_class", "0")
        .union(right.selectExpr("_class", "1"))
        .distinct()
        .collect()
    )
    grids = ", ".join(
        f"({width}L AS _width, {side} AS _longer)"
        for width, side in length_classes or [(1, 0)]
    )
    bin_keys = ["_width", "_longer", "_cell"]
    overlap_start = greatest(left_interval[0], right_interval[0])
    overlap_end = least(left_interval[1], right_interval[1])
    return (
        two_sided_salted_join(
            explode_into_bins(left, 0, *left_interval),
            explode_into_bins(right, 1, *right_interval),
            [*keys, *bin_keys],
        )
        .filter(
            (overlap_start < overlap_end)
            & (col("_cell") == get_bin_index(overlap_start))
        )
        .withColumn(
            "overlap_seconds",
            seconds_between(overlap_start, overlap_end).cast("double"),
        )
        .drop(*bin_keys)
    )
